"""Training-data operators against brute force, on small tables with odd rows: null and empty
texts, repeated rows, ties, extra columns with clashing names, and empty tables."""

import collections
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from oddsmith.llm import byte_bpe, jaccard_join, line_dedup, neighbours, packing, quality, substring_dedup, token_counts, url_filters, warc_archive
from oddsmith.session import scratch_path

SCHEMA = "doc_id long, text string, print string, size string, node string, count string"


@pytest.fixture(scope="module")
def bpe_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def make_texts():
    """Invented texts: random words, near copies, shared passages and odd ones."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = words(60), []
    for _ in range(12):
        base = words(90)
        texts.append(" ".join(base))
        for _ in range(3):
            near = list(base)
            for _ in range(rng.randrange(1, 5)):
                near[rng.randrange(90)] = "edited"
            texts.append(" ".join(near).upper() if rng.random() < 0.3 else " ".join(near))
        texts.append(" ".join(words(40) + passage + words(30)))
    return texts + [None, "", " \n\t", "one two", "One Two", texts[0], "same " * 80, "a\n\nb\nc\nd", "a\nb\nc\ne\na\nb\nc", " x\x1cy"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = make_texts()
    rows = [(i, t, "p", "s", "n", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "p", "s", "n", "c")], SCHEMA).repartition(3)


def rows_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_url_rules_choose_the_longest(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("A.org", "/x/y", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://a.ORG/x1?q", "https://b.a.org/x/y#f", "http://xa.org/x", "http://org", "nothing", None, "http://c.com/x", "http://a.org/X"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.org", "/x1", "a.org/x", "block")
    assert got[1] == ("b.a.org", "/x/y", "a.org/x/y", "allow")
    assert got[2][2:] == got[7][2:] == ("org/", "allow")
    assert got[3] == ("org", "", None, "allow") and got[4] == got[5] == ("", "", None, "allow") and got[6][2] is None
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0
    assert url_filters.judge_urls(pages, rules.limit(0)).where("rule IS NULL").count() == len(urls)


def test_token_counts_equal_the_library(spark, docs):
    vocabulary = [("<unk>", 0.0), *((p, -1.0 - i / 7) for i, p in enumerate(["▁", "▁w", "w", "1", "2", "12", "▁w1", "▁same", "▁o", "ne", "n", "e", "t", "wo", "▁edited"]))]
    library = Tokenizer(models.Unigram(vocabulary, 0, False))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    want = collections.Counter((d, len(library.encode(t or "").ids)) for d, t in rows_of(docs))
    assert collections.Counter(map(tuple, token_counts.count_tokens(docs, vocabulary).collect())) == want
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0


def test_quality_counts(docs):
    for row in quality.measure_texts(docs).select("text", "quality.*").collect():
        words = (row.text or "").encode().split()
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = collections.Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(5)}
        lines = [line for line in (row.text or "").split("\n") if line.encode().split()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert row.word_chars == sum(len(w.decode()) for w in words)
    assert set(quality.keep_good_texts(docs, (quality.Rule("n_words", 10, None),)).columns) == set(docs.columns)


def test_stop_words_count_beside_punctuation(spark):
    texts = spark.createDataFrame([("De, casa «los» blanca des. Des-moines don't (the) ... ,",), ("Rivers, mountains. Towns",)], "text string")
    assert [r.n_stop_words for r in quality.measure_texts(texts).select("text", "quality.*").orderBy("text").collect()] == [4, 0]


def test_neighbours_equal_brute_force_on_small_tables(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))]
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [1.0, 2.0]]
    rows = list(enumerate(vectors + vectors[:40] + odd))
    table = spark.createDataFrame(rows + rows[:5], "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 7 = 0"), k=6, ratio=9.0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    held = np.array(vectors + vectors[:40])
    for query in range(0, len(held), 7):
        scores = np.array([(held[query] * v).sum() for v in held])
        order = [i for i in np.lexsort((np.arange(len(held)), -scores)) if i != query][:6]
        assert got[query] == order
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_neighbours_are_found_across_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST", 10)
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    held = np.random.default_rng(2).normal(size=(5000, 64))
    held /= np.linalg.norm(held, axis=1)[:, None]
    table = spark.createDataFrame(list(enumerate(held.tolist())), "vec_id long, embedding array<double>")
    got = collections.defaultdict(set)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        got[r.query_id].add(r.vec_id)
    recall = [len(got[q] & set(np.argsort(-(held @ held[q]))[1:21].tolist())) / 20 for q in range(0, 5000, 50)]
    assert np.mean(recall) > 0.97 and min(recall) >= 0.8


def test_packing_fills_sequences_without_gaps(spark, docs, bpe_file):
    library = Tokenizer.from_file(bpe_file)
    pieces = packing.pack_documents(docs, bpe_file, capacity=128).toPandas()
    sizes = collections.Counter()
    for text in (t for _, t in rows_of(docs)):
        sizes[len(library.encode(text or "", add_special_tokens=False).ids) + 1] += 1
    assert pieces.length.sum() == sum(n * c for n, c in sizes.items()) and pieces.length.between(1, 128).all()
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert (held.offset == held.length.cumsum() - held.length).all() and held.length.sum() <= 128
    # No two pieces over half a sequence fit together, so they bound the number as well.
    least = max(-(-pieces.length.sum() // 128), (pieces.length > 64).sum())
    assert pieces.sequence_id.nunique() <= 1.05 * least + 1
    assert packing.pack_documents(docs.limit(0), bpe_file).count() == 0


def test_packing_plans_use_every_piece():
    histogram = {n: 1 + n * 37 % 400 for n in range(1, 200, 3)}
    used = collections.Counter()
    groups = packing.plan_sequences(histogram, 200)
    for number, lengths in groups:
        assert sum(lengths) <= 200
        for n in lengths:
            used[n] += number
    assert used == histogram and sum(n for n, _ in groups) <= 1.01 * sum(n * c for n, c in histogram.items()) / 200 + 1


def test_similar_documents_equal_brute_force(docs):
    sets = {}
    for key, text in rows_of(docs):
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = jaccard_join.similar_documents(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(k, len(s), label[k]) for k, s in sets.items()}


def test_groups_of_many_blocks(spark, monkeypatch):
    """Small blocks make the rounds with leaders and fringe decide the same components."""
    rows = [(i, t) for i, t in enumerate(make_texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    whole = set(map(tuple, jaccard_join.similar_documents(table).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK", 2)
    monkeypatch.setattr(jaccard_join, "LEADERS", 1)
    assert set(map(tuple, jaccard_join.similar_documents(table).collect())) == whole


def test_only_texts_with_crowded_passages_meet_again(spark):
    """Texts made up for the test: 20 share a passage, 20 have nothing in common with any."""
    passage = " ".join(f"shared{i}" for i in range(40))
    rows = [(i, f"{passage} own{i} a{i} b{i}") for i in range(20)] + [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    rule, ship = jaccard_join.Similarity(75), spark.sparkContext.broadcast
    none = np.zeros(0, np.uint64)
    first = jaccard_join._first_grams(docs, 5, rule, ship(none))
    crowded = np.sort(first.groupBy("gram").count().where("count > 16").toArrow()["gram"].to_numpy().view(np.uint64))
    again = jaccard_join._first_grams(docs, 5, rule, ship(crowded), ship((none, crowded)))
    assert again.select("node").distinct().count() == 20 and first.select("node").distinct().count() == 40
    components = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    assert components == {i: 0 if i < 20 else i for i in range(40)}


def test_few_documents_travel_to_a_join_with_few_ids(spark):
    docs = spark.range(2000).selectExpr("CAST(id AS string) AS doc_id", "'text' AS text")
    kept = {r.doc_id for r in jaccard_join._maybe_among(docs, docs.where("doc_id IN ('0', '7', '1999')")).collect()}
    assert {"0", "7", "1999"} <= kept and len(kept) < 20
    rest = jaccard_join._maybe_among(docs, docs.where("doc_id IN ('0', '7', '1999')"), others=True)
    assert {r.doc_id for r in rest.collect()} == {str(i) for i in range(2000)} - kept


def test_one_row_of_each_near_duplicate_stays(spark):
    """Texts made up for the test; ids repeat with equal and with other texts."""
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (2, long + " end"), (3, "alone"), (3, "alone"), (4, "one"), (4, "two"), (5, None), (None, long), (None, long)]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 3, 4, 5]


def test_bpe_equals_the_library(docs, bpe_file):
    library = Tokenizer.from_file(bpe_file)
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, bpe_file), bpe_file).collect()
    want = collections.Counter((k, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for k, t in rows_of(docs))
    assert collections.Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.text) for r in got) == want


def test_long_runs_encode_exactly(bpe_file):
    with open(bpe_file, "rb") as file:
        content = file.read()
    ours, library, rng = byte_bpe.ByteBpe(content), Tokenizer.from_str(content.decode()), random.Random(2)
    parts = ["a" * 5000, " " * 4000, "é" * 2500, "".join(rng.choice("etaoin") for _ in range(9000)), "<|endoftext|>", "x y", "\n", "=-" * 2000, "'s", "\x1c", " "]
    for _ in range(60):
        text = "".join(rng.choice(parts) for _ in range(5))
        assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_warc_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a/ b", "x"), (2, None, "x"), (3, "http://c", None), (5, "http://d", ""), (4, "http://e", "é\r\n")], "page_id long, url string, html string")
    path = scratch_path(spark, "warc-test")
    warc_archive.write_archive(pages, path, "2028-01-01T00:00:00Z")
    got = {int(r.page): r for r in warc_archive.read_archive(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "5"), 5: ("response", None), 4: ("response", None)}
    assert {k: r.payload.decode() for k, r in got.items()} == {1: "x", 2: "x", 3: "", 5: "", 4: "é\r\n"}
    assert got[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and got[1].url == "http://a/%20b"
    assert bytes(got[4].record).endswith("\r\n\r\né\r\n\r\n\r\n".encode())


def test_line_dedup_keeps_first_occurrences(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n \nc\ny", "a\nb\nq", "a\nb\nc\nz\na\nb\nc", None, ""]
    table = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, covered string").select("doc_id", "text")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(table).collect()}
    assert got == {0: (texts[0], 0), 1: ("x\n \ny", 3), 2: (texts[2], 0), 3: ("z", 6), 4: (None, 0), 5: ("", 0)}


def test_repeated_passages_equal_brute_force(docs):
    texts, counts = rows_of(docs), collections.Counter()
    for _, text in texts:
        words = (text or "").encode().split()
        counts.update(tuple(words[i : i + 35]) for i in range(len(words) - 34))
    want = collections.Counter()
    for key, text in texts:
        words = (text or "").encode().split()
        gone = {i + k for i in range(len(words) - 34) if counts[tuple(words[i : i + 35])] > 1 for k in range(35)}
        want[key, b" ".join(w for i, w in enumerate(words) if i not in gone), len(gone)] += 1
    got = substring_dedup.drop_repeated_passages(docs)
    assert set(docs.columns) < set(got.columns)
    assert collections.Counter((r.doc_id, b" ".join((r.text or "").encode().split()), r.n_removed) for r in got.collect()) == want


def test_columns_may_have_the_names_that_operators_use(spark):
    """Made-up good and bad texts beside columns that clash with helper columns."""
    good = "The cat sat by the door of the house and it was happy with the warm sun on this day."
    rows = [(good, 1, "w", "n", "p", "v", 7), ("# # # #", 2, "w", "n", "p", "v", 8), (f"{good}\nB.\nC.\n{good}\nB.\nC.\nD.", 3, "w", "n", "p", "v", 9)]
    table = spark.createDataFrame(rows, "text string, doc_id long, _words string, _counts string, print string, covered string, quality int")
    kept = quality.keep_good_texts(table)
    assert kept.columns == table.columns and rows[0] in set(map(tuple, kept.collect())) and rows[1] not in set(map(tuple, kept.collect()))
    assert quality.measure_texts(table).columns == table.columns
    cut = line_dedup.drop_repeated_lines(table)
    assert cut.columns == [*table.columns, "removed_lines"]
    found = {r.doc_id: (r.text, r.removed_lines, r.quality, r.c) for r in cut.withColumnRenamed("covered", "c").collect()}
    assert found == {1: (good, 0, 7, "v"), 2: ("# # # #", 0, 8, "v"), 3: (f"{good}\nB.\nC.\nD.", 3, 9, "v")}
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == quality.keep_good_texts(table.limit(0)).count() == 0
