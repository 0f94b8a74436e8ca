"""Substring deduplication with an FM-index per shard.

A window of words belongs to the fragment around its anchor, the rarest short word sequence
in it. Equal windows have equal anchors, so fragments dealt by anchor bring all places of a
window to one shard, and each shard needs searching only by the fragments that it holds.
Fragments whose anchor occurs once are never sent. A shard indexes its distinct fragments and
searches their windows backwards; those found twice are repeated.
"""

from __future__ import annotations

import collections
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import landed, text_slices
from oddsmith.llm.fm_index import FmIndex
from oddsmith.llm.grams import gram_hashes, most_frequent, rare_first, repeats_within, word_hashes

ANCHOR = 8
"""Words in an anchor."""

FREQUENT = 12

FILTER_BITS = 1 << 27
"""Bits of the filter that names repeated anchors: 16 MB when shipped. A fuller filter lets
more fragments through and changes no result."""

PLACE = ("anchor", "fragment", "content", "print", "size", "first", "count")
SHARD_WORDS = 400_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fragments(words: np.ndarray, window: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts a text into runs of windows with one anchor. Returns the anchors, the first
    window of each run and the window after its last one."""
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    ranks = rare_first(gram_hashes(words, ANCHOR), frequent)
    anchor, reach, width = np.arange(len(ranks)), 1, window - ANCHOR + 1
    while reach < width:  # the place of the least rank in ever wider windows, each from two
        step = min(reach, width - reach)
        left, right = anchor[:-step], anchor[step:]
        anchor = np.where(ranks[left] <= ranks[right], left, right)
        reach += step
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return ranks[anchor[first]], first, np.r_[first[1:], len(anchor)]


def drop_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Removes each word that lies in a window of ``window`` words found at any other place
    too, in the same or another text. Case and punctuation count.

    Needs ``text``; other columns are kept as they are. White space beside kept words stays.
    Adds ``n_words`` (before) and ``n_removed``. Null texts stay null and have 0 of both;
    repeated rows repeat each other, so texts of ``window`` words or more lose all words.
    """
    if window <= ANCHOR:
        raise ValueError(f"window must be over {ANCHOR} words")
    context = documents.sparkSession.sparkContext
    texts = documents.select("text", F.xxhash64("text").alias("print"), F.length("text").alias("size")).where("text IS NOT NULL")

    def count_grams(batches):
        for batch in text_slices(batches, characters=16_000_000):
            yield repeats_within([gram_hashes(word_hashes(t.encode()), ANCHOR) for t in batch.column("text").to_pylist()])

    frequent = context.broadcast(most_frequent(texts.select("text").mapInArrow(count_grams, "gram long, count long"), FREQUENT))

    def find_anchors(batches):
        for batch in text_slices(batches, characters=16_000_000):
            found = [fragments(word_hashes(t.encode()), window, frequent.value)[0] for t in batch.column("text").to_pylist()]
            anchors, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "count"])

    anchors = texts.select("text").mapInArrow(find_anchors, "anchor long, count long").groupBy("anchor").agg(F.sum("count").alias("count")).where("count > 1")
    known = context.broadcast(_filter_of(anchors))

    def cut(batches):
        for batch in text_slices(batches, characters=16_000_000):
            rows = []
            copies = collections.Counter(zip(*(batch.column(n).to_pylist() for n in ("text", "print", "size"))))
            for (text, mark, size), count in copies.items():
                words = word_hashes(text.encode())
                codes = words.astype("<u4")
                anchors, firsts, ends = fragments(words, window, frequent.value)
                bits = anchors & np.uint64(FILTER_BITS - 1)
                kept = (known.value[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)
                for anchor, first, end in zip(anchors[kept].view(np.int64).tolist(), firsts[kept].tolist(), ends[kept].tolist()):
                    content = codes[first : end + window - 1].tobytes()
                    rows.append((anchor, xxhash.xxh3_64_intdigest(content) >> 1, content, mark, size, first, count))
            schema = pa.schema([(n, pa.binary() if n == "content" else pa.int64()) for n in PLACE])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(PLACE), schema)], schema=schema)

    places = landed(texts.mapInArrow(cut, ", ".join(f"{n} {'binary' if n == 'content' else 'long'}" for n in PLACE)), "fragments")
    contents = places.groupBy("anchor", "fragment").agg(F.sum("count").alias("count"), F.first("content").alias("content"))

    def search(batches):
        held, size, last = [], 0, None
        for batch in batches:
            for anchor, fragment, count, content in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_WORDS and anchor != last:
                    yield _search_shard(held, window)
                    held, size = [], 0
                held.append((anchor, fragment, count, np.frombuffer(content, "<u4")))
                size, last = size + len(content) // 4, anchor
        if held:
            yield _search_shard(held, window)

    dealt = contents.repartition("anchor").sortWithinPartitions("anchor")
    repeated = dealt.select("anchor", "fragment", "count", "content").mapInArrow(search, "anchor long, fragment long, covered binary")
    spans = places.select("anchor", "fragment", "print", "size", "first").join(repeated, ["anchor", "fragment"])
    spans = spans.groupBy("print", "size").agg(F.collect_set(F.struct("first", "covered")).alias("spans"))

    own = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    marked = documents.select(*own, F.xxhash64("text").alias("_print"), F.length("text").alias("_size"))
    joined = marked.join(spans, (F.col("_print") == spans["print"]) & (F.col("_size") == spans["size"]), "left").select(*[marked[c] for c in own], spans["spans"])

    def remove(batches):
        for batch in text_slices(batches):
            texts, words, removed = batch.column("text").to_pylist(), [], []
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                content = (texts[row] or "").encode()
                words.append(len(content.split()))
                removed.append(0)
                if spans:
                    texts[row], removed[-1] = _without(content, words[-1], spans)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in own]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.int64()), pa.array(removed, pa.int64())], [*own, "n_words", "n_removed"])

    return joined.mapInArrow(remove, documents.select(*own).schema.add("n_words", "long").add("n_removed", "long"))


def _filter_of(anchors: DataFrame) -> np.ndarray:
    """Sets one bit for each anchor, in 64-bit words; at most all words reach the driver."""
    bit = F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = anchors.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, int((anchor & {FILTER_BITS - 1}L) & 63))").alias("mask"))
    found = words.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.uint64)
    bits[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return bits


def _search_shard(held: list[tuple[int, int, int, np.ndarray]], window: int) -> pa.RecordBatch:
    """Indexes distinct fragments and reports for each, as packed bits, the words that lie in
    repeated windows. A fragment found at several places is repeated whole."""
    sizes = np.array([len(words) for *_, words in held])
    parts = np.concatenate([np.r_[words.astype(np.int64) + 1, 0] for *_, words in held])
    text = np.unique(parts, return_inverse=True)[1] + 1
    starts = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    windows = sizes - window + 1
    place = np.repeat(starts - np.r_[0, np.cumsum(windows)[:-1]], windows) + np.arange(windows.sum())
    found = np.repeat(np.array([count > 1 for _, _, count, _ in held]), windows)
    found[~found] = FmIndex(text).repeated(text, place[~found], window)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, place[found], 1)
    np.add.at(edges, place[found] + window, -1)
    covered = np.cumsum(edges)[:-1] > 0
    rows = [(a, f, np.packbits(covered[s : s + n]).tobytes()) for (a, f, *_), s, n in zip(held, starts, sizes) if covered[s : s + n].any()]
    types = pa.int64(), pa.int64(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, types)], ["anchor", "fragment", "covered"])


def _without(content: bytes, n_words: int, spans: list[dict]) -> tuple[str, int]:
    """The text without the words that spans cover, and how many those are."""
    gone = np.zeros(n_words + 8, bool)
    for span in spans:
        covered = np.unpackbits(np.frombuffer(span["covered"], np.uint8)).astype(bool)
        end = min(len(gone), span["first"] + len(covered))
        gone[span["first"] : end] |= covered[: end - span["first"]]
    kept, start = [], 0
    for word, removed in zip(WORD.finditer(content), gone.tolist()):
        if removed:
            kept.append(content[start : word.start()])
            start = word.end()
    kept.append(content[start:])
    return b"".join(kept).decode(), int(gone.sum())
