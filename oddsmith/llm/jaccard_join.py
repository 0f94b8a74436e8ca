"""Exact n-gram Jaccard join with a token-group matrix.

Documents with equal sets of word n-grams are one node. Nodes whose rarest n-grams overlap as
far as similar sets must are partitioned into groups, so that every similar pair lies in one
group. A group is kept in blocks; each block holds the union of its members' n-grams with
their owners. A query reads its overlap with the union first, and only where that reaches the
threshold is the block opened and its members compared.

Links are found only as far as components need them: a node already connected to a group's
largest component isn't compared with the rest of it again. So a group of many near copies
costs a few comparisons for each, not one for each pair.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oddsmith.llm.common import landed, text_slices
from oddsmith.llm.components import connected_components
from oddsmith.llm.grams import among, distinct, gram_hashes, most_frequent, rare_first, repeats_within, word_hashes

BLOCK = 128
"""Members of a block."""

LEADERS = 48
"""Members of a group that meet all of its blocks in the first round."""

SHORT_RUN = 16
"""Nodes on one n-gram that are paired at once; longer runs only hold a group together."""

FREQUENT = 12

ID_BITS = 1 << 26
"""Size of the bitmap that tells which documents may be in a group: 8 MB."""


class Similarity:
    """Exact arithmetic on a threshold given in percent."""

    def __init__(self, percent: int):
        self.percent = percent

    def linked(self, common, left, right):
        return 100 * common >= self.percent * (left + right - common)

    def least_common(self, left, right):
        """The fewest common elements of similar sets of these sizes."""
        return -(-self.percent * (left + right) // (100 + self.percent))

    def prefix(self, size):
        """How many of a set's first elements hold one of every similar set."""
        return size + (self.percent * size) // -100 + 1


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct n-grams with A-Z in lower case. A text of fewer
    words is one n-gram; one without words has none."""
    found = word_hashes((text or "").encode().lower())
    grams = gram_hashes(found, min(words, len(found))) if len(found) else found
    return distinct(grams)


def node_of(grams: np.ndarray) -> int:
    """The node of a set: a hash of its content, 0 for the empty set."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) >> 1 if len(grams) else 0


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Connects documents whose sets of n-grams have a Jaccard similarity of ``percent``.

    Needs ``doc_id`` and ``text``; other columns are not read. Returns per row ``doc_id``,
    ``n_shingles`` (set size) and ``component_id``, the smallest ``doc_id`` connected by
    links, itself included. Texts without words (or null) have an empty set and no links.
    Repeated rows stay repeated; rows without id have no links.
    """
    rule = Similarity(percent)
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType

    def describe(batches):
        for batch in text_slices(batches, characters=16_000_000):
            sets = [shingle_set(t, words) for t in batch.column("text").to_pylist()]
            nodes = pa.array([node_of(s) for s in sets], pa.int64())
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), nodes, pa.array([len(s) for s in sets], pa.int64()), none, none], names)
            counts = repeats_within(sets)
            none = pa.nulls(counts.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([none.cast(batch.schema.field("doc_id").type), none, none, *counts.columns], names)

    names = ["doc_id", "node", "n_shingles", "gram", "count"]
    described = landed(documents.mapInArrow(describe, f"doc_id {kind.simpleString()}, node long, n_shingles long, gram long, count long"), "sets")
    nodes = described.where("node IS NOT NULL").select("doc_id", "node", "n_shingles")
    common = most_frequent(described.where("gram IS NOT NULL"), FREQUENT)
    groups = connected_components(_candidates(documents, words, rule, common))
    members = landed(_members(documents, nodes, groups), "members")
    components = connected_components(_links(members, words, rule))

    labelled = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = labelled.withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")))
    smallest = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _first_grams(documents: DataFrame, words: int, rule: Similarity, frequent, crowded=None) -> DataFrame:
    """So many of each node's n-grams, rare ones first, that similar nodes share one.

    With ``crowded``, another such order and some of its ranks, only the nodes that have one of
    these among their first n-grams in that order."""

    def first_ranks(grams, common):
        return np.sort(rare_first(grams, common))[: rule.prefix(len(grams))]

    def first_grams(batches):
        for batch in text_slices(batches, characters=16_000_000):
            ranks, nodes, sizes = [np.zeros(0, np.uint64)], [], []
            seen = set()
            for text in batch.column("text").to_pylist():
                grams = shingle_set(text, words)
                node = node_of(grams)
                if len(grams) and node not in seen:
                    seen.add(node)
                    if crowded and not among(first_ranks(grams, crowded.value[0]), crowded.value[1]).any():
                        continue
                    ranks.append(first_ranks(grams, frequent.value))
                    nodes.append(node)
                    sizes.append(len(grams))
            held = [len(r) for r in ranks[1:]]
            columns = np.concatenate(ranks).view(np.int64), np.repeat(np.array(nodes, np.int64), held), np.repeat(np.array(sizes, np.int64), held)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "node", "size"])

    return documents.select("text").mapInArrow(first_grams, "gram long, node long, size long")


def _candidates(documents: DataFrame, words: int, rule: Similarity, common: np.ndarray) -> DataFrame:
    """Edges that connect every pair of similar nodes: pairs sharing enough of their first
    n-grams, and all nodes on an n-gram that many nodes have among their first.

    What many nodes have among their first n-grams is frequent too. Nodes without such n-grams
    have met all that are similar to them; only the others meet again, with those put last.
    """
    ship = documents.sparkSession.sparkContext.broadcast
    met = landed(_meetings(_first_grams(documents, words, rule, ship(common)), rule, hold=False), "pairs")
    pairs, crowds = met.where("a <> b").select("a", "b"), met.where("a = b").select(F.col("a").alias("gram"), F.col("common").alias("count"))
    crowded = most_frequent(crowds, SHORT_RUN)
    if not len(crowded):
        return pairs
    later = ship(np.union1d(common, crowded[crowded < np.uint64(1 << 63)]))
    # If there are more than can be told apart, all nodes meet again.
    again = ship((common, crowded)) if crowds.count() == len(crowded) else None
    return pairs.union(_meetings(_first_grams(documents, words, rule, later, again), rule, hold=True).select("a", "b"))


def _meetings(first: DataFrame, rule: Similarity, hold: bool) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) that share enough of their first n-grams. N-grams with many
    nodes connect these if they ``hold`` them together; else they are told as ``a`` and ``b``
    alike, with their number of nodes as ``common``."""

    def meet(batches):
        held = [np.zeros(0, np.int64)] * 3
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            grams = held[0]
            # The last n-gram may go on in the next batch.
            end = len(grams) if batch is None else np.searchsorted(grams, grams[-1]) if len(grams) else 0
            yield from _pairs(*(h[:end] for h in held), rule, hold)
            held = [h[end:] for h in held]

    met = first.repartition("gram").sortWithinPartitions("gram", "node").mapInArrow(meet, "a long, b long, size_a long, size_b long, common long")
    pairs = met.groupBy("a", "b", "size_a", "size_b").agg(F.sum("common").alias("common"), F.max(F.col("common") == 0).alias("long_run"))
    share = F.lit(rule.percent)
    rest = [F.ceil(share * F.col(s) / 100) - 1 for s in ("size_a", "size_b")]
    needed = F.ceil(share * (F.col("size_a") + F.col("size_b")) / (100 + share))
    return pairs.where(F.col("long_run") | (F.col("a") == F.col("b")) | (F.col("common") + F.greatest(*rest) >= needed)).select("a", "b", "common")


def _pairs(grams: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, rule: Similarity, hold: bool):
    """Pairs of nodes on each n-gram of a sorted run with the number of n-grams they share
    there, where their sizes allow a link. N-grams with many nodes give pairs with the first
    node only and the number 0 if they ``hold`` these together, else themselves as both nodes."""
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1])
    grams, nodes, sizes = grams[new], nodes[new], sizes[new]
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, int)
    lengths = np.diff(np.r_[starts, len(grams)])
    left, right, common = [], [], []
    for length in np.unique(lengths[(lengths > 1) & (lengths <= SHORT_RUN)]):
        here = starts[lengths == length]
        for i, j in itertools.combinations(range(length), 2):
            left.append(here + i)
            right.append(here + j)
            common.append(np.ones(len(here), np.int64))
    crowded = lengths > SHORT_RUN
    if not hold and crowded.any():
        gram, none = pa.array(grams[starts[crowded]]), pa.array(np.zeros(crowded.sum(), np.int64))
        yield pa.RecordBatch.from_arrays([gram, gram, none, none, pa.array(lengths[crowded])], ["a", "b", "size_a", "size_b", "common"])
    for start, length in zip(starts[crowded], lengths[crowded]) if hold else ():
        left.append(np.full(length - 1, start))
        right.append(np.arange(start + 1, start + length))
        common.append(np.zeros(length - 1, np.int64))
    if left:
        i, j, k = np.concatenate(left), np.concatenate(right), np.concatenate(common)
        near = (k == 0) | rule.linked(np.minimum(sizes[i], sizes[j]), sizes[i], sizes[j])
        i, j, k = i[near], j[near], k[near]
        table = pa.table({"a": nodes[i], "b": nodes[j], "size_a": sizes[i], "size_b": sizes[j], "common": k, "long": k == 0})
        table = table.group_by(["a", "b", "size_a", "size_b", "long"]).aggregate([("common", "sum")])
        yield from table.select(["a", "b", "size_a", "size_b", "common_sum"]).rename_columns(["a", "b", "size_a", "size_b", "common"]).to_batches()


def _members(documents: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes of all groups with their texts: ``node``, ``text``, ``group``, the group's number
    of ``blocks`` and the node's ``block``. An id that came with several texts brings them all."""
    chosen = nodes.where("doc_id IS NOT NULL").join(groups, "node").groupBy("node", "component").agg(F.min("doc_id").alias("doc_id"))
    sizes = chosen.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = chosen.join(sizes, "component").select("doc_id", "node", F.col("component").alias("group"), "blocks", F.pmod("node", "blocks").alias("block"))
    placed = landed(placed, "placed")
    return _maybe_among(documents, placed).join(placed, "doc_id").select("node", "text", "group", "blocks", "block")


def _maybe_among(documents: DataFrame, chosen: DataFrame, others: bool = False) -> DataFrame:
    """The documents whose ``doc_id`` is among the chosen ones, and a few more: a bitmap of
    hashed ids spares the rest the way to a join. With ``others``, that rest."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1
    bucket, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bitmaps = chosen.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(F.col("place") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    # Columns of the documents may have any name, so they are kept apart.
    rows = documents.select(F.struct("*").alias("row"), "doc_id").select("row", bucket.alias("bucket"), place.alias("place"))
    found = rows.join(F.broadcast(bitmaps), "bucket", "left")
    marked = F.coalesce(F.getbit(byte, (F.col("place") % 8).cast("int")) == 1, F.lit(False))
    return found.where(~marked if others else marked).select("row.*")


def _links(members: DataFrame, words: int, rule: Similarity) -> DataFrame:
    """Links between nodes of each group, as many as its components need.

    First all members of a block are compared with each other and with a few leaders of the
    group. Then those that this left outside the group's largest component, its fringe, meet
    every block. Two members that no round compares are both in the largest component.
    """
    large = members.where("blocks > 1")
    if large.isEmpty():
        return _compare(members, large, words, rule)
    order = Window.partitionBy("group").orderBy("node")
    leading = large.select("group", "node").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEADERS)
    leaders = large.join(leading.select("node"), "node", "left_semi")
    first = landed(_compare(members, leaders, words, rule), "links")

    found = large.select("node", "group").distinct().join(connected_components(first.join(large.select(F.col("node").alias("a")), "a", "left_semi")), "node", "left")
    found = found.select("node", "group", F.coalesce("component", "node").alias("component"))
    largest = found.groupBy("group", "component").count().groupBy("group").agg(F.max(F.struct("count", "component")).alias("most"))
    fringe = found.join(largest, "group").where("component <> most.component").select("node")
    return first.union(_compare(large, large.join(fringe, "node", "left_semi"), words, rule))


def _compare(members: DataFrame, guests: DataFrame, words: int, rule: Similarity) -> DataFrame:
    """Compares the members of each block with each other and with the group's guests, which
    come in parts no larger than a block. Returns edges (``a``, ``b``) that connect what is
    linked there."""
    parts = guests.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    spread = members.join(parts, "group", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    invited = guests.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    invited = invited.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["group", "block", "part", "node", "text"]
    rows = spread.select(*columns).union(invited.select(*columns))

    def compare(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, block in itertools.groupby(rows, key=lambda row: row[:3]):
            sets = {}
            for *_, node, text in block:
                if node not in sets:
                    grams = shingle_set(text, words)
                    # An id may have come with several texts; only that of the node belongs here.
                    if node_of(grams) == node:
                        sets[node] = grams
            edges = _connect(list(sets), list(sets.values()), rule) if sets else []
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*edges)], ["a", "b"])

    return rows.repartition("group", "block", "part").sortWithinPartitions("group", "block", "part").mapInArrow(compare, "a long, b long")


def _connect(nodes: list[int], sets: list[np.ndarray], rule: Similarity) -> list[tuple[int, int]]:
    """Edges that connect the linked sets of a block, one fewer than each component's nodes."""
    sizes = np.array([len(s) for s in sets])
    union, column, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = owners[column] > 1
    # What a set has in common with the union of the others bounds what it shares with any.
    overlap = np.bincount(row[shared], minlength=len(sets))
    opened = 100 * overlap >= rule.percent * sizes
    shared &= opened[row]
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        common += part @ part.T
    linked = rule.linked(common.astype(np.int64), sizes[:, None], sizes[None, :])
    edges, waiting = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if waiting[first]:
            waiting[first] = False
            reached = np.array([first])
            while len(reached):
                near = waiting & linked[reached].any(axis=0)
                reached = np.flatnonzero(near)
                waiting &= ~near
                edges += [(nodes[first], nodes[other]) for other in reached]
    return edges


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The documents without near duplicates: of each set of connected ones the row with the
    smallest ``doc_id`` stays, repeated rows once. Rows without id stay."""
    found = landed(similar_documents(documents, words, percent).where("doc_id IS NOT NULL"), "similar")
    ids = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("stays"))
    # Most documents are single and stay, so that only the others have to meet their ids.
    doubtful = ids.where("rows > 1 OR NOT stays")
    named = documents.where("doc_id IS NOT NULL")
    chosen = _maybe_among(named, doubtful).join(ids.where("stays").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _maybe_among(named, doubtful, others=True).union(chosen).union(documents.where("doc_id IS NULL"))
