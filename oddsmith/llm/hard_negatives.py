"""Hard negatives by exact integer scores of packed candidates.

The vectors' components become whole numbers. For each component, the values of several
candidates are laid side by side in the fields of one 64-bit integer; a bias keeps every field
positive, and the fields are wide enough never to run over. One multiplication by an anchor's
component then serves all these candidates, and the sum over the components holds their exact
scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oddsmith.llm.common import landed

BLOCK = 65_536
"""Candidates that a task holds at a time."""

PACK = 8192
"""Candidates scored at a time, against at most ``ANCHORS`` anchors."""

ANCHORS = 64

LONGEST = 2**27
"""Longer vectors (in whole numbers) could have scores that don't fit in 64 bits."""


class PackedCandidates:
    """Vectors of whole numbers, several to an integer."""

    def __init__(self, vectors: np.ndarray, largest: int):
        """``largest`` is the greatest absolute component of any candidate or anchor."""
        self._bias, self._number = largest, len(vectors)
        self._bits = max(1, (vectors.shape[1] * (2 * largest) ** 2).bit_length())
        self._fields = max(1, 64 // self._bits)
        rows = -(-len(vectors) // self._fields)
        biased = np.zeros((self._fields, rows, vectors.shape[1]), np.uint64)
        biased.reshape(-1, vectors.shape[1])[: len(vectors)] = vectors + largest
        self._packed = sum(field << np.uint64(self._bits * i) for i, field in enumerate(biased))
        self._sums = vectors.sum(axis=1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner products of all candidates (columns) with the rows of ``anchors``."""
        products = (self._packed @ (anchors + self._bias).astype(np.uint64).T).T
        if self._fields > 1:
            mask = np.uint64(2**self._bits - 1)
            products = np.concatenate([(products >> np.uint64(self._bits * i)) & mask for i in range(self._fields)], axis=1)
        # A single field may run over 64 bits on the way; the scores fit, so that cancels out.
        bias = self._bias * (self._sums + (anchors + self._bias).sum(axis=1)[:, None])
        return products[:, : self._number].view(np.int64) - bias


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _cells(batches):
    """Cuts sorted batches into runs of one block, part and side."""
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "part", "asks")])
        ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *ends], [*ends, len(keys)]):
            if end > start:
                yield tuple(keys[start]), batch.slice(start, end - start)


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("v").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _scored(batches, largest: int):
    """For each anchor of a cell and each pack of its candidates: the anchor's row, the
    candidates' ids and labels, and their scores."""
    cell, packs = None, []
    for (block, part, asks), rows in _cells(batches):
        if cell != (block, part):
            cell, packs = (block, part), []
        size = ANCHORS if asks else PACK
        for some in (rows.slice(start, size) for start in range(0, rows.num_rows, size)):
            if not asks:
                packs.append((some.column("id").to_numpy(), some.column("label").to_numpy(), PackedCandidates(_matrix(some), largest)))
                continue
            about = some.drop_columns(["v"]).to_pylist()
            for ids, labels, packed in packs:
                yield from ((anchor, ids, labels, scores) for anchor, scores in zip(about, packed.scores(_matrix(some))))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: float = 256.0,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the hardest negatives in a band.

    Rows where the condition ``anchors`` on the columns of ``vectors`` holds are anchors. A
    component ``x`` counts as ``floor(scale * x)``, a score is the inner product of these whole
    numbers, and ties go to the smaller key. An anchor's positives are the ``positives`` other
    rows of its label that score highest; its negatives for one of them are the ``negatives``
    highest rows of other labels that score from ``low`` to ``high`` percent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without key or label take no part, nor do
    vectors that are null, hold null or non-finite components or are longer than ``LONGEST``
    after scaling. Shorter vectors are filled up with zeros. Of rows that share a key, that with
    the smallest label and vector counts. Other columns are not read.
    """
    numbers = F.col(vector).cast("array<double>")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("long"))
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + F.pow(F.floor(x * scale).cast("double"), 2.0))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), numbers.alias("v"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).where(norm < float(LONGEST) ** 2)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", whole.alias("v"), "anchor")).alias("row")).select("id", "row.*")
    rows = landed(rows, "whole-vectors")

    sizes = rows.agg(F.count("*"), F.max(F.size("v")), F.max(F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v"))))).first()
    number, length, largest = (int(x or 0) for x in sizes)
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), length - F.size("v"))))

    # Every block of candidates meets every anchor. Anchors are few and travel to the blocks;
    # while there are fewer blocks than tasks could run, anchors are also dealt into parts.
    blocks = max(1, -(-number // BLOCK))
    parts = max(1, 2 * vectors.sparkSession.sparkContext.defaultParallelism // blocks)

    def dealt(df: DataFrame, asks: bool, *more: str) -> DataFrame:
        own, other, n = ("part", "block", blocks) if asks else ("block", "part", parts)
        home = F.pmod(F.xxhash64("id"), F.lit(parts if asks else blocks)).cast("long")
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        return df.select("id", "label", "v", *more, F.lit(asks).alias("asks"), home.alias(own), everywhere.alias(other))

    def met(asking: DataFrame, *more: str) -> DataFrame:
        both = dealt(rows, False).unionByName(dealt(asking, True, *more), allowMissingColumns=True)
        return both.repartition("block", "part").sortWithinPartitions("block", "part", "asks")

    def find_positives(batches):
        for anchor, ids, labels, scores in _scored(batches, largest):
            own = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
            best = own[_best(scores[own], ids[own], positives)]
            yield _rows(anchor_id=np.full(len(best), anchor["id"]), positive_id=ids[best], positive_score=scores[best])

    def find_negatives(batches):
        for anchor, ids, labels, scores in _scored(batches, largest):
            others = np.flatnonzero(labels != anchor["label"])
            ids, scores = ids[others], scores[others]
            for positive in anchor["positives"]:
                bound = positive["positive_score"]
                fits = np.flatnonzero((low * bound <= 100 * scores) & (100 * scores <= high * bound))
                best = fits[_best(scores[fits], ids[fits], negatives)]
                same = {name: np.full(len(best), positive[name]) for name in ("positive_id", "positive_score")}
                yield _rows(anchor_id=np.full(len(best), anchor["id"]), **same, negative_id=ids[best], negative_score=scores[best])

    def first(df: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asking = rows.where("anchor")
    found = met(asking).mapInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    found = first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    known = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = landed(asking.join(known, "id"), "anchors")
    pairs = ["anchor_id", "positive_id"]
    found = met(asking, "positives").mapInArrow(find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, pairs, "negative_score", "negative_id", negatives).select(*pairs, "rank", "negative_id", "positive_score", "negative_score")


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in columns.items()})
