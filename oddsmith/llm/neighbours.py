"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

K-means on a bounded sample gives centroids; every vector goes to the list of its nearest
centroid, found through an in-memory graph, and one near a boundary to those of several. The
lists are laid end to end and cut into blocks of equal size. A query measures its distance to
every centroid and reads the blocks of all lists that are not much farther than its nearest
ones, however many these are. Equal vectors are indexed once.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oddsmith.llm.common import landed

SAMPLE = 20_000
"""Most vectors that the centroids are fitted on."""

LIST = 256
"""Vectors per centroid that the number of centroids aims at."""

CENTROIDS = 4096
BLOCK = 4096
COPIES = 4
SEED = 7


class CentroidGraph:
    """Centroids linked to their nearest ones, searched from a few entry points by always
    following the best ones not followed yet."""

    def __init__(self, centroids: np.ndarray, links: int = 24):
        self.centroids = centroids
        self._norms = (centroids**2).sum(axis=1)
        distances = self._norms[:, None] + self._norms - 2 * centroids @ centroids.T
        near = np.argsort(distances, axis=1, kind="stable")[:, 1 : links + 1]
        far = np.random.default_rng(SEED).integers(0, len(centroids), (len(centroids), 4))
        self._links = np.concatenate([near, far], axis=1)
        self._entries = np.unique(np.linspace(0, len(centroids) - 1, 32).astype(int))

    def nearest(self, vectors: np.ndarray, width: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
        """The ids of about ``width`` near centroids per vector and their distances, nearest
        first. Missing ones have an infinite distance."""
        rows = np.arange(len(vectors))[:, None]
        norms = (vectors**2).sum(axis=1)[:, None]
        found = np.full((len(vectors), len(self.centroids)), np.inf, np.float32)
        followed = np.zeros(found.shape, bool)
        ids = np.broadcast_to(self._entries, (len(vectors), len(self._entries)))
        width = min(width, len(self.centroids))
        for _ in range(steps):
            found[rows, ids] = norms + self._norms[ids] - 2 * np.einsum("ijk,ik->ij", self.centroids[ids], vectors)
            open_ = np.where(followed, np.inf, found)
            best = np.argpartition(open_, min(4, open_.shape[1]) - 1, axis=1)[:, :4]
            followed[rows, best] = True
            ids = self._links[best].reshape(len(vectors), -1)
        order = np.argsort(found, axis=1, kind="stable")[:, :width]
        return order, np.sqrt(np.maximum(found[rows, order], 0))


def fit_centroids(sample: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """K-means; a centroid left without vectors moves to a random one."""
    random = np.random.default_rng(SEED)
    centroids = sample[random.choice(len(sample), number, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([((centroids**2).sum(axis=1) - 2 * part @ centroids.T).argmin(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        order = np.argsort(nearest, kind="stable")
        ids, starts = np.unique(nearest[order], return_index=True)
        centroids = sample[random.choice(len(sample), number)]
        centroids[ids] = np.add.reduceat(sample[order], starts) / np.diff(np.r_[starts, len(sample)])[:, None]
    return centroids


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, ratio: float = 1.2, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Finds for each query the ``k`` vectors with the largest inner product.

    ``queries`` are rows of ``vectors``; a query is no neighbour of its own id. Returns
    ``query_id``, ``rank`` (from 1), the key of the neighbour and ``score``, the inner product
    in double precision; ties go to the smaller key. Rows without id take no part, nor do
    vectors that are null, zero, of a rare length or hold null or non-finite components.
    Repeated rows count once. ``ratio`` is how much farther than the nearest lists that
    can fill its answer a query still reads lists: a larger one finds more and reads more.
    """
    numbers = F.col(vector).cast("array<double>")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("v", lambda x: x != 0)
    valid = vectors.select(F.col(key).alias("id"), numbers.alias("v")).where(F.col("id").isNotNull() & sound)
    lengths = valid.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("norm"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    asked = queries.select(F.col(key).alias("id")).distinct()
    kind = vectors.schema[key].dataType.simpleString()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {key} {kind}, score double")
    valid = valid.where(F.size("v") == usual["length"]).distinct()

    # Of equal vectors only the first k + 1 ids can be among anyone's neighbours.
    first_ids = valid.withColumn("place", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("place") <= k + 1)
    distinct = landed(first_ids.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("node", F.col("ids")[0]), "vectors")
    wanted = landed(valid.join(asked, "id").join(distinct.select("v", "node"), "v").select("id", "node"), "queries")

    number = distinct.count()
    sample = np.array(distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("v").toArrow()["v"].to_pylist())
    largest = usual["norm"]
    context = vectors.sparkSession.sparkContext
    graph = context.broadcast(CentroidGraph(fit_centroids(_level(sample, largest), min(CENTROIDS, len(sample), -(-number // LIST)))))

    def post(batches):
        for nodes, values in _arrays(batches):
            lists, distances = graph.value.nearest(_level(values, largest), width=COPIES)
            row, copy = np.nonzero(distances <= 1.1 * distances[:, :1])
            yield _postings(lists[row, copy], nodes[row], values[row])

    postings = landed(distinct.select("node", "v").mapInArrow(post, "list long, node long, v binary"), "postings")
    sizes = np.zeros(len(graph.value.centroids), int)
    for row in postings.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    ends = np.cumsum(sizes)
    starts = ends - sizes
    first, last = starts // BLOCK, (ends - 1) // BLOCK
    homes = [graph.value.nearest(part, width=1)[0][:, 0] for part in np.array_split(_level(sample, largest), len(sample) // 1024 + 1)]
    seen = context.broadcast((sample, np.concatenate(homes)))

    def ask(batches):
        centroids = graph.value.centroids
        for nodes, values in _arrays(batches, 128):
            asked = _level(values, 0.0)
            distances = np.sqrt(np.maximum((asked**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * asked @ centroids.T, 0))
            order = np.argsort(distances, axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            # The nearest centroid alone is no measure: it can be the query itself.
            needed = np.where(before < COPIES * (k + 1), np.take_along_axis(distances, order, axis=1), 0).max(axis=1)
            near = (distances <= ratio * needed[:, None]) & (sizes > 0)
            blocks = pa.array([_blocks(first[lists], last[lists]) for lists in near], pa.list_(pa.int64()))
            # The lists read hold k + 1 vectors of the sample that score this much, so no block
            # need return lower ones. It travels as a last component.
            known, home = seen.value
            floor = np.full(len(nodes), -np.inf)
            if len(known) > k:
                floor = np.partition(np.where(near[:, home], values @ known.T, -np.inf), -k - 1, axis=1)[:, -k - 1]
            floor = floor - 1e-9 * np.sqrt(largest * (values**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([blocks, pa.array(nodes), _binary(np.column_stack([values, floor]))], ["blocks", "node", "v"])

    questions = distinct.join(wanted.select("node").distinct(), "node").select("node", "v").mapInArrow(ask, "blocks array<long>, node long, v binary")
    questions = questions.select(F.explode("blocks").alias("block"), F.lit(True).alias("asks"), "node", "v")
    start, size = (F.get(F.lit(x.tolist()), F.col("list").cast("int")) for x in (starts, sizes))
    block = F.floor((start + F.pmod(F.xxhash64("node"), size)) / BLOCK)
    postings = postings.select(block.alias("block"), F.lit(False).alias("asks"), "node", "v")

    def search(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, block in itertools.groupby(rows, key=lambda row: row[0]):
            held: tuple[dict, dict] = ({}, {})  # by node, as a block can hold several lists of a vector
            for _, asks, node, v in block:
                held[asks][node] = np.frombuffer(v)
            if all(held):
                yield from _best(*(list(x.items()) for x in held), k + 1)

    met = postings.union(questions).repartition("block").sortWithinPartitions("block")
    found = met.mapInArrow(search, "query long, node long, score double").groupBy("query", "node").agg(F.max("score").alias("score"))
    closest = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))).where(F.col("place") <= k + 1)
    named = closest.join(distinct.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    named = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    answers = wanted.withColumnRenamed("id", "query_id").join(named, F.col("query") == wanted["node"]).where("id <> query_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _level(vectors: np.ndarray, largest: float) -> np.ndarray:
    """Adds a component that gives all indexed vectors one norm, so that the largest inner
    product is the smallest distance. Queries get 0 there."""
    missing = np.maximum(largest - (vectors**2).sum(axis=1), 0) if largest else np.zeros(len(vectors))
    return np.column_stack([vectors, np.sqrt(missing)]).astype(np.float32)


def _arrays(batches, rows: int = 1024):
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column("node").to_numpy(), part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)


def _blocks(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The blocks from each list's first to its last, each once."""
    inner = [np.arange(a + 1, b) for a, b in zip(first, last) if b > a + 1]
    return np.unique(np.concatenate([first, last, *inner]))


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def _postings(lists: np.ndarray, nodes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int64)), pa.array(nodes), _binary(values)], ["list", "node", "v"])


def _best(postings: list, questions: list, k: int):
    """The ``k`` best postings of a block for each question, more where the last are tied, and
    none below the question's last component."""
    nodes, values = np.array([n for n, _ in postings]), np.array([v for _, v in postings])
    for start in range(0, len(questions), 512):
        part = questions[start : start + 512]
        asked, floor = np.split(np.array([v for _, v in part]), [-1], axis=1)
        scores = asked @ values.T
        last = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k, None]) if len(nodes) > k else floor
        row, column = np.nonzero(scores >= last - 1e-12 * np.abs(last))
        exact = (asked[row] * values[column]).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.array([n for n, _ in part])[row]), pa.array(nodes[column]), pa.array(exact)], ["query", "node", "score"])
