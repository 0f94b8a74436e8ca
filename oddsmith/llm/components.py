"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import landed


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels each node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Alternates two steps: each node links its larger neighbours to its smallest one, then its
    smaller neighbours and itself. Every round is written to shared storage, and the number
    of edges never grows, so a node with very many neighbours costs no more than its edges.
    Returns ``node`` and ``component`` for nodes that occur in an edge between two nodes.
    """
    edges = landed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = landed(large, "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(lowest.select("a", F.col("low").alias("b"))).distinct()
        edges = landed(small, "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour at most, which has none itself."""
    held = edges.agg(F.count("*").alias("all"), F.count_distinct("a").alias("nodes")).first()
    return held["all"] == held["nodes"] and edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
