"""Joins: enrichment, alignment of sources on a spine, dimension lookups, opponent values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Joins to dimension tables carry no hint: the planner broadcasts a side only while its
# size (file statistics, or the measured shuffle size under AQE) is below
# spark.sql.autoBroadcastJoinThreshold, and uses a shuffle join beyond it.


def enrich(left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left equi-join; non-key columns present on both sides get the suffixes."""
    keys = list(keys)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), on=keys, how="left")


def align_sources(spine: DataFrame, sources: Sequence[tuple[DataFrame, Sequence[str]]], keys: Sequence[str]) -> DataFrame:
    """Left-joins each source's columns onto the spine, in turn, on ``keys``.

    Null keys never match (SQL equality), and a key repeated in a source multiplies spine
    rows, as a SQL left join does.
    """
    keys = list(keys)
    out = spine
    for df, cols in sources:
        out = out.join(df.select(*keys, *cols), on=keys, how="left")
    return out


def lookup(df: DataFrame, column: str, dimension: DataFrame, dim_key: str, dim_value: str, out: str) -> DataFrame:
    """Maps ``column`` through a dimension table; unknown values give null."""
    dim = dimension.select(F.col(dim_key).alias("__k"), F.col(dim_value).alias(out))
    dim = dim.dropDuplicates(["__k"])
    return df.join(dim, df[column] == dim["__k"], "left").drop("__k")


def opponent_value(df: DataFrame, group_keys: Sequence[str], side: str, pairs: Mapping[str, str], value: str, out: str) -> DataFrame:
    """For each row, ``value`` of the opposing side's row in the same group.

    ``pairs`` maps a side to its opponent. The result is null for sides without an
    opponent, and unless the group holds exactly one opponent row.
    """
    group_keys = list(group_keys)
    opponents = list(dict.fromkeys(pairs.values()))
    aggs = []
    for i, s in enumerate(opponents):
        is_s = F.col(side) == F.lit(s)
        aggs += [
            F.count(F.when(is_s, F.lit(1))).alias(f"__n{i}"),
            F.max(F.when(is_s, F.col(value))).alias(f"__v{i}"),
        ]
    per_group = df.groupBy(*group_keys).agg(*aggs)
    expr: Column = F.lit(None)
    branches = None
    for own, opp in pairs.items():
        i = opponents.index(opp)
        v = F.when(F.col(f"__n{i}") == 1, F.col(f"__v{i}"))
        branches = F.when(F.col(side) == own, v) if branches is None else branches.when(F.col(side) == own, v)
    expr = branches if branches is not None else expr
    joined = df.join(per_group, on=group_keys, how="left")
    return joined.withColumn(out, expr.cast(df.schema[value].dataType)).drop(
        *[f"__n{i}" for i in range(len(opponents))], *[f"__v{i}" for i in range(len(opponents))]
    )


def attach_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Adds derived columns beside the keys; the keys never leave the row, so no join is needed."""
    return df.withColumns(dict(exprs))
