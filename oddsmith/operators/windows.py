"""Latest-per-key and group-size filters, written as aggregations.

Picking "the newest row per key" is a ``max`` over a struct whose leading fields are the
ordering keys. Unlike ``row_number()`` over a window, this aggregate has a map-side
partial step (planned as a sort aggregate, as struct buffers do not fit a hash map): each
task keeps one candidate per key before the shuffle, so a key holding a large share of
the rows never lands whole in one task. Struct comparison
puts nulls first, so null ordering values lose. Every payload column is also part of
the struct, which makes the winner deterministic even among rows tied on the ordering
keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple (nulls lose).

    ``order`` columns are compared left to right; to prefer a smaller value, negate it.
    ``cols`` are the payload columns returned beside the keys (default: all others).
    """
    keys = list(keys)
    payload = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    ordered = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, *[F.col(c) for c in payload])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    Rows whose ordering values are null should be filtered first, as nulls sort first.
    """
    keys = list(keys)
    payload = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    ordered = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ordered, *[F.col(c) for c in payload])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def rows_of_latest(df: DataFrame, group_keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """All rows of each group whose ``order_cols`` equal the group's largest tuple.

    The per-group maximum is a partial-aggregated reduction; the rows are then kept by a
    semi join on the group keys and the winning values, which AQE may broadcast or split
    when a group is skewed.
    """
    group_keys = list(group_keys)
    best = df.groupBy(*group_keys).agg(F.max(F.struct(*[F.col(c) for c in order_cols])).alias("__best"))
    best = best.select(*group_keys, *[F.col(f"__best.{c}").alias(c) for c in order_cols])
    return df.join(best, on=[*group_keys, *order_cols], how="left_semi")


def keep_groups(df: DataFrame, key: str, min_rows: int = 2) -> DataFrame:
    """Keeps rows whose ``key`` group has at least ``min_rows`` rows; a null key is dropped.

    The sizes come from a partial-aggregated count joined back on the key, so a hot key is
    handled by the join's skew split rather than by one window task.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= min_rows)
    return df.join(sizes.select(key), on=key, how="left_semi")
