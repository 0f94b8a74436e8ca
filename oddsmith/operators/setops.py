"""Set operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stacks tables by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), list(frames))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``columns`` of each distinct row of ``df``.

    Rows are told apart by these columns and a hash of all of them, so wide columns such as
    notes never enter the shuffle. The hash also covers which values are null.
    """
    row = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    return df.select(*columns, row.alias("__row")).distinct().drop("__row")
