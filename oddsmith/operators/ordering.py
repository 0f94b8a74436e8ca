"""Ordering of final outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by each key in code-point order (Spark compares strings as UTF-8 bytes), nulls last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
