"""Row filters whose null handling is stated explicitly."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_matching(df: DataFrame, column: Column | str, contains: Iterable[str] = (), patterns: Iterable[str] = ()) -> DataFrame:
    """Keeps rows whose text contains every literal and matches every regular expression."""
    c = _col(column)
    cond = F.lit(True)
    for text in contains:
        cond = cond & F.contains(c, F.lit(text))
    for p in patterns:
        cond = cond & c.rlike(p)
    return df.filter(cond)


def require_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drops rows where any key column is null.

    Written as ``IS NOT NULL`` predicates (not ``na.drop``) so they reach the Parquet scan.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def exclude_value(df: DataFrame, column: Column | str, value) -> DataFrame:
    """Drops rows equal to ``value``; rows where the column is null stay."""
    return df.filter(~_col(column).eqNullSafe(F.lit(value)))


def keep_values(df: DataFrame, column: Column | str, values: Iterable) -> DataFrame:
    """Keeps rows whose value is one of ``values``."""
    return df.filter(_col(column).isin(list(values)))
