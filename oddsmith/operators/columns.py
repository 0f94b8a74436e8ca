"""Projections: select and rename, drop, prune empty columns, pick columns by name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Selects ``source -> target`` columns in the given order (a source may be copied twice)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Removes the listed columns; names that are absent are ignored."""
    return df.drop(*list(names))


def match_columns(df: DataFrame, pattern: str | None = None, exclude: Iterable[str] = ()) -> list[str]:
    """Column names matching ``pattern`` (a regular expression), minus ``exclude``."""
    skip = set(exclude)
    rx = re.compile(pattern) if pattern else None
    return [c for c in df.columns if c not in skip and (rx is None or rx.search(c))]


def drop_empty_columns(df: DataFrame, candidates: Iterable[str] | None = None) -> DataFrame:
    """Removes columns that are null in every row.

    This needs the data, so it costs one aggregation job (a single partial-aggregated
    pass over the candidates), after which the column list is known.
    """
    names = list(candidates) if candidates is not None else list(df.columns)
    if not names:
        return df
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(names)]).first()
    empty = [c for i, c in enumerate(names) if counts[f"c{i}"] == 0]
    return df.drop(*empty)


def fill_missing(df: DataFrame, cols: Iterable[str], value=0.0) -> DataFrame:
    """Replaces nulls in ``cols`` with ``value``; ``value=None`` leaves the columns as they are.

    Market prices use this: a missing offer reads as a zero price.
    """
    if value is None:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def add_spreads(df: DataFrame, pairs) -> DataFrame:
    """Adds ``name = round2(a - b)`` for each ``name: (a, b)``; null when either input is null."""
    from oddsmith.functions.numeric import round2

    return df.withColumns({name: round2(F.col(a) - F.col(b)) for name, (a, b) in pairs.items()})
