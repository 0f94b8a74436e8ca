"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column | str) -> Column:
    """Rounds to 2 decimals with halves to even, as ``rint(x * 100) / 100``.

    Adding 0.0 turns -0.0 into 0.0. Null stays null.
    """
    column = F.col(c) if isinstance(c, str) else c
    return F.rint(column * 100) / 100 + F.lit(0.0)


def cents(c: Column | str) -> Column:
    """A 2-decimal probability as a whole number of cents (BIGINT)."""
    column = F.col(c) if isinstance(c, str) else c
    return F.rint(column * 100).cast("bigint")
