"""Fractional odds to implied probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.numeric import round2
from oddsmith.functions.text import trim_spaces


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_number(text: Column) -> Column:
    """Text read as a number and truncated toward zero; null when not numeric."""
    return text.try_cast("double").try_cast("bigint")


def fraction_terms(quote: Column | str) -> tuple[Column, Column]:
    """Numerator and denominator of a quote ``n/d``, ``n`` or ``n.m``.

    The quote is trimmed and split at the first '/'. Each term is read as a number and
    truncated toward zero. A non-numeric numerator is null; a missing, non-numeric or
    zero denominator counts as 1.
    """
    parts = F.split(trim_spaces(_col(quote)), "/", 2)
    numerator = _whole_number(F.get(parts, 0))
    denominator = F.coalesce(F.nullif(_whole_number(F.get(parts, 1)), F.lit(0)), F.lit(1).cast("bigint"))
    return numerator, denominator


def raw_probability(quote: Column | str) -> Column:
    """Unrounded implied probability d / (d + n); null for a non-numeric numerator or d + n = 0."""
    n, d = fraction_terms(quote)
    d_num = d.cast("double")
    return F.when(n.isNotNull(), F.try_divide(d_num, d_num + n.cast("double")))


def implied_probability(quote: Column | str) -> Column:
    """Implied probability of a fractional quote, rounded to 2 decimals (halves to even)."""
    return round2(raw_probability(quote))


def mask_missing(value: Column, raw: Column) -> Column:
    """Nulls a derived value wherever its raw input is null."""
    return F.when(raw.isNotNull(), value)


def quote_format(quote: Column | str) -> Column:
    """Format of a quote after trimming: empty, fraction, whole, decimal or text."""
    t = trim_spaces(_col(quote))
    return (
        F.when(t == "", F.lit("empty"))
        .when(t.rlike("^[0-9]+/[0-9]+$"), F.lit("fraction"))
        .when(t.rlike("^[0-9]+$"), F.lit("whole"))
        .when(t.rlike("^[0-9]+\\.[0-9]+$"), F.lit("decimal"))
        .otherwise(F.lit("text"))
    )
