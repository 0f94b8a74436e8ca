"""Date and time parsing with explicit formats; text that does not parse becomes null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poll end dates: mostly M/d/yy (two-digit years read as 20yy), some ISO dates.
POLL_DATE_FORMATS = ("M/d/yy", "yyyy-MM-dd")
# Poll publication times.
POLL_CREATED_FORMAT = "M/d/yy H:mm"
# Published averages and model A runs.
US_DATE_FORMAT = "M/d/yyyy"
# Model A run times, with two spaces before the day.
MODEL_A_TIMESTAMP_FORMAT = "HH:mm:ss  d MMM yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: Sequence[str]) -> Column:
    """The first format that parses wins; null when none does."""
    column = _col(c)
    return F.coalesce(*[F.try_to_date(column, f) for f in formats])


def parse_timestamp(c: Column | str, formats: Sequence[str]) -> Column:
    """Timestamp in the session time zone (UTC for every job here); null when unparseable."""
    column = _col(c)
    return F.coalesce(*[F.try_to_timestamp(column, F.lit(f)) for f in formats])


def poll_date(c: Column | str) -> Column:
    return parse_date(c, POLL_DATE_FORMATS)


def poll_created_at(c: Column | str) -> Column:
    return parse_timestamp(c, [POLL_CREATED_FORMAT])


def parse_datetime(c: Column | str, formats: Sequence[str]) -> Column:
    """Text to timestamp with an explicit list of formats (first match wins; null if none)."""
    return parse_timestamp(c, formats)
