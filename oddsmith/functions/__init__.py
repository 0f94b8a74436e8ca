"""Column expressions: pure ``Column -> Column`` functions, all JVM-side."""

from oddsmith.functions.dates import parse_date, parse_datetime, parse_timestamp, poll_created_at, poll_date
from oddsmith.functions.numeric import round2, cents
from oddsmith.functions.odds import fraction_terms, implied_probability, mask_missing, quote_format
from oddsmith.functions.text import apply_aliases, recode, strip_whitespace, text_between, trim_spaces

__all__ = [
    "apply_aliases",
    "cents",
    "fraction_terms",
    "implied_probability",
    "mask_missing",
    "parse_date",
    "parse_datetime",
    "parse_timestamp",
    "poll_created_at",
    "poll_date",
    "quote_format",
    "recode",
    "round2",
    "strip_whitespace",
    "text_between",
    "trim_spaces",
]
