"""String expressions: alias rules, marker cuts, whitespace and whole-value recodes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping names: ASCII white space, the
# Unicode separators, the information separators U+001C-U+001F and NEXT LINE (U+0085).
UNICODE_WHITESPACE = "[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(text: str) -> str:
    """A regular expression matching ``text`` literally."""
    return "\\Q" + text + "\\E"


def apply_aliases(c: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    """Ordered literal substring replacements, applied left to right."""
    out = _col(c)
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def strip_whitespace(c: Column | str) -> Column:
    """Strips leading and trailing white space, Unicode separators included.

    ``trim`` only removes spaces; tabs, newlines and no-break spaces need a pattern.
    """
    return F.regexp_replace(_col(c), f"^{UNICODE_WHITESPACE}+|{UNICODE_WHITESPACE}+$", "")


def trim_spaces(c: Column | str) -> Column:
    """Strips leading and trailing ASCII white space (space, tab, newline, CR, FF, VT)."""
    return F.regexp_replace(_col(c), "^\\s+|\\s+$", "")


def text_between(c: Column | str, start: str, end_pattern: str) -> Column:
    """Text after the first literal ``start`` up to the next match of ``end_pattern``.

    The whole remainder is returned when the end pattern does not match, and null when
    the start marker is absent.
    """
    after = F.get(F.split(_col(c), literal_pattern(start), 2), 1)
    return F.get(F.split(after, end_pattern, 2), 0)


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replaces whole values found in ``mapping``; other values pass through."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    column = _col(c)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), column), column)


def spelling_key(c: Column | str) -> Column:
    """A name's canonical spelling: two names agree when they differ only in case, in hyphens for
    blanks, in outer white space or in zeros before a final number that stands apart."""
    folded = F.lower(F.upper(_col(c)))
    spaced = F.trim(F.regexp_replace(folded, f"(?:{UNICODE_WHITESPACE}|[-\u2010\u2011])+", " "))
    return F.regexp_replace(spaced, "(?<= )0+(?=[0-9]+$)", "")
