"""Hashes of word sequences, and which of them are frequent in a table.

Operators that meet on shared word sequences put frequent ones last in their order. Common
passages then never bring unrelated documents together, and no key gathers a large part of
the table. The order may rest on any set of sequences, so results don't depend on it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import landed

FREQUENT_LIMIT = 1 << 20
"""Most frequent sequences that are told apart: 8 MB when shipped to the workers."""

BLOCK = 1 << 16
"""Bytes of text hashed at a time."""


def _powers(base: np.uint64, number: int) -> np.ndarray:
    return np.cumprod(np.full(number, base))


_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
_POWERS, _INVERSES = _powers(_PRIME, BLOCK), _powers(_INVERSE, BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words (runs of bytes other than ASCII white space), in order.

    A word's hash is the polynomial of its bytes, read off running sums over a block of text.
    """
    hashes, start = [], 0
    while start < len(text):
        end = start + BLOCK
        if end < len(text):
            # A block ends at a blank; a word longer than a block makes it longer.
            end = text.rfind(b" ", start + 1, end) if b" " in text[start + 1 : end] else text.find(b" ", end)
            end = end if end > 0 else len(text)
        hashes.append(_block_hashes(text[start:end]))
        start = end
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def _block_hashes(block: bytes) -> np.ndarray:
    codes = np.frombuffer(block, np.uint8)
    blank = np.ones(len(codes) + 2, bool)
    blank[1:-1] = (codes == 32) | (codes - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = (_POWERS, _INVERSES) if len(codes) <= BLOCK else (_powers(_PRIME, len(codes)), _powers(_INVERSE, len(codes)))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; faster than ``np.unique`` on many small arrays."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """63-bit hashes of all windows of ``size`` words, in order; none for shorter texts."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _PRIME + words[k : k + len(total)]
    return mix(total) >> np.uint64(1)


def repeats_within(hashes: list[np.ndarray]) -> pa.RecordBatch:
    """The sequences that occur at least twice in a run of rows, with their counts."""
    values, counts = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_counts=True)
    found = counts > 1
    return pa.RecordBatch.from_arrays([pa.array(values[found].view(np.int64)), pa.array(counts[found])], ["gram", "count"])


def most_frequent(counts: DataFrame, least: int) -> np.ndarray:
    """From rows of ``repeats_within`` the sequences seen at least ``least`` times, sorted.

    Where there are more than ``FREQUENT_LIMIT``, the bound rises until they fit.
    """
    totals = landed(counts.groupBy("gram").agg(F.sum("count").alias("count")).where(F.col("count") >= least), "frequent")
    by_size = totals.groupBy(F.floor(F.log2("count") * 4).alias("size")).count().orderBy(F.desc("size")).collect()
    held, lowest = 0, None
    for row in by_size:
        held += row["count"]
        if held > FREQUENT_LIMIT:
            break
        lowest = row["size"]
    if lowest is None:
        return np.zeros(0, np.uint64)
    grams = totals.where(F.floor(F.log2("count") * 4) >= lowest).select("gram").toArrow()["gram"].to_numpy()
    return np.sort(grams.view(np.uint64))


def among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values are among the chosen ones, a sorted array that isn't empty."""
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def rare_first(grams: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Ranks that order sequences by hash, frequent ones (with the top bit set) after all
    others."""
    if not len(frequent):
        return grams
    return grams | among(grams, frequent).astype(np.uint64) << np.uint64(63)
