"""A compressed full-text index over integer sequences: a Burrows-Wheeler transform in a
wavelet matrix of packed bits, searched backwards for many patterns at a time."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts a symbol before a position, for arrays of symbols and positions."""

    def __init__(self, values: np.ndarray, symbols: int):
        self._shifts = range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1)
        self._levels = []
        for shift in self._shifts:
            ones = (values >> shift & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(-len(ones) % 64 + 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self._levels.append((packed, before, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
        every = np.arange(symbols)
        self._first = np.zeros(symbols, np.int64)
        self._first = self.count(every, np.zeros(symbols, np.int64))

    def count(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        at = positions
        for shift, (packed, before, zeros) in zip(self._shifts, self._levels):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at - self._first[symbols]


class FmIndex:
    """Index of a text of symbols from 1 on."""

    def __init__(self, text: np.ndarray):
        text = np.r_[text, 0]
        order = _suffix_order(text)
        symbols = int(text.max()) + 1
        self._before = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self._last = WaveletMatrix(text[order - 1], symbols)

    def repeated(self, text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """Whether the ``size`` symbols of ``text`` from each start occur twice or more in the
        index. A search ends as soon as at most one place is left."""
        symbol = text[starts + size - 1]
        low, high = self._before[symbol], self._before[symbol + 1]
        open_ = np.flatnonzero(high - low > 1)
        low, high = low[open_], high[open_]
        for step in range(size - 2, -1, -1):
            symbol = text[starts[open_] + step]
            low = self._before[symbol] + self._last.count(symbol, low)
            high = self._before[symbol] + self._last.count(symbol, high)
            more = high - low > 1
            open_, low, high = open_[more], low[more], high[more]
        found = np.zeros(len(starts), bool)
        found[open_] = True
        return found


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in order, by doubling the length compared."""
    ranks, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros(len(ranks), np.int64)
        following[:-step] = ranks[step:] + 1
        keys = ranks * (len(ranks) + 1) + following
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.r_[0, np.cumsum(keys[1:] != keys[:-1])]
        if new[-1] == len(ranks) - 1:
            return order
        ranks[order] = new
        step *= 2
