"""FM-index over a sequence of word numbers.

The index holds the Burrows-Wheeler transform of the sequence as a wavelet matrix, whose
ranks answer backward search, and every ``SAMPLE``-th suffix position, from which matches
are located. All steps work on whole arrays of phrases or matches at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(values: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(values)
    rank = np.unique(values, return_inverse=True)[1].astype("i8") + 1
    length = 1
    while True:
        later = np.zeros(n, "i8")
        later[: n - length] = rank[length:] if length < n else 0
        key = rank * (n + 2) + later
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) > 0
        rank = np.empty(n, "i8")
        rank[order] = np.concatenate([[1], 1 + np.cumsum(steps)])
        if steps.all() or length >= n:
            return order
        length *= 2


class Bits:
    """A bit vector with constant-time counts of ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, "u1")
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype="i8")])

    def ones(self, positions: np.ndarray) -> np.ndarray:
        word, bit = positions >> 6, (positions & 63).astype("u8")
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6] >> (positions & 63).astype("u8")) & np.uint64(1) == 1


class WaveletMatrix:
    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for shift in range(max(int(largest).bit_length(), 1) - 1, -1, -1):
            ones = (values >> shift) & 1 == 1
            self.levels.append((shift, Bits(ones), len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start, end = np.zeros_like(positions), positions
        for shift, bits, zeros in self.levels:
            one = (symbols >> shift) & 1 == 1
            a, b = bits.ones(start), bits.ones(end)
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return end - start

    def at(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(positions)
        for shift, bits, zeros in self.levels:
            one, a = bits.at(positions), bits.ones(positions)
            symbols |= one.astype("i8") << shift
            positions = np.where(one, zeros + a, positions - a)
        return symbols


class WordIndex:
    """Finds every occurrence of phrases in ``values``, an array of numbers above 0."""

    def __init__(self, values: np.ndarray):
        values = np.append(np.asarray(values, "i8"), 0)
        order = suffix_order(values)
        self.largest = int(values.max())
        self.below = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=self.largest + 1))])
        self.transform = WaveletMatrix(values[order - 1], self.largest)
        sampled = order % SAMPLE == 0
        self.sampled, self.samples, self.size = Bits(sampled), order[sampled], len(values)

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffix order that start with each phrase (one per line, all of one length)."""
        start, end = np.zeros(len(phrases), "i8"), np.full(len(phrases), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero(end > start)
            symbols = phrases[live, column]
            known = symbols <= self.largest
            end[live[~known]] = start[live[~known]]
            live, symbols = live[known], symbols[known]
            start[live] = self.below[symbols] + self.transform.rank(symbols, start[live])
            end[live] = self.below[symbols] + self.transform.rank(symbols, end[live])
        return start, end

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Line number of the phrase and position in ``values`` of every occurrence."""
        start, end = self.ranges(phrases)
        counts = np.maximum(end - start, 0)
        which = np.repeat(np.arange(len(phrases)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(start, counts)
        return which, self._positions(rows)

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        found, steps = np.full(len(rows), -1, "i8"), 0
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.sampled.at(rows)
            found[open_[done]] = self.samples[self.sampled.ones(rows[done])] + steps
            open_, rows = open_[~done], rows[~done]
            symbols = self.transform.at(rows)
            rows = self.below[symbols] + self.transform.rank(symbols, rows)
            steps += 1
        return found
