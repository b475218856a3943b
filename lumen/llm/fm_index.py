"""An FM-index over a sequence of small integers, built and searched with whole arrays."""

from __future__ import annotations

import numpy as np

GAP = 0


class FMIndex:
    """Finds where patterns occur in ``sequence``.

    Symbols are positive; ``GAP`` (0) parts texts and is in no pattern. Every gap sorts as a symbol of its own,
    so suffixes differ after the longest run without a gap at the latest.

    The Burrows-Wheeler transform is kept as a wavelet tree, one level of bits for each binary digit of a symbol,
    with running counts of ones; suffix positions are kept at every ``sample``-th place and after each gap.
    """

    def __init__(self, sequence: np.ndarray, sample: int = 8):
        sequence = np.append(np.asarray(sequence, np.int64), GAP)
        size = len(sequence)
        order, rank = _sort_suffixes(sequence)
        before = sequence[order - 1]
        self.digits = range(max(1, int(sequence.max()).bit_length()) - 1, -1, -1)
        self.ones, self.zeros, level = [], [], before
        for digit in self.digits:
            bits = (level >> digit) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bits))))
            self.zeros.append(size - int(self.ones[-1][-1]))
            level = np.concatenate((level[bits == 0], level[bits == 1]))
        self.before, self.size = before, size
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(sequence))))
        known = (order % sample == 0) | (before == GAP)
        self.position = np.where(known, order, -1)

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before ``at``."""
        low = np.zeros_like(at)
        for digit, ones, zeros in zip(self.digits, self.ones, self.zeros, strict=True):
            bit = (symbols >> digit) & 1 == 1
            low, at = (np.where(bit, zeros + ones[x], x - ones[x]) for x in (low, at))
        return at - low

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns, one in each row, left-aligned and ``lengths`` long."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for k in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbols = patterns[live, k]
            known = symbols < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            base = self.smaller[symbols]
            low[live], high[live] = base + self.rank(symbols, low[live]), base + self.rank(symbols, high[live])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern number and position of every suffix in the ranges."""
        many = np.maximum(high - low, 0)
        pattern = np.repeat(np.arange(len(many)), many)
        row = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        steps = np.zeros(len(row), np.int64)
        while len(todo := np.flatnonzero(self.position[row] < 0)):
            symbols = self.before[row[todo]]
            row[todo] = self.smaller[symbols] + self.rank(symbols, row[todo])
            steps[todo] += 1
        return pattern, self.position[row] + steps


def _sort_suffixes(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order and ranks of all suffixes, by doubling the sorted length."""
    size = len(sequence)
    gaps = sequence == GAP
    rank = np.where(gaps, np.cumsum(gaps) - 1, sequence + gaps.sum())
    length = 1
    while True:
        follow = np.full(size, -1)
        follow[: size - length] = rank[length:] if length < size else follow[:0]
        key = rank * (size + int(sequence.max()) + 2) + follow + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) > 0)))
        rank = np.empty(size, np.int64)
        rank[order] = new
        if new[-1] == size - 1:
            return order, rank
        length *= 2
