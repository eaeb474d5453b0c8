"""A full-text index over one shard of a corpus, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

# Every so many places of the sequence keep their position; the others are found by walking.
SAMPLING = 16


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by sorting on prefixes of doubling length."""
    n = len(sequence)
    rank, length = np.unique(sequence, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - length] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[1:] = key[order][1:] != key[order][:-1]
        rank[order] = np.cumsum(new) - 1
        length *= 2
        if new.all() or length >= n:
            return np.argsort(rank, kind="stable")


class WaveletTree:
    """Counts of a symbol before a place, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.int32))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start, end = np.zeros_like(places), places
        for level, bit in enumerate(range(self.bits - 1, -1, -1)):
            ones, one = self.ones[level], (symbols >> bit) & 1 == 1
            start = np.where(one, self.zeros[level] + ones[start], start - ones[start])
            end = np.where(one, self.zeros[level] + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Backward search over a sequence of symbols from 0 upwards; an end mark of its own sorts before them."""

    def __init__(self, sequence: np.ndarray):
        self.sequence = np.append(sequence + 1, 0).astype(np.int64)
        order = suffix_order(self.sequence)
        self.last = self.sequence[order - 1]
        self.tree = WaveletTree(self.last, max(1, int(self.sequence.max()).bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(self.sequence))])
        self.sampled = order % SAMPLING == 0
        self.at = np.where(self.sampled, order, -1)

    def __len__(self) -> int:
        return len(self.sequence)

    def _step(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self.tree.rank(symbols, places)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find equally long phrases, one in each row: the phrase and the position of every occurrence."""
        phrases = phrases + 1
        alive = np.flatnonzero((phrases < len(self.before) - 1).all(1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[alive, column]
            low, high = self._step(symbols, low), self._step(symbols, high)
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
        count = high - low
        ends = np.cumsum(count)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - (ends - count), count)
        return np.repeat(alive, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, walking left from each to the next one that is sampled."""
        found, steps = np.full(len(rows), -1), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            found[left[done]] = self.at[rows[done]] + steps
            left, rows = left[~done], rows[~done]
            rows = self._step(self.last[rows], rows)
            steps += 1
        return found
