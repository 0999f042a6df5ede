"""An FM-index over word numbers: finds phrases by backward search, many at once."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Index of a sequence of runs of words.

    ``symbols`` holds numbers from 1 up; a 0 ends each run, the last one included, and no phrase
    crosses it. The suffixes are sorted by doubling, the preceding symbols stand in a wavelet
    matrix that counts them up to any row, and every ``sample``-th position is kept.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        n = len(symbols)
        order = self._suffixes(symbols)
        before = symbols[order - 1]
        self.before = before
        counts = np.bincount(symbols, minlength=1)
        self.levels: list[tuple[int, int, np.ndarray]] = []
        column = before
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (column >> bit) & 1
            rank = np.zeros(n + 1, np.int32)
            np.cumsum(ones, out=rank[1:])
            self.levels.append((bit, n - int(rank[-1]), rank))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        every = np.arange(len(counts))
        self.shift = np.cumsum(counts) - counts - self._walk(every, np.zeros(len(counts), np.int64))
        kept = (order % sample == 0) | (before == 0)  # a run's first word ends every way back
        self.kept, self.positions = kept, order[kept]
        self.kept_before = np.cumsum(kept) - kept
        self.size = n

    @staticmethod
    def _suffixes(symbols: np.ndarray) -> np.ndarray:
        """Suffix array. Each 0 counts as a symbol of its own, so runs end every comparison."""
        n, ends = len(symbols), symbols == 0
        rank = np.where(ends, np.cumsum(ends) - 1, symbols + np.int64(ends.sum()))
        step = 1
        while True:
            following = np.zeros(n, np.int64)
            following[:-step] = rank[step:] + 1
            key = rank * np.int64(n + int(rank.max(initial=0)) + 2) + following
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate(([False], np.diff(key[order]) != 0))
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(fresh)
            if n == 0 or rank[order[-1]] == n - 1 or step >= n:
                return order
            step *= 2

    def _walk(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, zeros, rank in self.levels:
            ones = rank[rows]
            rows = np.where((symbols >> bit) & 1, zeros + ones, rows - ones)
        return rows

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """First row of ``symbols`` put before what stands at ``rows``."""
        return self.shift[symbols] + self._walk(symbols, rows)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases (one a row, 0 after its end): phrase numbers, positions."""
        known = (phrases < len(self.shift)).all(1) & (lengths > 0)
        alive = np.flatnonzero(known)
        low, high = np.zeros(len(phrases), np.int64), np.where(known, self.size, 0)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            alive = alive[lengths[alive] >= back]
            symbols = phrases[alive, lengths[alive] - back]
            low[alive] = self._step(symbols, low[alive])
            high[alive] = self._step(symbols, high[alive])
            high[alive] = np.maximum(high[alive], low[alive])
            alive = alive[high[alive] > low[alive]]
        counts = high - low
        found = np.repeat(np.arange(len(phrases)), counts)
        first = np.repeat(low - (np.cumsum(counts) - counts), counts)
        return found, self._locate(first + np.arange(len(found)))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions, open_, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            done = self.kept[rows]
            positions[open_[done]] = self.positions[self.kept_before[rows[done]]] + steps
            open_, rows = open_[~done], rows[~done]
            rows = self._step(self.before[rows], rows)
            steps += 1
        return positions
