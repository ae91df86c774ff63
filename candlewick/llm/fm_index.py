"""An FM-index over a sequence of small integers, for searching many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in sorted order.

    Zeros end a run and count as different from each other (earlier ones first), so the
    sort needs as many doublings as the longest run without a zero.
    """
    breaks = text == 0
    rank = np.where(breaks, np.cumsum(breaks), text + np.count_nonzero(breaks)).astype(np.int64)
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step or None] = rank[step:] if step < len(rank) else 0
        key = rank * (rank.max() + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty_like(rank)
        new[order] = np.concatenate(([1], 1 + np.cumsum(key[order][1:] != key[order][:-1])))
        if new.max() == len(text) or step >= len(text):
            return order
        rank, step = new, step * 2


class FMIndex:
    """Wavelet-tree ranks over the Burrows-Wheeler transform, with sampled positions.

    ``text`` holds symbols from 1 to ``symbols``, and zeros where nothing may match.  It must
    end with a zero.
    """

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 16):
        order = suffix_array(text)
        before = text[order - 1]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols + 1))))
        # A run's first position is always sampled: steps back never have to cross a zero.
        marked = (order % sample == 0) | (before == 0)
        self.marked, self.marks = marked, np.concatenate(([0], np.cumsum(marked)))
        self.sampled = order[marked]
        self.bits = max(1, symbols.bit_length())
        self.levels = []  # per bit, from the highest: ones before each place, and the number of zeros
        symbols = before
        for bit in range(self.bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((np.concatenate(([0], np.cumsum(ones, dtype=np.int32))), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.before = before

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        start = np.zeros_like(place)
        for level, (ones, zeros) in enumerate(self.levels):
            bit = (symbol >> (self.bits - 1 - level) & 1).astype(bool)
            place = np.where(bit, zeros + ones[place], place - ones[place])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return place - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of equally long phrases (one per row): first and end row of each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, column]
            low[alive] = self.starts[symbol] + self.rank(symbol, low[alive])
            high[alive] = self.starts[symbol] + self.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the given rows, found by stepping back to a sampled one."""
        found, steps, rows = np.zeros(len(rows), np.int64), 0, rows.copy()
        open_ = np.arange(len(rows))
        while len(open_):
            here = rows[open_]
            done = self.marked[here]
            found[open_[done]] = self.sampled[self.marks[here[done]]] + steps
            open_, here = open_[~done], here[~done]
            symbol = self.before[here]
            rows[open_] = self.starts[symbol] + self.rank(symbol, here)
            steps += 1
        return found
