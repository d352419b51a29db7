"""A full-text index over a sequence of integers, searched for many patterns at once.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix, which answers
how often a symbol occurs before a position. Backward search narrows every pattern to a
range of suffixes; their places follow from suffix positions kept at every eighth place.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class FmIndex:
    """Indexes ``text``, an array of symbols from 1 up to ``largest``."""

    def __init__(self, text: np.ndarray, largest: int):
        suffixes = _suffix_array(np.append(text, 0))
        self.size = len(suffixes)
        transform = np.append(text, 0)[suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(transform, minlength=largest + 1))])
        self.sampled = suffixes % SAMPLE_EVERY == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]
        # For each bit from the highest: how many ones lie before each position. The
        # symbols are then parted by that bit, zeros first, for the next level.
        self.ones, self.zeros = [], []
        self.bits = range(int(largest).bit_length())[::-1]
        for bit in self.bits:
            ones = (transform >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            transform = np.concatenate([transform[ones == 0], transform[ones == 1]])

    def _rank(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position of the transform."""
        start = np.zeros_like(before)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            set_bit = (symbols >> bit) & 1 == 1
            before = np.where(set_bit, zeros + ones[before], before - ones[before])
            start = np.where(set_bit, zeros + ones[start], start - ones[start])
        return before - start

    def _symbol(self, at: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros):
            set_bit = ones[at + 1] - ones[at]
            symbols = symbols * 2 + set_bit
            at = np.where(set_bit == 1, zeros + ones[at], at - ones[at])
        return symbols

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each row of ``patterns``, which are all of one length."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for symbols in patterns.T[::-1]:
            low = self.first[symbols] + self._rank(symbols, low)
            high = self.first[symbols] + self._rank(symbols, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place in the text of each suffix, given by its row."""
        places, steps, open_rows = np.empty_like(rows), 0, np.arange(len(rows))
        while len(open_rows):
            done = self.sampled[rows]
            places[open_rows[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            open_rows, rows = open_rows[~done], rows[~done]
            symbols = self._symbol(rows)
            rows, steps = self.first[symbols] + self._rank(symbols, rows), steps + 1
        return places


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the length they are sorted on."""
    ranks, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        pairs = ranks * (len(text) + 1)
        pairs[:-step] += ranks[step:] + 1
        order = np.argsort(pairs, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pairs[order]) != 0)])
        if new[-1] == len(text) - 1:
            return order
        ranks[order] = new
        step *= 2
