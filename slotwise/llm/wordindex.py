"""A compressed full-text index over word numbers, searched backwards for many windows at once."""

from __future__ import annotations

import numpy as np

from slotwise.llm.suffixes import order_by_names


class WaveletMatrix:
    """How often a symbol occurs before a position, from one packed bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        n = len(symbols)
        for level in range(levels - 1, -1, -1):
            zero = (symbols >> level & 1) == 0
            packed = np.packbits(np.concatenate((zero, np.zeros(64 - n % 64, bool))), bitorder="little").view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed))[:-1])).astype(np.int64)
            self.levels.append((level, packed, before, int(zero.sum())))
            symbols = np.concatenate((symbols[zero], symbols[~zero]))

    def follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each position lands after sorting by the bits of its symbol."""
        for level, packed, before, zeros in self.levels:
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            rank = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = np.where(symbols >> level & 1, zeros + at - rank, rank)
        return at


class WordIndex:
    """Suffix order, last column and symbol counts of texts of numbers, each ended by a 0."""

    def __init__(self, numbers: np.ndarray, depth: int):
        self.order = order_by_names(numbers, depth)
        top = int(numbers.max()) + 1
        self._matrix = WaveletMatrix(numbers[self.order - 1], max(top.bit_length(), 1))
        symbols = np.arange(top)
        counts = np.bincount(numbers, minlength=top)
        self._shift = np.cumsum(counts) - counts - self._matrix.follow(symbols, np.zeros(top, np.int64))

    def search(self, numbers: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that begin with the ``length`` numbers before each end: first and last + 1.

        The match grows to the left, one number a step. A window is dropped (0, 0) once fewer than
        two suffixes match, as only its own place is left.
        """
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.order))
        active = np.arange(len(ends))
        for back in range(1, length + 1):
            symbols = numbers[ends[active] - back]
            shift = self._shift[symbols]
            first = self._matrix.follow(symbols, low[active]) + shift
            last = self._matrix.follow(symbols, high[active]) + shift
            more = last - first > 1
            low[active], high[active] = np.where(more, first, 0), np.where(more, last, 0)
            active = active[more]
        return low, high
