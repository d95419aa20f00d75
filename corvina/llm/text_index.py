"""Compressed full-text index over words: suffix order, the words before the
suffixes in a wavelet tree, and backward search for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Numbers of a sequence by their bits, highest first. Each level keeps one bit
    per number, with those whose bit is 0 moved before the others for the next."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        begin = np.zeros(largest + 1, np.int64)
        symbols = np.arange(largest + 1)
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (values >> shift & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(values) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            level = words, before, len(values) - int(before[-1]), shift
            self.levels.append(level)
            begin = self._down(level, symbols, begin)
            values = np.concatenate([values[~bits], values[bits]])
        self.begin = begin

    @staticmethod
    def _down(level: tuple, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        words, before, zeros, shift = level
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[word] + np.bitwise_count(words[word] & below)
        return np.where(symbols >> shift & 1, zeros + ones, at - ones)

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        for level in self.levels:
            at = self._down(level, symbols, at)
        return at - self.begin[symbols]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Places of ``symbols`` by what follows from there, by doubling the compared
    length until no two are equal."""
    rank, length, n = symbols.astype(np.int64), 1, len(symbols)
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - length)] = rank[length:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + after
        order = np.argsort(key)
        in_order = key[order]
        steps = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])[:n]
        rank = np.empty(n, np.int64)
        rank[order] = steps
        if not n or steps[-1] == n - 1:
            return order
        length *= 2


class WordIndex:
    """Index over texts given as arrays of word hashes."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(text) for text in texts], np.int64)
        #: Where each text begins. An end mark follows each text.
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        distinct, numbers = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_inverse=True)
        self.symbols = np.zeros(int(lengths.sum()) + len(texts), np.int64)
        inside = np.ones(len(self.symbols), bool)
        inside[self.starts + lengths] = False
        self.symbols[inside] = numbers + 1
        # every end mark differs while sorting, so that no match crosses it
        marked = self.symbols + len(texts)
        marked[~inside] = np.arange(len(texts))
        self.places = suffix_order(marked)
        self.tree = WaveletTree(self.symbols[self.places - 1], len(distinct))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.symbols, minlength=len(distinct) + 1))])

    def repeats(self, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the stretches of ``length`` words that end before ``ends``, those that
        occur more than once, by their start, and the first place of each.

        Backward search takes one more word to the left in every step. A match that is
        left with one place is the stretch itself and drops out."""
        for step in range(1, length + 1):
            word = self.symbols[ends - step]
            if step == 1:
                low, high = self.smaller[word], self.smaller[word + 1]
            else:
                low = self.smaller[word] + self.tree.rank(word, low)
                high = self.smaller[word] + self.tree.rank(word, high)
            several = high - low > 1
            ends, low, high = ends[several], low[several], high[several]
        matches, which = np.unique(low, return_inverse=True)
        if not len(matches):
            return ends, ends
        stop = np.zeros(len(matches), np.int64)
        stop[which] = high
        # smallest place between the bounds of each match
        bounds = np.stack([matches, stop], axis=1).ravel()
        first = np.minimum.reduceat(np.append(self.places, len(self.symbols)), bounds)[::2]
        return ends - length, first[which]
