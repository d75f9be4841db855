"""A compressed full-text index (FM-index) over sequences of numbers.

The Burrows-Wheeler transform of the text is kept in a wavelet tree, level by
level as packed bits with counts for each block.  Backward search narrows the
interval of sorted suffixes that start with a pattern, one symbol at a time
from the pattern's end, for many patterns at once.
"""

from __future__ import annotations

import numpy as np


class PackedBits:
    """Bits in 64-bit blocks, with the number of ones before each block."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)[:-1]])
        self.zeros = len(bits) - int(bits.sum())

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        block = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class WaveletTree:
    """Counts a symbol's occurrences before any place of a sequence."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.levels = []
        for bit in range(int(most).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, PackedBits(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def narrow(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``low`` and ``high`` followed down to where each symbol's own
        occurrences lie; places of different symbols can't be compared."""
        for bit, level in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            a, b = level.ones_before(low), level.ones_before(high)
            low, high = np.where(one, level.zeros + a, low - a), np.where(one, level.zeros + b, high - b)
        return low, high


class FMIndex:
    """An index for patterns of up to ``depth`` symbols.  Symbols are numbers
    from 1; 0 stands between texts."""

    def __init__(self, text: np.ndarray, depth: int):
        # Suffixes sorted by their first `depth` symbols or more: each round
        # doubles what the ranks cover.
        rank, covered = text.astype(np.int64), 1
        while True:
            ahead = np.concatenate([rank[covered:], np.full(min(covered, len(rank)), -1)]) + 1
            keys = rank * (int(ahead.max()) + 1) + ahead
            order = np.argsort(keys, kind="stable")
            steps = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
            rank = np.empty_like(steps)
            rank[order] = steps
            covered *= 2
            if covered >= depth:
                break
        self.suffixes = order
        most = int(text.max())
        self.tree = WaveletTree(text[order - 1], most)
        self.firsts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=most + 1))])
        # Where the tree puts the first occurrence of each symbol.
        symbols = np.arange(most + 1)
        self.bases = self.tree.narrow(symbols, np.zeros_like(symbols), np.zeros_like(symbols))[0]

    def search(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``ends``, the interval of suffixes that start with the
        ``length`` symbols of ``text`` before it; empty if none does."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.suffixes))
        for back in range(1, length + 1):
            low, high = self.extend(text[ends - back], low, high)
        return low, high

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of patterns with one more symbol each in front."""
        low, high = self.tree.narrow(symbols, low, high)
        shift = self.firsts[symbols] - self.bases[symbols]
        return low + shift, high + shift


def earliest_matches(texts: list[np.ndarray], places: np.ndarray, length: int) -> list[np.ndarray]:
    """For each run of ``length`` symbols in each text, the smallest place at
    which an equal run starts in any of them.  ``places`` are the (sortable)
    places of the texts' first symbols; the next symbol's is larger by one."""
    sizes = np.array([len(t) for t in texts])
    _, symbols = np.unique(np.concatenate(texts), return_inverse=True)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    own = np.arange(len(symbols)) + np.repeat(np.arange(len(texts)), sizes)
    text[own] = symbols + 1
    index = FMIndex(text, length)
    where = np.full(len(text), np.iinfo(np.int64).max)
    where[own] = np.repeat(places - starts, sizes) + own
    runs = np.maximum(sizes - length + 1, 0)
    begins = np.repeat(starts - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
    low, high = index.search(text, begins + length, length)
    # Intervals of different runs don't overlap, so each has one minimum.
    lows, first, line = np.unique(low, return_index=True, return_inverse=True)
    edges = np.stack([lows, high[first]], axis=1).ravel()
    ordered = np.append(where[index.suffixes], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(ordered, edges)[::2] if len(lows) else lows
    return np.split(least[line], np.cumsum(runs)[:-1])
