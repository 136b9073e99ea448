"""An FM-index over a sequence of numbers, in numpy.

It answers many searches at once: each step of a search is one operation on
arrays that hold all patterns.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order, by prefix doubling.

    The last symbol must be the smallest and occur once.
    """
    _, rank = np.unique(symbols, return_inverse=True)
    n, width = len(symbols), 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - width)] = rank[width:] + 1
        key = rank.astype(np.int64) * (n + 1) + following
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = steps
        if steps[-1] == n - 1:
            return order
        width *= 2


class WaveletTree:
    """Counts how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit) & 1
            upto = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, upto, len(symbols) - int(upto[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        first = np.zeros_like(position)
        for bit, upto, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            first = np.where(one, zeros + upto[first], first - upto[first])
            position = np.where(one, zeros + upto[position], position - upto[position])
        return position - first


class FMIndex:
    """Finds all places at which patterns occur in ``symbols`` (numbers from 1)."""

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.concatenate([symbols, [0]]).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % self.SAMPLE == 0, order, -1)

    def _extend(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.tree.rank(symbol, position)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of patterns of one length (a row each): the suffix ranges."""
        known = (patterns < len(self.before) - 1).all(axis=1)
        patterns = np.where(known[:, None], patterns, 0)
        low = np.zeros(len(patterns), np.int64)
        high = np.where(known, len(self.last), 0)
        for symbol in patterns.T[::-1]:
            low, high = self._extend(symbol, low), self._extend(symbol, high)
        return low, np.where(known, high, low)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all suffixes in the ranges, and the range that each is from."""
        sizes = np.maximum(high - low, 0)
        owner = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        steps = np.zeros(len(at), np.int64)
        while (open_ := np.flatnonzero(self.sampled[at] < 0)).size:
            at[open_] = self._extend(self.last[at[open_]], at[open_])
            steps[open_] += 1
        return self.sampled[at] + steps, owner
