"""A compressed full-text index over rows of small integers, with searches for many patterns at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8
END, GAP = 0, 1
"""Symbols with a meaning of their own: the end of the whole text, and a place no pattern may span."""


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of `text` start, in ascending order (by prefix doubling). The last symbol must be
    smaller than all others."""
    n, bits = len(text), max(1, int(text.max()).bit_length())
    width = max(1, 62 // bits)
    padded = np.concatenate([text.astype(np.int64), np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(width):
        key = key << bits | padded[i : i + n]
    while True:
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        if new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        key, width = rank * (n + 1) + following, 2 * width


class FMIndex:
    """Index of `text`, whose symbols are at least GAP; END is put after it."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text.astype(np.int64), [END]])
        order = suffix_order(text)
        self.before = text[order - 1]  # the transformed text: the symbol ahead of each suffix
        self.size = len(text)
        self.bits = max(1, int(text.max()).bit_length())
        self.first = np.searchsorted(np.sort(text), np.arange((1 << self.bits) + 1))
        self.sampled = order % SAMPLE_EVERY == 0
        self.positions = np.where(self.sampled, order, -1)
        # A wavelet tree, level by level: how many symbols with a 1 in that bit stand before each place.
        self.ones, symbols = [], self.before
        for bit in reversed(range(self.bits)):
            ones = symbols >> bit & 1
            self.ones.append(np.concatenate([[0], np.cumsum(ones)]))
            symbols = symbols[np.argsort(ones, kind="stable")]
        self.begins = self._descend(np.arange(1 << self.bits), np.zeros(1 << self.bits, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ones in zip(reversed(range(self.bits)), self.ones, strict=True):
            zeros = self.size - ones[-1]
            place = np.where(symbol >> bit & 1, zeros + ones[place], place - ones[place])
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transformed text before each place."""
        return self._descend(symbol, place) - self.begins[symbol]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence. A pattern is a row's first `length` symbols."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        alive = np.flatnonzero((lengths > 0) & (np.where(np.arange(patterns.shape[1]) < lengths[:, None], patterns, 0).max(1) < 1 << self.bits))
        missing = np.ones(len(patterns), bool)
        missing[alive] = False
        high[missing] = 0
        for back in range(1, int(lengths.max(initial=0)) + 1):
            alive = alive[(low[alive] < high[alive])]
            now = alive[lengths[alive] >= back]
            symbol = patterns[now, lengths[now] - back]
            low[now] = self.first[symbol] + self.rank(symbol, low[now])
            high[now] = self.first[symbol] + self.rank(symbol, high[now])
        counts = np.maximum(high - low, 0)
        pattern = np.repeat(np.arange(len(patterns)), counts)
        rows = np.arange(len(pattern)) - np.repeat(np.cumsum(counts) - counts - low, counts)
        return pattern, self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes given by their place in the order: walk back to a sampled one."""
        rows, found, steps = rows.copy(), np.full(len(rows), -1, np.int64), 0
        open_ = np.arange(len(rows))
        while open_.size:
            here = self.sampled[rows[open_]]
            found[open_[here]] = self.positions[rows[open_[here]]] + steps
            open_ = open_[~here]
            symbol = self.before[rows[open_]]
            rows[open_] = self.first[symbol] + self.rank(symbol, rows[open_])
            steps += 1
        return found
