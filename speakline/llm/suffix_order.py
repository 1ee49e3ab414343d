"""Suffix sorting with a difference cover, vectorised."""

from __future__ import annotations

import numpy as np


def _names(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(the order of the rows, a dense number for each row in that order), by several columns of small numbers."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + bits > 62:
            key = np.unique(key, return_inverse=True)[1]
        key = key << bits | column
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    name = np.empty(len(key), np.int64)
    name[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]])[: len(key)])
    return order, name


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes of `text` (numbers of 1 and more) start, in the order of their first `depth` numbers.

    Positions that are not divisible by 3 are the sample: any two suffixes reach it together after at most two
    steps. Samples are sorted by their first three numbers and named by rank; while names repeat, the text of
    names is sorted the same way. The remaining suffixes then follow from their first number and the
    sample's order, and both are merged.
    """
    n = len(text)
    s = np.concatenate([text, np.zeros(4, text.dtype)]).astype(np.int64)
    one, two = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([one, two])
    order, name = _names([s[sample], s[sample + 1], s[sample + 2]])
    if len(sample) and name.max() < len(sample) and depth > 3:
        # A zero keeps the names of the first kind apart from those of the second.
        split = np.concatenate([name[: len(one)], [0], name[len(one) :]]) + 1
        order = suffix_order(split, -(-(depth + 2) // 3))
        order = order[order != len(one)]
        order = order - (order > len(one))
    rank = np.zeros(n + 5, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    rest = np.arange(0, n, 3)
    rest = rest[np.lexsort((rank[rest + 1], s[rest]))]
    ahead = np.zeros(len(rest), np.int64)
    bits = n.bit_length() + 1
    ordered = sample[order]
    for kind in (1, 2):
        own = ordered[ordered % 3 == kind]
        if kind == 1:
            stored, asked = s[own] << bits | rank[own + 1], s[rest] << bits | rank[rest + 1]
        else:
            first = np.unique(np.concatenate([s[own], s[rest]]) * (int(s.max()) + 1) + np.concatenate([s[own + 1], s[rest + 1]]), return_inverse=True)[1]
            stored, asked = first[: len(own)] << bits | rank[own + 2], first[len(own) :] << bits | rank[rest + 2]
        ahead += np.searchsorted(np.maximum.accumulate(stored), asked)
    merged = np.zeros(len(sample) + len(rest), np.int64)
    places = np.maximum.accumulate(ahead) + np.arange(len(rest))
    is_rest = np.zeros(len(merged), bool)
    is_rest[places] = True
    merged[places], merged[~is_rest] = rest, ordered
    return merged[merged < n]
