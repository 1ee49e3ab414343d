"""Hashes of the word n-grams of many texts at once, with numpy."""

from __future__ import annotations

import numpy as np

from speakline.llm.batches import kept_in_stage

PART = 1 << 19
"""Characters hashed at once: hashing takes some 100 bytes of memory for each."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers whose bits all depend on all bits of `x`."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _no_rows() -> dict[int, np.ndarray]:
    return {}


def powers(base: int, count: int) -> np.ndarray:
    """base**i modulo 2**64 for every i below `count`; a worker keeps the longest such row until its stage ends."""
    rows = kept_in_stage(_no_rows)
    found = rows.get(base, np.ones(1, np.uint64))
    while len(found) < count:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), 1 << 64))])
    rows[base] = found
    return found[:count]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(a hash of every word, words per text). Words are parted by ASCII white space; A-Z count as a-z."""
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"".join([x for t in encoded for x in (t, b" ")]), np.uint8)
    if not data.size:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))  # a word's first byte, then the space after it
    begin, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[_LOWER[data]] * powers(BASE, data.size))])
    hashes = mixed((sums[end] - sums[begin]) * powers(INVERSE, data.size)[begin])
    ends = np.cumsum([len(t) + 1 for t in encoded])
    return hashes, np.diff(np.searchsorted(begin, ends), prepend=0)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The different hashes, ascending, of each text's runs of `size` words; a shorter text is one run."""
    found, first, total = [], 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total > PART or i + 1 == len(texts):
            found += _shingle_sets(texts[first : i + 1], size)
            first, total = i + 1, 0
    return found


def _shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    words, counts = word_hashes(texts)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = runs * np.uint64(BASE) + words[i : i + len(runs)]
    runs, found, at = mixed(runs), [], 0
    for n in counts.tolist():
        if n >= size:
            found.append(np.unique(runs[at : at + n - size + 1]))
        else:
            whole = n + 1
            for word in words[at : at + n].tolist():
                whole = (whole * INVERSE + word) % (1 << 64)
            found.append(mixed(np.array([whole] if n else [], np.uint64)))
        at += n
    return found
