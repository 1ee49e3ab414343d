"""Stretches of words that repeat with a period, as when a text got stuck in a loop.

The words of many texts form one row of numbers, in which no two texts share a number. Its suffixes are sorted,
and each place where two neighbours in that order part splits the suffixes around it in two, all of which
agree in the words before (an LCP interval). If a passage of `depth` words stands twice in a row and then something
else follows, its two starts lie on different sides of a split at that depth. So only the suffixes of the smaller side are
looked at, and for each whether the ones `depth` words before and after it are on the other side. Such squares are
then rotated to the left as far as they go, which gives the whole run. All of this works on arrays; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.llm.batches import by_size
from speakline.session import configure

LEAST_WORDS, LEAST_PERIODS = 6, 4
SLICE = 1 << 20
AT_ONCE = 1 << 21
"""Suffixes looked at together, some 60 bytes of memory each."""

RUNS = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class SuffixArray:
    """The suffixes of `text` in order; its last number must stand nowhere else in it.

    `levels[h]` numbers the positions by the 2**h numbers that start there: equal where these are.
    """

    def __init__(self, text: np.ndarray):
        _, place, counts = np.unique(text, return_inverse=True, return_counts=True)
        rank = (np.cumsum(counts) - counts)[place]  # how many suffixes are smaller for certain
        self.levels = [rank]
        open_ = np.flatnonzero(counts[place] > 1)
        while open_.size:
            ahead = rank[open_ + (1 << len(self.levels) - 1)]
            key = rank[open_] * len(text) + ahead
            order = np.argsort(key)
            open_, key = open_[order], key[order]
            old, at = rank[open_], np.arange(len(key))
            new_old = np.concatenate([[True], old[1:] != old[:-1]])
            new = np.concatenate([[True], key[1:] != key[:-1]])
            first = np.maximum.accumulate(np.where(new, at, 0))
            rank = rank.copy()
            rank[open_] = old + first - np.maximum.accumulate(np.where(new_old, at, 0))
            self.levels.append(rank)
            open_ = open_[~(new & np.append(new[1:], True))]
        self.rank, self.order = rank, np.empty(len(text), np.int64)
        self.order[rank] = np.arange(len(text))

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at `a` and `b`, two different ones each, have in common."""
        length = np.zeros(len(a), np.int64)
        for h, level in reversed(list(enumerate(self.levels[:-1]))):
            length += (level[a + length] == level[b + length]).astype(np.int64) << h
        return length

    def shared_before(self, at: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """How many numbers before `at` equal those `shift` further on."""
        length = np.zeros(len(at), np.int64)
        for h, level in reversed(list(enumerate(self.levels[:-1]))):
            start = at - length - (1 << h)
            length += ((start >= 0) & (level[start] == level[start + shift])).astype(np.int64) << h
        return length


def _splits(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(each place k of `lcp` above 0, how far the values before it are no smaller, how far those after it are larger)."""
    places = np.flatnonzero(lcp)
    if not places.size:
        return places, places, places
    gaps = np.flatnonzero(np.concatenate([[True], lcp == 0, [True]]))
    minima = [lcp]
    while 1 << len(minima) <= np.diff(gaps).max():
        half = 1 << len(minima) - 1
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    depth, low, high = lcp[places], places.copy(), places + 1
    for j, least in reversed(list(enumerate(minima))):
        start = low - (1 << j)
        low = np.where((start >= 0) & (least[np.maximum(start, 0)] >= depth), start, low)
        inside = high + (1 << j) <= len(lcp)
        high = np.where(inside & (least[np.minimum(high, len(least) - 1)] > depth), high + (1 << j), high)
    return places, places - low, high - places - 1


def _squares(suffixes: SuffixArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, period) of the passages that stand twice in a row, followed by something other than their beginning."""
    order, rank = suffixes.order, suffixes.rank
    lcp = np.concatenate([[0], suffixes.shared(order[:-1], order[1:])])
    places, before, after = _splits(lcp)
    depth, low, high = lcp[places], places - before - 1, places + after + 1
    left_smaller = before < after
    first, last = np.where(left_smaller, low, places), np.where(left_smaller, places, high)
    other_first, other_last = np.where(left_smaller, places, low), np.where(left_smaller, high, places)
    ends = np.cumsum(last - first)
    at = 0
    while at < len(places):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + AT_ONCE, "right")))
        split = np.repeat(np.arange(at, to), (last - first)[at:to])
        own = order[np.arange(len(split)) + (first - ends + last - first)[split] + done]
        for shift, start in ((depth[split], own), (-depth[split], own - depth[split])):
            beside = own + shift
            found = rank[np.maximum(beside, 0)]
            square = (beside >= 0) & (found >= other_first[split]) & (found < other_last[split])
            yield start[square], depth[split][square]
        at = to


def find_runs(text: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows of (start, length, period), by start and period: the stretches of `text` in which all numbers equal those a
    period before, as long as they get, with `least` numbers and `periods` periods or more (2 at least).

    The period is the smallest that fits. The last number of `text` must stand nowhere else in it.
    """
    suffixes = SuffixArray(text)
    found = [np.zeros((0, 3), np.int64)]
    for start, period in _squares(suffixes):
        if periods > 2:  # most squares of a text stand alone
            longer = (start > 0) & (text[start - 1] == text[start - 1 + period])
            start, period = start[longer], period[longer]
        back = suffixes.shared_before(start, period)
        length = back + 2 * period
        kept = length >= np.maximum(least, periods * period)
        found.append(np.stack([start - back, length, period], 1)[kept])
    runs = np.concatenate(found)
    # A passage that itself repeats makes squares of all its multiples, with the same start and end.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _lists(bounds: np.ndarray, runs: np.ndarray) -> pa.Array:
    fields = [pa.array(np.ascontiguousarray(runs[:, i])) for i in range(3)]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))


def find_periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """The periodic runs of words in every text of `docs` (doc_id, text), and the text with each run cut to one period.

    Words are parted by ASCII white space and compared as they are. A row for each row of `docs`, repeated and
    null ids included: `runs` holds the number of a run's first word (from 0), how many words it has, and its
    period, by start and period; `collapsed` has the words that no run holds after its first period, joined by one space.
    Null and empty texts have no words and no runs, and an empty table gives no rows. Extra columns are ignored. A
    text is looked at as a whole, by a single task, in memory of some 200 bytes for each word.
    """
    configure(docs.sparkSession)

    def search(batches):
        for batch in by_size(batches, "text", SLICE):
            words = [(text or "").encode().split() for text in batch["text"].to_pylist()]
            counts = np.array([len(w) for w in words])
            numbers = pa.array([x for w in words for x in (*w, b"")], pa.binary()).dictionary_encode().indices.to_numpy()
            doc = np.repeat(np.arange(len(words)), counts + 1)
            runs = find_runs(doc * (int(numbers.max()) + 1) + numbers, least, periods)
            firsts = np.cumsum(counts + 1) - counts - 1
            own = doc[runs[:, 0]]
            repeated = np.zeros(len(doc) + 1, np.int64)
            np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
            kept, collapsed = np.cumsum(repeated) == 0, [b" ".join(w) for w in words]
            for i in np.unique(own).tolist():
                stay = kept[firsts[i] : firsts[i] + counts[i]]
                collapsed[i] = b" ".join([words[i][k] for k in np.flatnonzero(stay).tolist()])
            runs[:, 0] -= firsts[own]
            bounds = np.searchsorted(own, np.arange(len(words) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], _lists(bounds, runs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, RUNS)
