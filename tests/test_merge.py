"""The greedy subtitle-line merge on hand-made cue tables."""

from __future__ import annotations

import random

import numpy as np

from speakline.operators import cues as cue_ops
from speakline.sources.schemas import CUES


def merge(spark, items, n=7):
    """items: (speaker, text[, start, end]) in cue order for recording 1."""
    rows = []
    for i, it in enumerate(items):
        sp, text = it[0], it[1]
        start, end = (it[2], it[3]) if len(it) > 2 else (100 * i, 100 * i + 50)
        rows.append((1, i, start, end, sp, text))
    df = spark.createDataFrame(rows, CUES)
    out = cue_ops.merge_adjacent_cues(df, n).orderBy("cue_idx").collect()
    return [(r["cue_idx"], r["text"]) for r in out], out


def words(k):
    return " ".join(["w"] * k)


def test_nine_single_words(spark):
    got, _ = merge(spark, [("A", "w")] * 9)
    assert got == [(0, words(7)), (7, words(2))]


def test_limit_is_tested_before_appending(spark):
    got, _ = merge(spark, [("A", words(k)) for k in (6, 6, 2, 2, 3, 1)])
    assert [(i, len(t.split(" "))) for i, t in got] == [(0, 12), (2, 7), (5, 1)]


def test_stop_and_speaker_change_close_a_line(spark):
    got, _ = merge(spark, [("A", "so"), ("A", "yes."), ("A", "and"), ("B", "no")])
    assert got == [(0, "so yes."), (2, "and"), (3, "no")]


def test_end_is_the_last_absorbed_end(spark):
    _, out = merge(spark, [("A", "a", 0, 900), ("A", "b", 100, 500)])
    assert [(r["start_ms"], r["end_ms"], r["text"]) for r in out] == [(0, 500, "a b")]


def test_empty_cue_counts_as_a_word_and_not_a_stop(spark):
    got, _ = merge(spark, [("A", "a"), ("A", ""), ("A", "b")])
    assert got == [(0, "a  b")]
    got, _ = merge(spark, [("A", "a"), ("A", ""), ("A", "b")], n=2)
    assert got == [(0, "a "), (2, "b")]


def test_unknown_speakers_and_n_one_never_merge(spark):
    got, _ = merge(spark, [(None, "a"), (None, "b")])
    assert got == [(0, "a"), (1, "b")]
    got, _ = merge(spark, [("A", "a"), ("A", "b")], n=1)
    assert got == [(0, "a"), (1, "b")]


def _sequential(items, n):
    """The merge as a plain loop over one recording's cues."""
    out, open_ = [], None
    for i, (sp, text) in enumerate(items):
        if (
            open_ is not None
            and n > 1
            and open_[1] is not None
            and sp is not None
            and open_[1] == sp
            and not (open_[2][-1:] in (".", "?", "!"))
            and len(open_[2].split(" ")) < n
        ):
            open_ = (open_[0], sp, open_[2] + " " + text)
        else:
            if open_ is not None:
                out.append((open_[0], open_[2]))
            open_ = (i, sp, text)
    if open_ is not None:
        out.append((open_[0], open_[2]))
    return out


def test_long_runs_across_chunks_match_a_sequential_walk(spark):
    rnd = random.Random(11)
    vocab = ["a", "b.", "c,", "d?", "", "e f"]
    items = [(rnd.choice(["A", "A", "A", "B", None]), rnd.choice(vocab)) for _ in range(3 * cue_ops.CUE_CHUNK + 17)]
    for n in (2, 3, 7):
        got, _ = merge(spark, items, n)
        assert got == _sequential(items, n)


def test_small_chunks_and_super_chunks_match_a_sequential_walk(spark, monkeypatch):
    """Many chunks per super-chunk and many super-chunks per recording, over two recordings."""
    monkeypatch.setattr(cue_ops, "CUE_CHUNK", 4)
    monkeypatch.setattr(cue_ops, "SUPER_CHUNK", 3)
    rnd = random.Random(3)
    vocab = ["a", "b", "c d", "e.", "", "f g h"]
    data = {
        rec: [(rnd.choice(["A", "A", "A", "A", "B", None]), rnd.choice(vocab)) for _ in range(150)]
        for rec in (1, 2)
    }
    rows = [(rec, i, i, i + 1, sp, t) for rec, items in data.items() for i, (sp, t) in enumerate(items)]
    df = spark.createDataFrame(rows, CUES)
    for n in (2, 5):
        out = cue_ops.merge_adjacent_cues(df, n).orderBy("recording_id", "cue_idx").collect()
        for rec, items in data.items():
            got = [(r["cue_idx"], r["text"]) for r in out if r["recording_id"] == rec]
            assert got == _sequential(items, n)


def _open_line(stretch, n, count, begin):
    """(words, first cue) of the line open after a stretch of cues, one cue at a time."""
    for i, k, reset in zip(*stretch):
        if reset or count == 0:
            count, begin = 0, i
        count = 0 if count + k >= n else count + k
    return count, begin if count else None


def test_exits_hold_for_every_word_count_before_a_stretch():
    rnd = random.Random(1)
    for _ in range(500):
        n, size = rnd.choice([2, 3, 5, 9, 30, 1000]), rnd.randint(2, 14)
        stretch = np.arange(size), np.array([rnd.choice([1, 1, 2, 6]) for _ in range(size)]), np.array([False] + [rnd.random() < 0.1 for _ in range(size - 1)])
        cut = rnd.randint(1, size - 1)
        joinable, inner = not stretch[2][cut], stretch[2] & (np.arange(size) != cut)  # the first cue of a stretch has no flag
        parts = (stretch[0], stretch[1], inner)
        two = [cue_ops.LineExits.of_cues(*(x[part] for x in parts), n) for part in (slice(cut), slice(cut, size))]
        for exits in (cue_ops.LineExits.of_cues(*stretch, n), two[0].then(two[1], joinable)):
            for count in range(min(n, 60)):
                words, begin = exits.after(count, -1)
                assert (words, begin if words else None) == _open_line(stretch, n, count, -1)


def test_one_line_chain_across_many_chunks(spark):
    """Hundreds of joinable cues in a row: chunks depend on each other and need the scan."""
    items = [("A", "w")] * (2 * cue_ops.CUE_CHUNK + 40) + [("A", "x y")] * 300 + [("B", "z.")] * 5
    for n in (3, 7, 700):
        got, _ = merge(spark, items, n)
        assert got == _sequential(items, n)
