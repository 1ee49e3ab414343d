"""The stored cue table: whole-recording replacement, deletion, stopped updates and idempotent merges."""

from __future__ import annotations

import os
import uuid

import pytest

from speakline.plans import cue_table
from speakline.sources.schemas import CUES


@pytest.fixture
def path(spark):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"cue-table-{uuid.uuid4().hex[:8]}")


def table_rows(spark, path):
    return sorted(tuple(r) for r in cue_table.read_cue_table(spark, path).collect())


def recordings(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "recording_id long")


def test_upsert_replaces_whole_recordings_and_deletes_missing_ones(spark, path):
    old = [
        (1, 0, 0, 10, "A", "old one"), (1, 1, 10, 20, "A", "old two"),
        (2, 0, 0, 5, "B", "keep"),
        (3, 0, 0, 5, None, "gone"),
    ]
    cue_table.create_cue_table(spark.createDataFrame(old, CUES), path)
    fresh = [(1, 0, 0, 12, "A", "new"), (2, 0, 0, 5, "B", "keep"), (4, 0, 1, 2, "C", "added")]
    for _ in range(2):
        got = cue_table.upsert_cues(spark, path, spark.createDataFrame(fresh, CUES))
        assert sorted(tuple(r) for r in got.collect()) == sorted(fresh)
    assert len(os.listdir(f"{path}/updates")) == 2  # the second merge had nothing to write


def test_updates_touch_only_their_recordings_and_survive_compaction(spark, path, monkeypatch):
    monkeypatch.setattr(cue_table, "COMPACT_AFTER", 3)
    want = {r: [(r, i, i, i + 1, "S", f"t{r}{i}") for i in range(3)] for r in range(1, 7)}
    cue_table.create_cue_table(spark.createDataFrame(sum(want.values(), []), CUES), path)
    for step, (replaced, deleted) in enumerate([(5, 2), (5, 3), (1, 5), (2, 9)]):
        want[replaced], want[deleted] = [(replaced, 0, 0, 1, "T", f"step {step}")], []
        # A row outside the scope is ignored.
        fresh = spark.createDataFrame([*want[replaced], (6, 0, 0, 0, "X", "not asked for")], CUES)
        cue_table.replace_recordings(spark, path, fresh, recordings(spark, replaced, deleted))
        assert table_rows(spark, path) == sorted(sum(want.values(), []))
    assert len(cue_table.superseded_folders(spark, path)) == 4


def test_an_update_stopped_before_its_commit_changes_nothing(spark, path, monkeypatch):
    old = [(1, 0, 0, 1, "A", "one"), (2, 0, 0, 1, "A", "two")]
    cue_table.create_cue_table(spark.createDataFrame(old, CUES), path)
    fresh = spark.createDataFrame([(1, 0, 0, 1, "B", "new")], CUES)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(cue_table, "append_row", stop)
        cue_table.replace_recordings(spark, path, fresh, recordings(spark, 1))
    assert table_rows(spark, path) == old
    cue_table.replace_recordings(spark, path, fresh, recordings(spark, 1))
    assert table_rows(spark, path) == [(1, 0, 0, 1, "B", "new"), old[1]]


def test_first_update_of_a_missing_table(spark, path):
    assert table_rows(spark, path) == []
    cue_table.replace_recordings(spark, path, spark.createDataFrame([(7, 0, 0, 1, "A", "x")], CUES), recordings(spark, 7))
    assert table_rows(spark, path) == [(7, 0, 0, 1, "A", "x")]
    cue_table.replace_recordings(spark, path, spark.createDataFrame([], CUES), recordings(spark, 7))
    assert table_rows(spark, path) == []
