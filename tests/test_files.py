"""Named files and round trips: turn CSV and transcript JSON written, then read back."""

from __future__ import annotations

import os
import uuid

import pytest
from speakline.plans.pipeline import Pipeline
from speakline.sources.recordings import compare_with_folder

from conftest import golden_archive


def out_dir(spark):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"files-{uuid.uuid4().hex[:8]}")


def test_recordings_are_compared_with_their_files(spark):
    expected = spark.createDataFrame([(1, "a", 5), (2, "a", 6), (3, "b", 1), (4, "c", None)], "recording_id bigint, file string, expected bigint")
    files = spark.createDataFrame([("a", 5), ("c", 3), ("d", 0)], "file string, size bigint")
    assert sorted(map(tuple, compare_with_folder(expected, files).collect()), key=repr) == sorted([
        ("a", 1, 5, 5, "ok"), ("a", 2, 6, 5, "wrong_size"), ("b", 3, 1, None, "missing"), ("c", 4, None, 3, "ok"), ("d", None, None, 0, "unregistered"),
    ], key=repr)


def test_one_carriage_return_ends_a_line(spark):
    p = Pipeline(golden_archive(spark, ["1,2,A\r\r", "3,4,B\r", "5,6,C"]))
    assert [r.speaker for r in p.turns.orderBy("turn_idx").collect()] == ["A\r", "B", "C"]
    assert Pipeline(golden_archive(spark, ["1,2\n,A", "3,4,B"])).turns.count() == 0
