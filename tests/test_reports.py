"""Reports with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import golden_archive, rows, run, ts

from speakline.operators.analysis import processing_speed, speaker_timeline
from speakline.plans.pipeline import Pipeline
from speakline.sources import schemas


def test_timeline_of_the_interview(spark):
    got = rows(speaker_timeline(Pipeline(golden_archive(spark)).cues), ["first_cue"])
    assert got == [
        (1, "SPEAKER_00", 0, 2, 0.0, 2.009), (1, "SPEAKER_01", 2, 2, 2.5, 5.0), (1, "SPEAKER_00", 4, 1, 5.2, 5.9),
    ]


def test_speed_counts_each_successful_run(spark):
    first = list(run(1, 1, "transcribe"))
    first[13] = ts(0) + dt.timedelta(minutes=2.36)
    runs = [tuple(first), run(2, 1, "diarize", finished=-1.0), run(3, 1, "transcribe", status="failed"), run(4, 2, "diarize")]
    media = spark.createDataFrame([(1, 600.0), (2, 0.0)], "recording_id bigint, duration_s double")
    got = rows(processing_speed(spark.createDataFrame(runs, schemas.TABLE_SCHEMAS["model_runs"]), media))
    assert [(*r[:3], *(round(x, 6) for x in r[3:])) for r in got] == [("transcribe", "base", 1, 600.0, 141.6, 0.236)]
