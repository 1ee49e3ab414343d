"""The incremental cue refresh: late and old-dated deliveries, an interrupted refresh, a changed current run."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from speakline.plans import refresh
from speakline.plans.cue_table import read_cue_table

from conftest import GOLDEN_CUES, golden_archive, make_archive, run, segment, ts


def test_refresh_in_steps_ends_equal_to_a_full_build(spark):
    a1 = golden_archive(spark, recording_id=1)
    a2 = golden_archive(spark, recording_id=2)
    late = {
        name: a2.table(name).withColumn("written_at", F.lit(ts(60)).cast("timestamp_ntz"))
        for name in ("transcript_segments", "turn_lines")
    }
    archive = a1.replace(
        model_runs=a1.model_runs.unionByName(a2.model_runs),
        transcript_segments=a1.transcript_segments.unionByName(late["transcript_segments"]),
        turn_lines=a1.turn_lines.unionByName(late["turn_lines"]),
    )
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"refresh-{uuid.uuid4().hex[:8]}")
    table, state = f"{base}/cues", f"{base}/state"

    first = refresh.refresh_cues(spark, a1, table, state)
    assert sorted(tuple(r) for r in first.collect()) == GOLDEN_CUES

    # Stopped after updating the table, before recording progress: the next refresh redoes it.
    refresh.plan_refresh(spark, archive, table, state).apply()
    final = refresh.refresh_cues(spark, archive, table, state)
    want = sorted(GOLDEN_CUES + [(2,) + c[1:] for c in GOLDEN_CUES])
    assert sorted(tuple(r) for r in final.collect()) == want
    assert refresh.last_progress(spark, state)[0] == 2

    # A newer successful transcription of recording 1 with one word changes only recording 1.
    newer = make_archive(
        spark,
        runs=[run(1011, 1, "transcribe", started=90)],
        segments=[segment(1900, 1, 1011, 0, [(0.2, 0.5, " Bye.")], written=95)],
    )
    changed = archive.replace(
        model_runs=archive.model_runs.unionByName(newer.model_runs),
        transcript_segments=archive.transcript_segments.unionByName(newer.transcript_segments),
    )
    after = refresh.refresh_cues(spark, changed, table, state)
    got = sorted(tuple(r) for r in after.collect())
    assert [r for r in got if r[0] == 1] == [(1, 0, 200, 500, "SPEAKER_00", "Bye.")]
    assert [r for r in got if r[0] == 2] == [(2,) + c[1:] for c in GOLDEN_CUES]
    assert sorted(tuple(r) for r in read_cue_table(spark, table).collect()) == got

    # A turn line of recording 2 that lands now, though dated before every earlier refresh.
    old_dated = make_archive(spark, turn_lines=[(2999, 2, 2020, 9, "0,9000,SPEAKER_09", ts(-500))])
    changed = changed.replace(turn_lines=changed.turn_lines.unionByName(old_dated.turn_lines))
    step = refresh.plan_refresh(spark, changed, table, state)
    assert [r["recording_id"] for r in step.scope.collect()] == [2]
    step.apply()
    step.commit()
    speakers = {(r["recording_id"], r["speaker"]) for r in read_cue_table(spark, table).collect()}
    assert speakers == {(1, "SPEAKER_00"), (2, "SPEAKER_09")}
