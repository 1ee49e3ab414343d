"""Output of superseded and failed runs leaves the feeds, and nothing else does."""

from __future__ import annotations

import os
import uuid

from speakline.plans.pipeline import Pipeline
from speakline.plans.retire import FEEDS, retire_superseded_output

from conftest import lines, make_archive, rows, run, segment


def test_feeds_keep_what_jobs_read(spark):
    runs = [run(10, 1, "transcribe"), run(11, 1, "transcribe", started=9), run(12, 1, "transcribe", "failed", started=20),
            run(13, 1, "transcribe", "running", started=30), run(20, 1, "diarize"), run(21, 1, "diarize", "failed", started=9)]
    words = [(0.0, 0.5, " Hi.")]
    segments = [segment(r, 1, r, 0, words) for r in (10, 11, 11, 12, 13, 99, None)]  # one delivered twice, two of unknown runs
    archive = make_archive(spark, runs=runs, segments=segments, turn_lines=[*lines(1, 20, ["0,900,A"]), *lines(1, 21, ["0,900,B"], 2000)])
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"retire-{uuid.uuid4().hex[:8]}")
    done = retire_superseded_output(archive, f"{base}/first")
    said, turns = "transcript_segments", "turn_lines"
    assert {tuple(r) for r in done.runs.collect()} == {
        (said, 10, True, 1), (said, 11, False, 2), (said, 12, True, 1), (said, 13, False, 1), (said, 99, False, 1), (said, None, False, 1),
        (turns, 20, False, 1), (turns, 21, True, 1)}
    for feed in FEEDS:
        old, new, retired = (a.table(feed) for a in (archive, done.archive, done.retired))
        assert new.columns == retired.columns == old.columns and new.unionAll(retired).exceptAll(old).isEmpty()
    assert rows(Pipeline(done.archive).cues) == rows(Pipeline(archive).cues) != []
    again = retire_superseded_output(done.archive, f"{base}/second")
    assert again.runs.where("retired").isEmpty()
