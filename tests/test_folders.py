"""Subtitles from a folder of files, files to issue again, and cues that turns contradict, on small made-up input."""

from __future__ import annotations

import json
import os
import uuid

from speakline.operators.doubts import doubtful_speakers
from speakline.plans.pipeline import Pipeline
from speakline.plans.reissue import files_to_reissue

from conftest import lines, make_archive, run, segment, ts


def test_files_changed_since_their_request(spark):
    def spoken(recording, word, written, first=0):
        run_id = recording * 10 + first
        return segment(run_id, recording, run_id, 0, [(0.0, 0.5, word)], written=written)

    runs = [run(r * 10, r, "transcribe", finished=5) for r in (1, 2, 3, 4)]
    archive = make_archive(
        spark,
        runs=[*runs, run(21, 2, "transcribe", started=50, finished=55), run(41, 4, "transcribe", started=50, finished=55)],
        # 1 had arrived; 2 was transcribed again; 3 came late; the new run of 4 has no words.
        segments=[spoken(1, " a.", 10), spoken(2, " a.", 10), spoken(2, " b.", 56, 1), spoken(3, " a.", 70), spoken(4, " a.", 10)],
        requests=[(r, r, True, r == 2, 7, f"out/{r}/", ts(20)) for r in (1, 2, 3, 4)],
    )
    got = {tuple(r) for r in files_to_reissue(archive, Pipeline(archive).cues).collect()}
    assert got == {
        (2, "srt", 2, "out/2/subtitles.srt", "changed"), (2, "transcript", 2, "out/2/transcript.txt", "changed"),
        (3, "srt", 3, "out/3/subtitles.srt", "new"), (4, "srt", 4, "out/4/subtitles.srt", "gone"),
    }


def test_speaker_whom_turns_contradict(spark):
    cues = spark.createDataFrame(
        [(1, 0, 1000, 3000, "A", "forward"), (1, 1, 3000, 4000, "B", "forward"), (1, 2, 5000, 5000, "A", "none")],
        "recording_id long, cue_idx long, start_ms long, end_ms long, speaker string, fill string")
    spans = [(0, 1200, "A"), (1500, 2500, "B"), (2000, 2900, "B"), (3000, 3500, "D"), (3500, 4000, "C"), (3900, 3800, "E"), (0, 9000, "")]
    turns = spark.createDataFrame([(1, i, *s) for i, s in enumerate(spans)],
                                  "recording_id long, turn_idx long, start_ms long, end_ms long, speaker string")
    got = sorted(tuple(r) for r in doubtful_speakers(cues, turns).collect())
    assert got == [(1, 0, "A", "forward", 200, "B", 1400), (1, 1, "B", "forward", 0, "C", 500)]
