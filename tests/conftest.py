"""Shared fixtures: one local Spark session and builders for small archives."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from speakline.sources import schemas
from speakline.sources.archive import Archive

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("speakline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="speakline-test-"))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def ts(minutes: float = 0.0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def run(run_id, recording_id, kind, status="ok", started=0.0, model="base", finished=None):
    """A model_runs row with only the fields the jobs look at."""
    return (
        run_id, recording_id, kind, model, None, None, None, None, None, None, None,
        status, ts(started), ts(finished if finished is not None else started + 5), None,
    )


def segment(segment_id, recording_id, run_id, seg_no, words, text=None, written=10.0):
    """A transcript_segments row; `words` is a list of (start, end, word) or None."""
    ws = None if words is None else [{"start": a, "end": b, "word": w} for a, b, w in words]
    if text is None:
        text = "".join(w for _, _, w in (words or []))
    starts = [a for a, _, _ in (words or []) if a is not None] or [0.0]
    ends = [b for _, b, _ in (words or []) if b is not None] or [0.0]
    return (segment_id, recording_id, run_id, seg_no, min(starts), max(ends), text, ws, ts(written))


def lines(recording_id, run_id, texts, first_id=1000, written=10.0):
    """turn_lines rows for one file, numbered from 0 in the given order."""
    return [
        (first_id + i, recording_id, run_id, i, t, ts(written)) for i, t in enumerate(texts)
    ]


def make_archive(spark, runs=(), segments=(), turn_lines=(), docs=(), recordings=(), requests=(), probes=()):
    def frame(name, rows):
        return spark.createDataFrame(list(rows), schemas.TABLE_SCHEMAS[name])

    return Archive.of(
        spark,
        model_runs=frame("model_runs", runs),
        transcript_segments=frame("transcript_segments", segments),
        turn_lines=frame("turn_lines", turn_lines),
        transcript_docs=frame("transcript_docs", docs),
        recordings=frame("recordings", recordings),
        render_requests=frame("render_requests", requests),
        probe_results=frame("probe_results", probes),
    )


# The worked interview example: two model segments and a four-line turn file.
GOLDEN_SEGMENTS = [
    [(0.0, 0.4, " Hello,"), (0.4, 0.9, " there."), (1.2, 1.5, " How"), (1.5, 1.7, " are")],
    [
        (1.7, 2.01, " you?"), (2.5, 2.9, " Fine,"), (2.9, 4.02, " thanks!"),
        (4.5, 5.0, " Good."), (5.2, 5.5, " See"), (5.5, 5.9, " you"),
    ],
]
GOLDEN_TURNS = ["100,2009,SPEAKER_00", "2400,4600,SPEAKER_00", "2500,4100,SPEAKER_01", "5100,6000,SPEAKER_00"]
GOLDEN_CUES = [
    (1, 0, 0, 900, "SPEAKER_00", "Hello, there."),
    (1, 1, 1200, 2009, "SPEAKER_00", "How are you?"),
    (1, 2, 2500, 4019, "SPEAKER_01", "Fine, thanks!"),
    (1, 3, 4500, 5000, "SPEAKER_01", "Good."),
    (1, 4, 5200, 5900, "SPEAKER_00", "See you"),
]


def golden_archive(spark, turn_texts=None, recording_id=1):
    """The interview example as recording `recording_id`; ids are offset per recording."""
    turn_texts = GOLDEN_TURNS if turn_texts is None else turn_texts
    k = 1000 * recording_id
    return make_archive(
        spark,
        runs=[run(k + 10, recording_id, "transcribe"), run(k + 20, recording_id, "diarize")],
        segments=[
            segment(k + 100 + i, recording_id, k + 10, i * 10, ws) for i, ws in enumerate(GOLDEN_SEGMENTS)
        ],
        turn_lines=lines(recording_id, k + 20, turn_texts, first_id=k + 500),
    )


def rows(df, order=None):
    order = order or df.columns
    return [tuple(r) for r in df.orderBy(*order).collect()]
