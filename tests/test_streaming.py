"""Streaming ingest: repeated deliveries across batches, a restart, and the quarantine."""

from __future__ import annotations

import os
import uuid

from speakline.sources import schemas
from speakline.sources.transcripts import ingest_transcript_segments
from speakline.streaming import segments as seg_stream
from speakline.streaming import turns as turn_stream

from conftest import lines, run, segment


def folder(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{name}-{uuid.uuid4().hex[:8]}")


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_segment_stream_drops_repeats_across_batches_and_restarts(spark):
    base = folder(spark, "seg-stream")
    landing = f"{base}/landing"
    a = segment(1, 7, 70, 0, [(0.0, 0.5, " a.")], written=1)
    b = segment(2, 7, 70, 1, None, text=" b", written=2)
    c = segment(3, 7, 70, 2, [(None, 0.5, " c")], written=3)
    land(spark, [a, b], schemas.TRANSCRIPT_SEGMENTS, f"{landing}/p1")
    land(spark, [a], schemas.TRANSCRIPT_SEGMENTS, f"{landing}/p2")
    args = (f"{landing}/*", f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")
    seg_stream.ingest_segment_stream(spark, *args, files_per_batch=1)
    land(spark, [c, b], schemas.TRANSCRIPT_SEGMENTS, f"{landing}/p3")
    seg_stream.ingest_segment_stream(spark, *args, files_per_batch=1)
    table = seg_stream.read_segment_table(spark, f"{base}/table")
    assert sorted(r["segment_id"] for r in table.collect()) == [1, 2, 3]
    got = {r["segment_id"]: (r["n_words"], r["has_words"]) for r in table.collect()}
    assert got == {1: (1, True), 2: (None, False), 3: (1, True)}
    q = seg_stream.read_segment_quarantine(spark, f"{base}/quarantine")
    assert sorted((r["segment_id"], r["reason"]) for r in q.collect()) == [(2, "no_words"), (3, "null_time")]


def test_turn_stream_reparses_files_as_lines_arrive(spark):
    base = folder(spark, "turn-stream")
    landing = f"{base}/landing"
    runs = spark.createDataFrame([run(20, 5, "diarize"), run(21, 6, "diarize")], schemas.MODEL_RUNS)
    good = lines(5, 20, ["start,end,speaker", "0,100,A", "100,200,B"], first_id=1)
    bad = lines(6, 21, ["0,100,A", "1.5,2,B"], first_id=50)
    # The file of recording 5 arrives out of order over two batches; one line twice.
    land(spark, [good[2], bad[0]], schemas.TURN_LINES, f"{landing}/p1")
    args = (runs, f"{base}/lines", f"{base}/turns", f"{base}/quarantine", f"{base}/checkpoint")
    turn_stream.ingest_turn_stream(spark, f"{landing}/*", *args, files_per_batch=1)
    land(spark, [good[0], good[1], good[2], bad[1]], schemas.TURN_LINES, f"{landing}/p2")
    turn_stream.ingest_turn_stream(spark, f"{landing}/*", *args, files_per_batch=1)
    turns = sorted(tuple(r) for r in turn_stream.read_turn_table(spark, f"{base}/turns").collect())
    assert turns == [(5, 0, 0, 100, "A"), (5, 1, 100, 200, "B")]
    q = [tuple(r) for r in turn_stream.read_turn_quarantine(spark, f"{base}/quarantine").collect()]
    assert q == [(6, 21, 1)]


def test_quarantine_of_a_stream_without_bad_segments_is_empty(spark):
    base = folder(spark, "good-stream")
    land(spark, [segment(1, 7, 70, 0, [(0.0, 0.5, " a.")])], schemas.TRANSCRIPT_SEGMENTS, f"{base}/landing")
    seg_stream.ingest_segment_stream(
        spark, f"{base}/landing", f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")
    assert seg_stream.read_segment_quarantine(spark, f"{base}/quarantine").collect() == []
    assert seg_stream.read_segment_table(spark, f"{base}/table").count() == 1


def test_a_batch_of_turn_lines_leaves_one_file_per_bucket(spark):
    base = folder(spark, "many_tasks")
    rows = [line for r in range(40) for line in lines(r, 100 + r, ["0,5,A"], first_id=r)]
    frame = spark.createDataFrame(rows, schemas.TURN_LINES)
    frame.repartition(8).write.parquet(f"{base}/in")
    runs = spark.createDataFrame([run(100 + r, r, "diarize") for r in range(40)], schemas.MODEL_RUNS)
    turn_stream.ingest_turn_stream(spark, f"{base}/in", runs, f"{base}/lines", f"{base}/turns", f"{base}/bad", f"{base}/checkpoint")
    assert turn_stream.read_turn_table(spark, f"{base}/turns").count() == 40
    stored = spark.read.parquet(f"{base}/lines")
    assert len(stored.inputFiles()) == stored.select("bucket").distinct().count()


def test_repeated_segments_are_dropped_without_their_words(spark, capsys):
    frame = spark.createDataFrame([segment(1, 1, 1, 0, [(0.0, 1.0, " a")])] * 2, schemas.TRANSCRIPT_SEGMENTS)
    table, quarantine = ingest_transcript_segments(frame)
    table.explain()
    plan = capsys.readouterr().out
    assert "first(text" in plan and "first(words" not in plan
    assert table.count() == 1 and quarantine.isEmpty()
