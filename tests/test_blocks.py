"""Tiny blocks and super-blocks, so every level of the skew-safe scans is exercised on real data."""

from __future__ import annotations

import os

import duckdb

from speakline.operators import cues as cue_ops
from speakline.operators import ordered, sentences, speakers, words
from speakline.plans import reference_sql as ref
from speakline.plans.pipeline import Pipeline
from speakline.sources import turns
from speakline.sources.archive import Archive

TABLES = ["model_runs", "transcript_segments", "transcript_docs", "turn_lines"]


def test_pipeline_with_tiny_blocks_matches_sql(spark, data_dir, monkeypatch):
    monkeypatch.setattr(ordered, "SUPER_BLOCK", 2)
    monkeypatch.setattr(words, "SEGMENT_BLOCK", 3)
    monkeypatch.setattr(sentences, "WORD_BLOCK", 5)
    monkeypatch.setattr(speakers, "FILL_BLOCK", 4)
    monkeypatch.setattr(speakers, "BUCKET_MS", 7000)
    monkeypatch.setattr(turns, "LINE_BLOCK", 3)
    monkeypatch.setattr(cue_ops, "CUE_CHUNK", 8)
    monkeypatch.setattr(cue_ops, "SUPER_CHUNK", 2)
    root = os.path.join(data_dir, "sf0.01")
    p = Pipeline(Archive.load(spark, root))
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")

    def same(df, sql):
        got = sorted((tuple(r) for r in df.collect()), key=repr)
        want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
        assert got == want

    same(p.words, ref.WORDS_SQL)
    same(p.turns.select("recording_id", "turn_idx", "start_ms", "end_ms", "speaker"), ref.TURNS_SQL)
    same(p.filled.select("recording_id", "sentence_id", "start_ms", "end_ms", "text", "speaker", "fill"),
         ref.FILLED_SENTENCES_SQL)
    same(p.cues.select(*cue_ops.CUE_COLUMNS), ref.CUES_SQL)
