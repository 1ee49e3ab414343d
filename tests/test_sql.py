"""Jobs over the sf0.01 archive compared with their plain-SQL statements (DuckDB)."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from speakline.plans import jobs
from speakline.plans import reference_sql as ref

TABLES = [
    "recordings", "model_runs", "probe_results", "transcript_segments",
    "transcript_docs", "turn_lines", "render_requests",
]

CASES = [
    (jobs.select_current_runs, ref.CURRENT_RUNS_SQL),
    (jobs.run_history, ref.RUN_HISTORY_SQL),
    (jobs.retire_superseded_output, ref.RETIRED_OUTPUT_SQL),
    (jobs.explode_words, ref.WORDS_SQL),
    (jobs.parse_turn_lines, ref.TURNS_SQL),
    (jobs.quarantine_inputs, ref.QUARANTINED_INPUTS_SQL),
    (jobs.build_sentences, ref.SENTENCES_SQL),
    (jobs.attribute_speakers, ref.ATTRIBUTED_SENTENCES_SQL),
    (jobs.fill_speakers, ref.FILLED_SENTENCES_SQL),
    (jobs.build_cues, ref.CUES_SQL),
    (jobs.speaker_talk_time, ref.SPEAKER_TALK_TIME_SQL),
    (jobs.speaking_rate, ref.SPEAKING_RATE_SQL),
    (jobs.attribution_outcomes, ref.ATTRIBUTION_OUTCOMES_SQL),
    (jobs.doubtful_speakers, ref.DOUBTFUL_SPEAKERS_SQL),
    (jobs.ambiguous_sentences, ref.AMBIGUOUS_SENTENCES_SQL),
    (jobs.silence_gaps, ref.SILENCE_GAPS_SQL),
    (jobs.speaker_changes, ref.SPEAKER_CHANGES_SQL),
    (jobs.word_time_anomalies, ref.WORD_TIME_ANOMALIES_SQL),
    (jobs.resolve_speaker_hints, ref.RESOLVED_SPEAKER_HINTS_SQL),
    (jobs.audio_manifest_check, ref.AUDIO_MANIFEST_CHECK_SQL),
    (jobs.late_segments, ref.LATE_SEGMENTS_SQL),
    (jobs.language_hint_mismatch, ref.LANGUAGE_HINT_MISMATCH_SQL),
    (jobs.phrase_cues, ref.PHRASE_CUES_SQL),
    (jobs.word_cues, ref.WORD_CUES_SQL),
    (jobs.merge_adjacent_cues_job, ref.MERGED_CUES_SQL),
    (jobs.render_srt_documents, ref.RENDERED_SRT_SQL),
    (jobs.render_plain_transcripts, ref.PLAIN_TRANSCRIPTS_SQL),
    (jobs.fulfil_render_requests, ref.FULFILLED_REQUESTS_SQL),
    (jobs.transcription_run_diff, ref.TRANSCRIPTION_RUN_DIFF_SQL),
    (jobs.recording_keywords, ref.RECORDING_KEYWORDS_SQL),
]


@pytest.fixture(scope="module")
def archive_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(archive_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{archive_dir}/{t}.parquet')")
    return con


def norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 6)
        out.append(v)
    return tuple(out)


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, archive_dir, duck, job, sql):
    df = job(spark, archive_dir)
    got = sorted((norm(r) for r in df.collect()), key=key)
    want = sorted((norm(r) for r in duck.execute(sql).fetchall()), key=key)
    assert [d[0] for d in duck.description] == df.columns
    assert len(got) == len(want)
    assert got == want
