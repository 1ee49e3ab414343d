"""Declared schemas of the archive tables and of the tables the jobs produce."""

from __future__ import annotations

WORD = "struct<start:double,end:double,word:string>"
WORDS = f"array<{WORD}>"

RECORDINGS = (
    "recording_id bigint, path string, size_bytes bigint, language string, "
    "speaker_count int, min_speakers int, max_speakers int, uploaded_at timestamp_ntz"
)
MODEL_RUNS = (
    "run_id bigint, recording_id bigint, kind string, model string, language string, "
    "beam_size int, condition_on_previous_text boolean, word_timestamps boolean, "
    "speaker_count int, min_speakers int, max_speakers int, status string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, error string"
)
PROBE_RESULTS = (
    "probe_id bigint, recording_id bigint, return_code int, stdout string, stderr string, "
    "probed_at timestamp_ntz"
)
TRANSCRIPT_SEGMENTS = (
    "segment_id bigint, recording_id bigint, run_id bigint, seg_no bigint, start double, "
    f"`end` double, text string, words {WORDS}, written_at timestamp_ntz"
)
TRANSCRIPT_DOCS = (
    "doc_id bigint, recording_id bigint, run_id bigint, path string, body string, "
    "written_at timestamp_ntz"
)
TURN_LINES = (
    "line_id bigint, recording_id bigint, run_id bigint, line_no bigint, line string, "
    "written_at timestamp_ntz"
)
RENDER_REQUESTS = (
    "request_id bigint, recording_id bigint, want_srt boolean, want_transcript boolean, "
    "max_words_per_line int, output_prefix string, requested_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "recordings": RECORDINGS,
    "model_runs": MODEL_RUNS,
    "probe_results": PROBE_RESULTS,
    "transcript_segments": TRANSCRIPT_SEGMENTS,
    "transcript_docs": TRANSCRIPT_DOCS,
    "turn_lines": TURN_LINES,
    "render_requests": RENDER_REQUESTS,
}

CUES = (
    "recording_id bigint, cue_idx bigint, start_ms bigint, end_ms bigint, speaker string, "
    "text string"
)
CUE_COLUMNS = ["recording_id", "cue_idx", "start_ms", "end_ms", "speaker", "text"]
