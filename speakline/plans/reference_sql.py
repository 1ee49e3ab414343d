"""Plain-SQL statements of what several jobs compute, for comparison in tests.

Each constant is a complete query for a single-node SQL engine over the archive
tables registered as views under their own names. They share the common chain
in `sql/core.sql` and differ in the final SELECT.
"""

from __future__ import annotations

from pathlib import Path

_CORE = (Path(__file__).parent / "sql" / "core.sql").read_text(encoding="utf-8")


def _with_core(select: str) -> str:
    return _CORE + "\n" + select


CURRENT_RUNS_SQL = _with_core(
    """SELECT c.recording_id, c.kind, c.run_id, c.model, c.started_at, n.n_runs
FROM cur c JOIN (SELECT recording_id, kind, count(*) AS n_runs FROM model_runs GROUP BY ALL) n
USING (recording_id, kind)"""
)

RETIRED_OUTPUT_SQL = _with_core(
    """, delivered AS (
  SELECT 'transcript_segments' AS feed, run_id FROM transcript_segments
  UNION ALL SELECT 'transcript_docs', run_id FROM transcript_docs
  UNION ALL SELECT 'turn_lines', run_id FROM turn_lines)
SELECT feed, run_id, EXISTS (
    SELECT 1 FROM model_runs m WHERE m.run_id = d.run_id AND m.status IN ('ok', 'failed')
  ) AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.run_id = d.run_id) AS retired, count(*) AS n_rows
FROM delivered d GROUP BY ALL"""
)

WORDS_SQL = _with_core("SELECT recording_id, word_idx, start_ms, end_ms, text FROM words")

SENTENCES_SQL = _with_core(
    "SELECT recording_id, sentence_id, start_ms, end_ms, text, n_words FROM sentences"
)

TURNS_SQL = _with_core("SELECT recording_id, turn_idx, start_ms, end_ms, speaker FROM turns")

ATTRIBUTED_SENTENCES_SQL = _with_core(
    "SELECT recording_id, sentence_id, start_ms, end_ms, text, speaker, n_matches FROM attributed"
)

FILLED_SENTENCES_SQL = _with_core(
    "SELECT recording_id, sentence_id, start_ms, end_ms, text, speaker, fill FROM filled"
)

CUES_SQL = _with_core("SELECT recording_id, cue_idx, start_ms, end_ms, speaker, text FROM cues")

QUARANTINED_INPUTS_SQL = _with_core(
    """SELECT recording_id, 'transcript' AS source, reason, CAST(NULL AS BIGINT) AS line_no FROM run_bad
UNION ALL
SELECT recording_id, 'turns', 'bad_line', line_no FROM turn_quarantine"""
)

SPEAKER_TALK_TIME_SQL = _with_core(
    """SELECT c.recording_id, c.speaker, count(*) AS n_cues, sum(s.n_words) AS n_words,
       coalesce(sum(c.end_ms - c.start_ms), 0) AS talk_ms
FROM cues c JOIN sentences s ON s.recording_id = c.recording_id AND s.sentence_id = c.cue_idx
WHERE c.speaker IS NOT NULL GROUP BY c.recording_id, c.speaker"""
)

SPEAKING_RATE_SQL = _with_core(
    """SELECT recording_id, count(*) AS n_words, max(end_ms) - min(start_ms) AS span_ms,
       CASE WHEN max(end_ms) - min(start_ms) > 0
            THEN count(*) * 60000.0 / (max(end_ms) - min(start_ms)) END AS words_per_minute
FROM words GROUP BY recording_id"""
)

ATTRIBUTION_OUTCOMES_SQL = _with_core(
    """SELECT f.recording_id, count(*) AS n_sentences,
       count(*) FILTER (WHERE a.n_matches = 1) AS n_single,
       count(*) FILTER (WHERE a.n_matches >= 2) AS n_multi,
       count(*) FILTER (WHERE f.fill = 'forward') AS n_forward,
       count(*) FILTER (WHERE f.fill = 'backward') AS n_backward,
       count(*) FILTER (WHERE f.fill = 'none') AS n_none
FROM filled f JOIN attributed a USING (recording_id, sentence_id) GROUP BY f.recording_id"""
)

AMBIGUOUS_SENTENCES_SQL = _with_core(
    """SELECT recording_id, sentence_id, n_matches AS n_turns, n_speakers, speaker AS chosen
FROM attributed WHERE n_speakers >= 2"""
)

SILENCE_GAPS_SQL = _with_core(
    """SELECT a.recording_id, a.word_idx, b.start_ms - a.end_ms AS gap_ms, b.start_ms AS resume_ms
FROM words a JOIN words b ON a.recording_id = b.recording_id AND b.word_idx = a.word_idx + 1
WHERE b.start_ms - a.end_ms >= 2000"""
)

SPEAKER_CHANGES_SQL = _with_core(
    """SELECT b.recording_id, b.cue_idx, a.speaker AS from_speaker, b.speaker AS to_speaker,
       b.start_ms AS at_ms
FROM cues a JOIN cues b ON a.recording_id = b.recording_id AND b.cue_idx = a.cue_idx + 1
WHERE a.speaker IS NOT NULL AND b.speaker IS NOT NULL AND a.speaker <> b.speaker"""
)

WORD_TIME_ANOMALIES_SQL = _with_core(
    """SELECT w.recording_id, w.word_idx,
  CASE WHEN w.start_ms IS NULL OR w.end_ms IS NULL THEN 'null_time'
       WHEN w.start_ms > w.end_ms THEN 'reversed'
       WHEN w.start_ms < p.start_ms THEN 'backwards' END AS problem
FROM words w LEFT JOIN words p ON p.recording_id = w.recording_id AND p.word_idx = w.word_idx - 1
WHERE (w.start_ms IS NULL OR w.end_ms IS NULL OR w.start_ms > w.end_ms OR w.start_ms < p.start_ms)"""
)

RESOLVED_SPEAKER_HINTS_SQL = """SELECT recording_id,
  CASE WHEN coalesce(speaker_count, 0) <> 0 THEN 'exact'
       WHEN coalesce(min_speakers, 0) <> 0 AND coalesce(max_speakers, 0) <> 0 THEN 'range'
       ELSE 'auto' END AS mode,
  CASE WHEN coalesce(speaker_count, 0) <> 0 THEN speaker_count END AS num_speakers,
  CASE WHEN coalesce(speaker_count, 0) = 0 AND coalesce(min_speakers, 0) <> 0
        AND coalesce(max_speakers, 0) <> 0 THEN min_speakers END AS min_speakers,
  CASE WHEN coalesce(speaker_count, 0) = 0 AND coalesce(min_speakers, 0) <> 0
        AND coalesce(max_speakers, 0) <> 0 THEN max_speakers END AS max_speakers,
  coalesce(speaker_count, 0) <> 0 AND coalesce(min_speakers, 0) <> 0
        AND coalesce(max_speakers, 0) <> 0 AS conflict
FROM recordings"""

RUN_HISTORY_SQL = """SELECT recording_id, kind,
  count(*) FILTER (WHERE status = 'ok') AS n_ok,
  count(*) FILTER (WHERE status = 'failed') AS n_failed,
  count(*) FILTER (WHERE status = 'running') AS n_running,
  arg_max(status, (started_at, run_id)) AS latest_status,
  min(started_at) AS first_started, max(finished_at) AS last_finished
FROM model_runs GROUP BY recording_id, kind"""

AUDIO_MANIFEST_CHECK_SQL = """WITH r AS (
  SELECT *, string_split(path, '/')[-1] AS last_part FROM recordings)
SELECT recording_id,
  CASE WHEN contains(last_part, '.') THEN lower(string_split(last_part, '.')[-1]) END AS extension,
  count(*) OVER (PARTITION BY path) AS path_copies,
  min(recording_id) OVER (PARTITION BY path) AS first_id
FROM r"""

LATE_SEGMENTS_SQL = """WITH s AS (SELECT DISTINCT ON (segment_id) * FROM transcript_segments)
SELECT s.segment_id, s.recording_id, s.run_id,
  CAST(floor((epoch_us(s.written_at) - epoch_us(m.finished_at)) / 1000000) AS BIGINT) AS lag_s
FROM s JOIN model_runs m ON m.run_id = s.run_id
WHERE m.finished_at IS NOT NULL AND epoch_us(s.written_at) - epoch_us(m.finished_at) > 86400000000"""

LANGUAGE_HINT_MISMATCH_SQL = """SELECT m.run_id, m.recording_id, m.language AS run_language, r.language AS hint
FROM model_runs m JOIN recordings r USING (recording_id)
WHERE m.kind = 'transcribe' AND m.language IS NOT NULL AND r.language IS NOT NULL
  AND lower(trim(m.language)) <> lower(trim(r.language))"""

INGESTED_SEGMENTS_SQL = """SELECT segment_id, recording_id, run_id, seg_no, start, "end", text,
  CAST(len(words) AS INTEGER) AS n_words, words IS NOT NULL AS has_words, written_at
FROM (SELECT DISTINCT ON (segment_id) * FROM transcript_segments)"""

_CHOSEN_PROBES = """WITH ok AS (
  SELECT * FROM probe_results
  WHERE return_code = 0 AND json_valid(stdout) AND json_type(stdout) = 'OBJECT'),
chosen AS (
  SELECT recording_id, arg_max(probe_id, (probed_at, probe_id)) AS probe_id FROM ok GROUP BY recording_id),
media AS (
  SELECT c.recording_id, c.probe_id,
    TRY_CAST(json_extract_string(p.stdout, '$.format.duration') AS DOUBLE) AS duration_s,
    json_extract_string(p.stdout, '$.format.format_name') AS format_name,
    CAST(coalesce(json_array_length(p.stdout, '$.streams'), 0) AS INTEGER) AS n_streams,
    p.stdout
  FROM chosen c JOIN probe_results p USING (probe_id)),
streams AS (
  SELECT m.recording_id, CAST(s.i - 1 AS INTEGER) AS stream_pos,
    coalesce(json_extract_string(m.stdout, '$.streams[' || (s.i - 1) || '].codec_type'), 'unknown') AS codec_type,
    json_extract_string(m.stdout, '$.streams[' || (s.i - 1) || '].codec_long_name') AS codec_long_name
  FROM media m,
    LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(m.stdout, '$.streams'), 0) AS BIGINT) + 1)) AS i) s)
"""

PROBED_MEDIA_SQL = _CHOSEN_PROBES + (
    "SELECT recording_id, probe_id, duration_s, format_name, n_streams FROM media"
)

MEDIA_STREAMS_SQL = _CHOSEN_PROBES + (
    "SELECT recording_id, stream_pos, codec_type, codec_long_name FROM streams"
)

CODEC_INVENTORY_SQL = _CHOSEN_PROBES + """SELECT codec_type, codec_long_name, count(*) AS n_streams,
  count(DISTINCT recording_id) AS n_recordings FROM streams GROUP BY codec_type, codec_long_name"""

MEDIA_DURATION_BY_FORMAT_SQL = _CHOSEN_PROBES + """SELECT format_name, count(*) AS n_recordings,
  count(duration_s) AS n_with_duration, sum(duration_s) / 3600 AS total_hours, max(duration_s) AS max_s
FROM media GROUP BY format_name"""

DUPLICATE_DELIVERIES_SQL = """SELECT 'transcript_segments' AS source, segment_id AS id, count(*) AS copies,
  count(DISTINCT CAST(t AS VARCHAR)) = 1 AS identical
FROM transcript_segments t GROUP BY segment_id HAVING count(*) >= 2
UNION ALL
SELECT 'turn_lines', line_id, count(*), count(DISTINCT CAST(t AS VARCHAR)) = 1
FROM turn_lines t GROUP BY line_id HAVING count(*) >= 2"""

DAILY_DELIVERY_VOLUME_SQL = """WITH s AS (
  SELECT segment_id, min(written_at) AS t, any_value(recording_id) AS r,
         any_value(coalesce(len(words), 0)) AS n
  FROM transcript_segments GROUP BY segment_id),
l AS (SELECT line_id, min(written_at) AS t, any_value(recording_id) AS r FROM turn_lines GROUP BY line_id),
u AS (
  SELECT CAST(t AS DATE) AS day, r, 1 AS s, n AS w, 0 AS l FROM s
  UNION ALL SELECT CAST(t AS DATE), r, 0, 0, 1 FROM l)
SELECT day, CAST(sum(s) AS BIGINT) AS segments, CAST(sum(w) AS BIGINT) AS words,
  CAST(sum(l) AS BIGINT) AS turn_lines, count(DISTINCT r) AS recordings
FROM u GROUP BY day"""

SEGMENT_TEXT_MISMATCH_SQL = _with_core(
    """SELECT segment_id, recording_id, run_id, text, joined FROM (
  SELECT s.segment_id, s.recording_id, s.run_id, s.text,
         array_to_string(list_transform(s.words, lambda w: w.word), '') AS joined
  FROM segs s WHERE s.words IS NOT NULL) x, ws
WHERE trim(x.text, ws.chars) <> trim(x.joined, ws.chars)"""
)

KEYWORD_SEARCH_SQL = _with_core(
    """SELECT recording_id, cue_idx, speaker,
  printf('%02d:%02d:%02d.%03d', start_ms // 3600000, (start_ms % 3600000) // 60000,
         (start_ms % 60000) // 1000, start_ms % 1000) AS timecode, text
FROM cues WHERE contains(lower(text), lower('drani'))"""
)


_TERMS = """terms AS (
  SELECT * FROM (
    SELECT recording_id, word_idx, start_ms,
      regexp_replace(regexp_replace(lower(text), '^[^\\p{L}\\p{M}\\p{N}]+', ''), '[^\\p{L}\\p{M}\\p{N}]+$', '') AS term FROM words
  ) WHERE term <> ''
)"""

SEARCH_INDEX_SQL = _with_core(
    f"""SELECT term, recording_id, count(*) AS n_hits,
  list({{'word_idx': word_idx, 'start_ms': start_ms}} ORDER BY word_idx) AS hits
FROM (WITH {_TERMS} SELECT * FROM terms) GROUP BY term, recording_id"""
)

RECORDING_KEYWORDS_SQL = _with_core(
    f"""SELECT recording_id, CAST(rank AS INTEGER) AS rank, term, n_hits, n_recordings, score FROM (
  SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY score DESC, term) AS rank FROM (
    SELECT *, round(n_hits * ln(total / n_recordings), 6) AS score FROM (
      SELECT recording_id, term, count(*) AS n_hits, count(*) OVER (PARTITION BY term) AS n_recordings,
        (SELECT count(DISTINCT recording_id) FROM (WITH {_TERMS} SELECT * FROM terms)) AS total
      FROM (WITH {_TERMS} SELECT * FROM terms) GROUP BY recording_id, term
    ) WHERE n_recordings < total
  )
) WHERE rank <= 10"""
)


def _timecode(ms: str, delim: str) -> str:
    """SQL for HH:MM:SS<delim>mmm from integer milliseconds, hours not wrapping."""
    def mod(m: int) -> str:
        return f"((({ms}) % {m}) + {m}) % {m}"

    return (
        f"printf('%02d:%02d:%02d{delim}%03d', CAST(floor(({ms}) / 3600000.0) AS BIGINT), "
        f"{mod(3600000)} // 60000, {mod(60000)} // 1000, {mod(1000)})"
    )


RENDERED_SRT_SQL = _with_core(
    f"""SELECT recording_id, string_agg(
  CAST(cue_idx AS VARCHAR) || chr(10) || {_timecode('start_ms', ',')} || ' --> ' || {_timecode('end_ms', ',')}
  || chr(10) || '[' || coalesce(speaker, 'nan') || ']' || chr(10) || trim(text, (SELECT chars FROM ws))
  || chr(10) || chr(10), '' ORDER BY cue_idx) AS content
FROM cues GROUP BY recording_id"""
)

RENUMBERED_SRT_SQL = _with_core(
    f"""SELECT recording_id, string_agg(
  CAST(n AS VARCHAR) || chr(10) || {_timecode('start_ms', ',')} || ' --> ' || {_timecode('end_ms', ',')}
  || chr(10) || '[' || coalesce(speaker, 'nan') || ']' || chr(10) || trim(text, (SELECT chars FROM ws))
  || chr(10) || chr(10), '' ORDER BY cue_idx) AS content
FROM (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY cue_idx) AS n FROM cues)
GROUP BY recording_id"""
)

PLAIN_TRANSCRIPTS_SQL = _with_core(
    f"""SELECT recording_id, string_agg(
  coalesce(speaker, 'nan') || ' ' || {_timecode('start_ms', '.')} || ' '
  || trim(text, (SELECT chars FROM ws)) || chr(10) || chr(10), '' ORDER BY cue_idx) AS content
FROM cues GROUP BY recording_id"""
)

SENTENCE_PARTS_SQL = _with_core(
    """SELECT recording_id, sentence_id,
  list({'word_idx': word_idx, 'start_ms': start_ms, 'end_ms': end_ms, 'text': text} ORDER BY word_idx) AS parts
FROM wsent GROUP BY recording_id, sentence_id"""
)

LONGEST_MONOLOGUES_SQL = _with_core(
    """, c AS (
  SELECT *, CASE WHEN speaker IS NOT NULL AND coalesce(lag(speaker) OVER w <> speaker, true) THEN 1 ELSE 0 END AS st
  FROM cues WINDOW w AS (PARTITION BY recording_id ORDER BY cue_idx)),
g AS (SELECT *, sum(st) OVER (PARTITION BY recording_id ORDER BY cue_idx ROWS UNBOUNDED PRECEDING) AS grp FROM c),
s AS (
  SELECT recording_id, grp, min(cue_idx) AS first_cue, any_value(speaker) AS speaker, count(*) AS n_cues,
         max(end_ms) - min(start_ms) AS duration_ms
  FROM g WHERE speaker IS NOT NULL GROUP BY recording_id, grp)
SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC, recording_id, first_cue) AS INTEGER) AS rank,
  recording_id, first_cue, speaker, n_cues, duration_ms
FROM s WHERE duration_ms IS NOT NULL ORDER BY rank LIMIT 100"""
)

SPEAKER_COUNT_VS_HINT_SQL = _with_core(
    f""", found AS (
  SELECT recording_id, count(DISTINCT nullif(speaker, '')) AS n_found FROM turns GROUP BY recording_id),
hints AS ({RESOLVED_SPEAKER_HINTS_SQL})
SELECT f.recording_id, h.mode, f.n_found,
  CASE WHEN h.mode = 'exact' THEN f.n_found = h.num_speakers
       WHEN h.mode = 'range' THEN f.n_found BETWEEN h.min_speakers AND h.max_speakers END AS agrees
FROM found f JOIN hints h USING (recording_id)"""
)

UNATTRIBUTED_RECORDINGS_SQL = _with_core(
    """SELECT c.recording_id, count(*) AS n_cues,
  CASE WHEN any_value(d.run_id) IS NULL THEN 'no_diarization'
       WHEN c.recording_id NOT IN (SELECT recording_id FROM turns) THEN 'no_turns'
       ELSE 'no_match' END AS reason
FROM cues c LEFT JOIN cur_d d USING (recording_id)
GROUP BY c.recording_id HAVING count(c.speaker) = 0"""
)

TURN_OVERLAP_TIME_SQL = _with_core(
    """, v AS (SELECT * FROM turns WHERE end_ms > start_ms),
edges AS (
  SELECT recording_id, t, sum(d) AS d FROM (
    SELECT recording_id, start_ms AS t, 1 AS d FROM v UNION ALL SELECT recording_id, end_ms, -1 FROM v)
  GROUP BY recording_id, t),
active AS (
  SELECT recording_id, t,
    sum(d) OVER (PARTITION BY recording_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n,
    lead(t) OVER (PARTITION BY recording_id ORDER BY t) - t AS len
  FROM edges),
cov AS (
  SELECT recording_id, sum(CASE WHEN n >= 1 THEN len ELSE 0 END) AS covered,
         sum(CASE WHEN n >= 2 THEN len ELSE 0 END) AS overlap
  FROM active GROUP BY recording_id),
tot AS (
  SELECT recording_id, count(*) AS n_turns,
         sum(CASE WHEN end_ms > start_ms THEN end_ms - start_ms ELSE 0 END) AS total
  FROM turns GROUP BY recording_id)
SELECT recording_id, n_turns, CAST(total AS BIGINT) AS total_ms, CAST(coalesce(covered, 0) AS BIGINT) AS covered_ms,
  CAST(coalesce(overlap, 0) AS BIGINT) AS overlap_ms
FROM tot LEFT JOIN cov USING (recording_id)"""
)

RENDER_REQUEST_OUTCOMES_SQL = _with_core(
    """SELECT request_id, recording_id,
  CASE WHEN rn > 1 THEN 'superseded'
       WHEN NOT want_srt AND NOT want_transcript THEN 'nothing_asked'
       WHEN recording_id NOT IN (SELECT recording_id FROM cues) THEN 'no_cues'
       ELSE 'served' END AS outcome,
  CAST(CASE WHEN rn = 1 AND (want_srt OR want_transcript) AND recording_id IN (SELECT recording_id FROM cues)
            THEN CAST(want_srt AS INTEGER) + CAST(want_transcript AS INTEGER) ELSE 0 END AS INTEGER) AS n_files
FROM (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY requested_at DESC, request_id DESC) AS rn
      FROM render_requests)"""
)

DURATION_CHECK_SQL = _with_core(
    ", " + _CHOSEN_PROBES.strip()[len("WITH "):] + """
SELECT m.recording_id, CAST(trunc(m.duration_s * 1000.0) AS BIGINT) AS duration_ms, w.last_word_ms,
  w.last_word_ms - CAST(trunc(m.duration_s * 1000.0) AS BIGINT) AS excess_ms,
  w.last_word_ms - CAST(trunc(m.duration_s * 1000.0) AS BIGINT) > 0 AS overrun
FROM media m JOIN (SELECT recording_id, max(end_ms) AS last_word_ms FROM words GROUP BY recording_id) w
  USING (recording_id)
WHERE m.duration_s IS NOT NULL"""
)

PENDING_WORK_QUEUE_SQL = _with_core(
    """, probe_state AS (
  SELECT recording_id, bool_or(return_code = 0) AS ok FROM probe_results GROUP BY recording_id),
run_state AS (
  SELECT recording_id, kind, bool_or(status = 'ok') AS ok, bool_or(status = 'running') AS running
  FROM model_runs GROUP BY recording_id, kind),
bad AS (
  SELECT recording_id, 'transcribe' AS kind FROM run_bad
  UNION SELECT recording_id, 'diarize' FROM turn_quarantine),
grid AS (SELECT recording_id, k.kind FROM recordings, (VALUES ('transcribe'), ('diarize')) k(kind))
SELECT r.recording_id, 'probe' AS stage, CASE WHEN p.ok IS NULL THEN 'never_run' ELSE 'failed' END AS reason
FROM recordings r LEFT JOIN probe_state p USING (recording_id) WHERE NOT coalesce(p.ok, false)
UNION ALL
SELECT g.recording_id, g.kind,
  CASE WHEN s.ok IS NULL THEN 'never_run' WHEN s.ok THEN 'unusable' WHEN s.running THEN 'running'
       ELSE 'failed' END
FROM grid g LEFT JOIN run_state s USING (recording_id, kind)
WHERE NOT coalesce(s.ok, false)
   OR (g.recording_id, g.kind) IN (SELECT recording_id, kind FROM bad)"""
)

TURN_CSV_SQL = _with_core(
    """SELECT recording_id,
  string_agg(CAST(start_ms AS VARCHAR) || ',' || CAST(end_ms AS VARCHAR) || ',' || speaker || chr(10), ''
             ORDER BY turn_idx) AS content
FROM turns GROUP BY recording_id"""
)

RECORDING_STATUS_REPORT_SQL = _with_core(
    ", " + _CHOSEN_PROBES.strip()[len("WITH "):] + """,
latest AS (
  SELECT recording_id, arg_max(request_id, (requested_at, request_id)) AS request_id
  FROM render_requests GROUP BY recording_id),
outcome AS (
  SELECT l.recording_id,
    CASE WHEN NOT r.want_srt AND NOT r.want_transcript THEN 'nothing_asked'
         WHEN l.recording_id NOT IN (SELECT recording_id FROM cues) THEN 'no_cues'
         ELSE 'served' END AS request_outcome
  FROM latest l JOIN render_requests r USING (request_id)),
cue_stats AS (
  SELECT recording_id, count(*) AS n_cues, count(DISTINCT speaker) AS speakers FROM cues GROUP BY recording_id)
SELECT r.recording_id,
  r.recording_id IN (SELECT recording_id FROM media) AS probed,
  t.run_id AS transcript_run, d.run_id AS diarization_run,
  r.recording_id IN (SELECT recording_id FROM run_bad UNION SELECT recording_id FROM turn_quarantine) AS quarantined,
  coalesce(c.n_cues, 0) AS n_cues, coalesce(c.speakers, 0) AS speakers, o.request_outcome
FROM recordings r
  LEFT JOIN cur_t t USING (recording_id) LEFT JOIN cur_d d USING (recording_id)
  LEFT JOIN cue_stats c USING (recording_id) LEFT JOIN outcome o USING (recording_id)"""
)

PARSED_DOCUMENTS_SQL = _with_core(
    """SELECT s.doc_id, s.recording_id, s.run_id, CAST(s.seg_no AS BIGINT) AS seg_no,
  CAST(json_extract(s.seg, '$.start') AS DOUBLE) AS start,
  CAST(json_extract(s.seg, '$.end') AS DOUBLE) AS "end",
  json_extract_string(s.seg, '$.text') AS text,
  from_json(json_extract(s.seg, '$.words'), '[{"start": "DOUBLE", "end": "DOUBLE", "word": "VARCHAR"}]') AS words
FROM doc_segs s WHERE s.doc_id NOT IN (SELECT doc_id FROM doc_bad)"""
)


def _merged(cue_sql: str, n_sql: str) -> str:
    """The greedy line merge as a recursive walk over each recording's cues.

    `cue_sql` yields (recording_id, cue_idx, start_ms, end_ms, speaker, text);
    `n_sql` yields (recording_id, n), the words per line of each recording.
    """
    return _with_core(
        f""", pc AS ({cue_sql}),
nn AS ({n_sql}),
c AS (
  SELECT pc.*, coalesce(nn.n, 7) AS n,
    row_number() OVER (PARTITION BY pc.recording_id ORDER BY pc.cue_idx) AS pos,
    len(string_split(pc.text, ' ')) AS wc,
    coalesce(right(pc.text, 1) IN ('.', '?', '!'), false) AS stop
  FROM pc LEFT JOIN nn USING (recording_id)),
walk AS (
  WITH RECURSIVE w(recording_id, pos, line, wc_open, speaker, stop) AS (
    SELECT recording_id, pos, cue_idx, wc, speaker, stop FROM c WHERE pos = 1
    UNION ALL
    SELECT c.recording_id, c.pos,
      CASE WHEN c.n > 1 AND w.speaker IS NOT NULL AND c.speaker IS NOT NULL AND w.speaker = c.speaker
                AND NOT w.stop AND w.wc_open < c.n THEN w.line ELSE c.cue_idx END,
      CASE WHEN c.n > 1 AND w.speaker IS NOT NULL AND c.speaker IS NOT NULL AND w.speaker = c.speaker
                AND NOT w.stop AND w.wc_open < c.n THEN w.wc_open + c.wc ELSE c.wc END,
      c.speaker, c.stop
    FROM w JOIN c ON c.recording_id = w.recording_id AND c.pos = w.pos + 1)
  SELECT * FROM w)
SELECT c.recording_id, walk.line AS cue_idx,
  list(c.start_ms ORDER BY c.pos)[1] AS start_ms,
  list(c.end_ms ORDER BY c.pos DESC)[1] AS end_ms,
  list(c.speaker ORDER BY c.pos)[1] AS speaker,
  string_agg(c.text, ' ' ORDER BY c.pos) AS text
FROM c JOIN walk USING (recording_id, pos)
GROUP BY c.recording_id, walk.line"""
    )


_PHRASES = """SELECT p.recording_id, p.cue_idx, p.start_ms, p.end_ms, f.speaker, p.text FROM (
  SELECT recording_id, phrase_id AS cue_idx,
    list(start_ms ORDER BY word_idx)[1] AS start_ms,
    list(end_ms ORDER BY word_idx DESC)[1] AS end_ms,
    list(sentence_id ORDER BY word_idx)[1] AS sentence_id,
    string_agg(text, ' ' ORDER BY word_idx) AS text
  FROM wsent WHERE recording_id IN (SELECT recording_id FROM cues)
  GROUP BY recording_id, phrase_id) p
JOIN filled f ON f.recording_id = p.recording_id AND f.sentence_id = p.sentence_id"""

_WORD_CUES = """SELECT w.recording_id, w.word_idx AS cue_idx, w.start_ms, w.end_ms, f.speaker, w.text
FROM wsent w JOIN filled f ON f.recording_id = w.recording_id AND f.sentence_id = w.sentence_id
WHERE w.recording_id IN (SELECT recording_id FROM cues)"""

_SEVEN = "SELECT NULL::BIGINT AS recording_id, 7 AS n WHERE false"

_REQUESTED_N = """SELECT recording_id,
  coalesce(list(max_words_per_line ORDER BY requested_at DESC, request_id DESC)[1], 7) AS n
FROM render_requests GROUP BY recording_id"""

PHRASE_CUES_SQL = _merged(_PHRASES, _SEVEN)
WORD_CUES_SQL = _merged(_WORD_CUES, _SEVEN)
MERGED_CUES_SQL = _merged(_PHRASES, _REQUESTED_N)

TRANSCRIPTION_RUN_DIFF_SQL = _with_core(
    """, ranked AS (
  SELECT recording_id, run_id,
    row_number() OVER (PARTITION BY recording_id ORDER BY started_at DESC, run_id DESC) AS rn
  FROM model_runs WHERE kind = 'transcribe' AND status = 'ok'),
pairs AS (
  SELECT a.recording_id, a.run_id AS current_run, b.run_id AS previous_run
  FROM ranked a JOIN ranked b ON a.recording_id = b.recording_id AND a.rn = 1 AND b.rn = 2),
pair_runs AS (
  SELECT recording_id, current_run AS run_id FROM pairs
  UNION ALL SELECT recording_id, previous_run FROM pairs),
rsegs AS (SELECT s.* FROM segs s JOIN pair_runs USING (recording_id, run_id)),
bad AS (
  SELECT recording_id, run_id FROM rsegs WHERE words IS NULL
  UNION SELECT b.recording_id, b.run_id FROM doc_bad b JOIN pair_runs USING (recording_id, run_id)),
rw AS (
  SELECT s.recording_id, s.run_id, s.seg_no, s.segment_id AS source_id, w.pos, w.wd.word AS word
  FROM rsegs s, LATERAL (SELECT unnest(s.words) AS wd, generate_subscripts(s.words, 1) AS pos) w
  UNION ALL
  SELECT d.recording_id, d.run_id, dw.seg_no, d.doc_id, dw.pos + 1, json_extract_string(dw.w, '$.word')
  FROM doc_words dw JOIN doc_parsed d USING (doc_id) JOIN pair_runs USING (recording_id, run_id)),
rwords AS (
  SELECT recording_id, run_id,
    row_number() OVER (PARTITION BY recording_id, run_id ORDER BY seg_no, source_id, pos) - 1 AS word_idx,
    trim(word, (SELECT chars FROM ws)) AS text
  FROM rw WHERE (recording_id, run_id) NOT IN (SELECT recording_id, run_id FROM bad)),
counts AS (SELECT recording_id, run_id, count(*) AS n FROM rwords GROUP BY recording_id, run_id),
diff AS (
  SELECT p.recording_id, count(*) FILTER (WHERE a.text IS DISTINCT FROM b.text) AS n_diff
  FROM pairs p
    JOIN rwords a ON a.recording_id = p.recording_id AND a.run_id = p.current_run
    JOIN rwords b ON b.recording_id = p.recording_id AND b.run_id = p.previous_run AND b.word_idx = a.word_idx
  GROUP BY p.recording_id)
SELECT p.recording_id, p.current_run, p.previous_run,
  coalesce(c1.n, 0) AS current_words, coalesce(c2.n, 0) AS previous_words, coalesce(d.n_diff, 0) AS n_diff
FROM pairs p
  LEFT JOIN counts c1 ON c1.recording_id = p.recording_id AND c1.run_id = p.current_run
  LEFT JOIN counts c2 ON c2.recording_id = p.recording_id AND c2.run_id = p.previous_run
  LEFT JOIN diff d ON d.recording_id = p.recording_id"""
)

# Sentence cues are never joined by the line merge (every cue but a recording's
# last ends in a stop), so the files hold the cues as they are, at any N.
FULFILLED_REQUESTS_SQL = _with_core(
    f""", latest AS (
  SELECT list(request_id ORDER BY requested_at DESC, request_id DESC)[1] AS request_id
  FROM render_requests GROUP BY recording_id),
req AS (SELECT r.* FROM render_requests r JOIN latest USING (request_id)),
srt AS (
  SELECT recording_id, string_agg(
    CAST(cue_idx AS VARCHAR) || chr(10) || {_timecode('start_ms', ',')} || ' --> ' || {_timecode('end_ms', ',')}
    || chr(10) || '[' || coalesce(speaker, 'nan') || ']' || chr(10) || trim(text, (SELECT chars FROM ws))
    || chr(10) || chr(10), '' ORDER BY cue_idx) AS content
  FROM cues GROUP BY recording_id),
plain AS (
  SELECT recording_id, string_agg(
    coalesce(speaker, 'nan') || ' ' || {_timecode('start_ms', '.')} || ' '
    || trim(text, (SELECT chars FROM ws)) || chr(10) || chr(10), '' ORDER BY cue_idx) AS content
  FROM cues GROUP BY recording_id),
wanted AS (
  SELECT recording_id, request_id, output_prefix || 'subtitles.srt' AS path, 'srt' AS format FROM req WHERE want_srt
  UNION ALL
  SELECT recording_id, request_id, output_prefix || 'transcript.txt', 'transcript' FROM req WHERE want_transcript)
SELECT w.recording_id, w.format, w.request_id, w.path,
  CASE WHEN w.format = 'srt' THEN s.content ELSE p.content END AS content
FROM wanted w JOIN srt s USING (recording_id) JOIN plain p USING (recording_id)
WHERE length(w.path) > 0 AND NOT starts_with(w.path, '/') AND NOT contains(w.path, '://')
  AND NOT regexp_matches(w.path, '(^|/)\\.\\.(/|$)')"""
)

DOUBTFUL_SPEAKERS_SQL = _with_core(
    """, shares AS (
  SELECT c.recording_id, c.sentence_id AS cue_idx, c.speaker, c.fill, t.speaker AS label,
    greatest(c.start_ms, t.start_ms) AS s, least(c.end_ms, t.end_ms) AS e
  FROM filled c JOIN turns t
  ON t.recording_id = c.recording_id AND t.start_ms < c.end_ms AND c.start_ms < t.end_ms
  WHERE c.text IS NOT NULL AND c.speaker IS NOT NULL AND c.start_ms < c.end_ms
    AND t.speaker != '' AND t.start_ms < t.end_ms),
fresh AS (
  SELECT *, greatest(0, e - greatest(s, coalesce(max(e) OVER (
    PARTITION BY recording_id, cue_idx, label ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s))) AS ms
  FROM shares),
per_label AS (
  SELECT recording_id, cue_idx, speaker, fill, label, sum(ms) AS ms FROM fresh GROUP BY ALL),
other AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id, cue_idx ORDER BY ms DESC, label) AS place
  FROM per_label WHERE label != speaker)
SELECT o.recording_id, o.cue_idx, o.speaker, o.fill, CAST(coalesce(p.ms, 0) AS BIGINT) AS own_ms,
  o.label AS other_speaker, CAST(o.ms AS BIGINT) AS other_ms
FROM other o LEFT JOIN per_label p
ON p.recording_id = o.recording_id AND p.cue_idx = o.cue_idx AND p.label = o.speaker
WHERE o.place = 1 AND o.ms > coalesce(p.ms, 0)"""
)
