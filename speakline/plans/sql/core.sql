-- Plain-SQL statement of the cue pipeline over the archive tables, written for a
-- single-node engine (DuckDB). It restates what the Spark jobs compute, with
-- ordinary per-recording windows, so the two can be compared on test data.
WITH
ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)
      ||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)
      ||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
      ||chr(8239)||chr(8287)||chr(12288) AS chars
),
cur AS (
  SELECT recording_id, kind,
         arg_max(run_id, (started_at, run_id)) AS run_id,
         arg_max(model, (started_at, run_id)) AS model,
         max(started_at) AS started_at
  FROM model_runs WHERE status = 'ok'
  GROUP BY recording_id, kind
),
cur_t AS (SELECT recording_id, run_id FROM cur WHERE kind = 'transcribe'),
cur_d AS (SELECT recording_id, run_id FROM cur WHERE kind = 'diarize'),
segs AS (
  SELECT DISTINCT ON (segment_id) * FROM transcript_segments
),
doc_parsed AS (
  -- An unreadable body becomes NULL, so no JSON function below ever sees it.
  SELECT d.doc_id, d.recording_id, d.run_id,
         CASE WHEN json_valid(d.body) THEN d.body END AS body,
         coalesce(json_valid(d.body) AND json_type(CASE WHEN json_valid(d.body) THEN d.body END) = 'OBJECT', false)
           AS is_obj
  FROM transcript_docs d
),
doc_segs AS (
  SELECT p.doc_id, p.recording_id, p.run_id, (s.i - 1) AS seg_no,
         json_extract(p.body, '$.segments[' || (s.i - 1) || ']') AS seg
  FROM doc_parsed p,
       LATERAL (SELECT unnest(range(1, CAST(json_array_length(p.body, '$.segments') AS BIGINT) + 1)) AS i) s
  WHERE p.is_obj AND json_type(p.body, '$.segments') = 'ARRAY'
),
doc_words AS (
  SELECT s.doc_id, s.seg_no, (w.j - 1) AS pos,
         json_extract(s.seg, '$.words[' || (w.j - 1) || ']') AS w
  FROM doc_segs s,
       LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(s.seg, '$.words'), 0) AS BIGINT) + 1)) AS j) w
),
doc_seg_bad AS (
  SELECT doc_id FROM doc_segs
  WHERE coalesce(json_type(seg) <> 'OBJECT', true)
     OR coalesce(json_type(seg, '$.words') <> 'ARRAY', true)
     OR coalesce(json_type(seg, '$.start') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'), true)
     OR coalesce(json_type(seg, '$.end') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'), true)
     OR coalesce(json_type(seg, '$.text') <> 'VARCHAR', true)
  UNION ALL
  SELECT doc_id FROM doc_words
  WHERE coalesce(json_type(w) <> 'OBJECT', true)
     OR coalesce(json_type(w, '$.word') <> 'VARCHAR', true)
     OR coalesce(json_type(w, '$.start') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
     OR coalesce(json_type(w, '$.end') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
),
doc_bad AS (
  SELECT doc_id, recording_id, run_id FROM doc_parsed
  WHERE NOT is_obj OR coalesce(json_type(body, '$.segments') <> 'ARRAY', true)
     OR doc_id IN (SELECT doc_id FROM doc_seg_bad)
),
run_bad AS (
  SELECT DISTINCT s.recording_id, s.run_id, 'no_words' AS reason
  FROM segs s JOIN cur_t c USING (recording_id, run_id) WHERE s.words IS NULL
  UNION ALL
  SELECT DISTINCT b.recording_id, b.run_id, 'bad_document'
  FROM doc_bad b JOIN cur_t c USING (recording_id, run_id)
  WHERE (b.recording_id, b.run_id) NOT IN (
    SELECT recording_id, run_id FROM segs WHERE words IS NULL)
),
raw_words AS (
  SELECT s.recording_id, s.seg_no, s.segment_id AS source_id, w.pos, w.wd.start AS ws, w.wd."end" AS we, w.wd.word AS word
  FROM segs s JOIN cur_t c USING (recording_id, run_id),
       LATERAL (SELECT unnest(s.words) AS wd, generate_subscripts(s.words, 1) AS pos) w
  UNION ALL
  SELECT d.recording_id, dw.seg_no, d.doc_id, dw.pos + 1,
         CAST(json_extract(dw.w, '$.start') AS DOUBLE), CAST(json_extract(dw.w, '$.end') AS DOUBLE),
         json_extract_string(dw.w, '$.word')
  FROM doc_words dw JOIN doc_parsed d USING (doc_id) JOIN cur_t c USING (recording_id, run_id)
),
words AS (
  SELECT recording_id,
         row_number() OVER (PARTITION BY recording_id ORDER BY seg_no, source_id, pos) - 1 AS word_idx,
         CAST(trunc(ws * 1000.0) AS BIGINT) AS start_ms,
         CAST(trunc(we * 1000.0) AS BIGINT) AS end_ms,
         trim(word, (SELECT chars FROM ws)) AS text
  FROM raw_words
  WHERE recording_id NOT IN (SELECT recording_id FROM run_bad)
),
wflag AS (
  SELECT *, coalesce(right(text, 1) IN ('.', '?', '!'), false) AS stop,
            coalesce(right(text, 1) IN (',', '.', '?', '!'), false) AS pstop
  FROM words
),
wsent AS (
  SELECT *,
    CAST(coalesce(sum(CAST(stop AS INT)) OVER (PARTITION BY recording_id ORDER BY word_idx
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS sentence_id,
    CAST(coalesce(sum(CAST(pstop AS INT)) OVER (PARTITION BY recording_id ORDER BY word_idx
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS phrase_id
  FROM wflag
),
sentences AS (
  SELECT recording_id, sentence_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms,
         trim(string_agg(text, ' ' ORDER BY word_idx), (SELECT chars FROM ws)) AS text,
         count(*) AS n_words
  FROM wsent GROUP BY recording_id, sentence_id
),
lines AS (
  SELECT l.recording_id, l.run_id, l.line_no,
         regexp_replace(l.line, '\r$', '') AS line
  FROM (SELECT DISTINCT ON (line_id) * FROM turn_lines) l JOIN cur_d c USING (recording_id, run_id)
),
file_facts AS (
  SELECT recording_id, run_id, min(line_no) AS first_no,
         max(CASE WHEN trim(line, (SELECT chars FROM ws)) <> '' THEN line_no END) AS last_keep,
         arg_min(split_part(line, ',', 1) = 'start', line_no) AS header
  FROM lines GROUP BY recording_id, run_id
),
kept AS (
  SELECT l.recording_id, l.run_id, l.line_no,
         CASE WHEN l.line_no = f.last_keep THEN rtrim(l.line, (SELECT chars FROM ws)) ELSE l.line END AS line
  FROM lines l JOIN file_facts f USING (recording_id, run_id)
  WHERE l.line_no <= f.last_keep AND NOT (l.line_no = f.first_no AND f.header)
),
parsed AS (
  SELECT recording_id, run_id, line_no,
         row_number() OVER (PARTITION BY recording_id, run_id ORDER BY line_no) - 1 AS turn_idx,
         string_split(line, ',') AS f
  FROM kept
),
parsed2 AS (
  SELECT *, len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
            AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AS good
  FROM parsed
),
turn_quarantine AS (
  SELECT recording_id, run_id, min(line_no) AS line_no FROM parsed2 WHERE NOT good
  GROUP BY recording_id, run_id
),
turns AS (
  SELECT recording_id, turn_idx, CAST(f[1] AS BIGINT) AS start_ms, CAST(f[2] AS BIGINT) AS end_ms,
         f[3] AS speaker
  FROM parsed2 WHERE recording_id NOT IN (SELECT recording_id FROM turn_quarantine)
),
usable_sentences AS (
  SELECT * FROM sentences WHERE recording_id NOT IN (SELECT recording_id FROM turn_quarantine)
),
matches AS (
  SELECT s.recording_id, s.sentence_id,
         count(*) AS n_matches,
         arg_max(t.speaker, t.turn_idx) AS last_label,
         count(DISTINCT nullif(t.speaker, '')) AS n_speakers
  FROM usable_sentences s JOIN turns t
    ON s.recording_id = t.recording_id AND t.start_ms <= s.start_ms AND s.end_ms <= t.end_ms
  GROUP BY s.recording_id, s.sentence_id
),
attributed AS (
  SELECT s.recording_id, s.sentence_id, s.start_ms, s.end_ms, s.text,
         nullif(m.last_label, '') AS speaker,
         coalesce(m.n_matches, 0) AS n_matches,
         coalesce(m.n_speakers, 0) AS n_speakers
  FROM usable_sentences s LEFT JOIN matches m USING (recording_id, sentence_id)
),
filled_raw AS (
  SELECT *,
    last_value(speaker IGNORE NULLS) OVER (PARTITION BY recording_id ORDER BY sentence_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fwd,
    first_value(speaker IGNORE NULLS) OVER (PARTITION BY recording_id ORDER BY sentence_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_spk
  FROM attributed
),
filled AS (
  SELECT recording_id, sentence_id, start_ms, end_ms, text,
         coalesce(speaker, fwd, first_spk) AS speaker,
         CASE WHEN speaker IS NOT NULL THEN 'matched' WHEN fwd IS NOT NULL THEN 'forward'
              WHEN first_spk IS NOT NULL THEN 'backward' ELSE 'none' END AS fill
  FROM filled_raw
),
cues AS (
  SELECT recording_id, sentence_id AS cue_idx, start_ms, end_ms, speaker, text
  FROM filled WHERE text IS NOT NULL
)
