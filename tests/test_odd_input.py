"""Input that is valid but unusual keeps all its rows and stops no job."""

from __future__ import annotations

import json

from conftest import golden_archive, make_archive, rows, run, segment

from speakline.operators.cues import merge_adjacent_cues
from speakline.operators.speakers import containment_matches
from speakline.operators.words import run_words
from speakline.plans.pipeline import Pipeline
from speakline.sources.transcripts import parse_docs_table, parse_transcript_docs

DOC = "doc_id bigint, recording_id bigint, run_id bigint, body string"


def document(words):
    return json.dumps({"segments": [{"start": 0, "end": 1, "text": "", "words": words}]})


def test_a_segment_and_a_document_with_equal_ids_both_count(spark):
    archive = make_archive(spark, runs=[run(10, 1, "transcribe")], segments=[segment(7, 1, 10, 0, [(0.0, 0.5, " one")])])
    docs = parse_docs_table(spark.createDataFrame([(7, 1, 10, document([{"start": 1, "end": 2, "word": " two"}]))], DOC))
    words, problems = run_words(archive.transcript_segments, docs, archive.model_runs.select("recording_id", "run_id"))
    assert [r.text for r in words.orderBy("word_idx").collect()] == ["one", "two"] and problems.count() == 0


def test_documents_that_no_reader_can_store(spark):
    # Made up for the test: half a surrogate pair, a huge number, deep nesting, and JSON without segments.
    bodies = [
        document([{"start": 0, "end": 1, "word": "@"}]).replace("@", "\\ud83d!"), document([]).replace("0", "9" * 400, 1),
        "[" * 100_000, "[1]", "{", None,
    ]
    docs = spark.createDataFrame([(i, i, i, b) for i, b in enumerate(bodies)], DOC)
    segments, quarantine = parse_transcript_docs(docs)
    assert [r.words[0].word for r in segments.collect()] == ["�!"]
    reasons = {1: "bad_field", 2: "not_json", 3: "no_segments", 4: "not_json", 5: "not_json"}
    assert {r.doc_id: r.reason for r in quarantine.collect()} == reasons


def test_far_off_times_match_as_any_others(spark):
    far = 10**16
    spans = [(0, 10), (5, 5), (40_000, 90_000), (-far, far), (far, 0), (100, 3), (3, 70_000), (far, far + 5), (-9, -3), (None, 4)]
    sentences = spark.createDataFrame([(1, i, a, b) for i, (a, b) in enumerate(spans)], "recording_id bigint, sentence_id bigint, start_ms bigint, end_ms bigint")
    turns = spark.createDataFrame([(1, i, a, b, "S") for i, (a, b) in enumerate(spans)], "recording_id bigint, turn_idx bigint, start_ms bigint, end_ms bigint, speaker string")
    want = [(1, i, j, "S") for i, (a, b) in enumerate(spans) for j, (c, d) in enumerate(spans) if None not in (a, c) and c <= a and b <= d]
    assert rows(containment_matches(sentences, turns)) == sorted(want)


def test_merging_leaves_sentence_cues_alone(spark):
    cues = Pipeline(golden_archive(spark)).cues
    for n in (0, 1, 7, 1_000):
        assert rows(merge_adjacent_cues(cues, n).select(cues.columns)) == rows(cues)
