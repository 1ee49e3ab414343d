"""The search index on a few made-up sentences."""

from __future__ import annotations

import math

from conftest import make_archive, rows, run, segment

from speakline.operators.search import find_phrase, recording_keywords, search_index
from speakline.plans.pipeline import Pipeline

SAID = {1: "(E-mail) the Harbour, the harbour! HARBOUR — e-mail 1,000.", 2: "The ship… the Éclair", 3: "the sea the sea the", 4: "the —"}


def words(spark):
    spoken = {i: [(float(k), k + 0.5, f" {w}") for k, w in enumerate(text.split())] for i, text in SAID.items()}
    runs = [run(i, i, "transcribe") for i in SAID]
    return Pipeline(make_archive(spark, runs=runs, segments=[segment(i, i, i, 0, w) for i, w in spoken.items()])).words


def test_terms_and_phrases_are_found_where_they_are_said(spark):
    index = search_index(words(spark)).cache()
    found = {(r.term, r.recording_id): [h.word_idx for h in r.hits] for r in index.collect()}
    assert found == {
        ("e-mail", 1): [0, 7], ("the", 1): [1, 3], ("harbour", 1): [2, 4, 5], ("1,000", 1): [8], ("the", 2): [0, 2], ("ship", 2): [1],
        ("éclair", 2): [3], ("the", 3): [0, 2, 4], ("sea", 3): [1, 3], ("the", 4): [0],
    }
    assert rows(find_phrase(index, "The harbour")) == [(1, 1, 1000), (1, 3, 3000)]
    assert rows(find_phrase(index, '"the SEA, the"')) == [(3, 0, 0), (3, 2, 2000)]
    assert rows(find_phrase(index, "sea ship")) == [] == rows(find_phrase(index, " — "))


def test_keywords_are_frequent_here_and_rare_elsewhere(spark):
    found = [tuple(r) for r in recording_keywords(words(spark), 2).orderBy("recording_id", "rank").collect()]
    log = math.log(4)
    assert found == [
        (1, 1, "harbour", 3, 1, round(3 * log, 6)), (1, 2, "e-mail", 2, 1, round(2 * log, 6)), (2, 1, "ship", 1, 1, round(log, 6)),
        (2, 2, "éclair", 1, 1, round(log, 6)), (3, 1, "sea", 2, 1, round(2 * log, 6)),
    ]
