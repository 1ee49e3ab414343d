"""The cue pipeline on the worked interview example and on hand-made edge cases."""

from __future__ import annotations

import re

from speakline.operators.cues import merge_adjacent_cues
from speakline.operators.speakers import lookups
from speakline.operators.words import number_words
from speakline.plans.pipeline import Pipeline

from conftest import GOLDEN_CUES, GOLDEN_SEGMENTS, GOLDEN_TURNS, golden_archive, lines, make_archive, rows, run, segment

CUE_ORDER = ["recording_id", "cue_idx"]


def cues_of(archive):
    p = Pipeline(archive, store=True)
    return rows(p.cues.select("recording_id", "cue_idx", "start_ms", "end_ms", "speaker", "text"), CUE_ORDER)


def test_golden_cues(spark):
    assert cues_of(golden_archive(spark)) == GOLDEN_CUES


def test_header_and_crlf_give_the_same_turns(spark):
    with_header = ["start,end,speaker"] + GOLDEN_TURNS
    crlf = [t + "\r" for t in GOLDEN_TURNS] + [""]
    assert cues_of(golden_archive(spark, with_header)) == GOLDEN_CUES
    assert cues_of(golden_archive(spark, crlf)) == GOLDEN_CUES


def test_malformed_turn_file_is_quarantined(spark):
    for bad in (["1.5,2,A"], ["1,2,A,extra"], ["1,2,A", "", "3,4,B"]):
        p = Pipeline(golden_archive(spark, bad), store=True)
        assert p.cues.count() == 0
        q = p.turn_quarantine.collect()
        assert len(q) == 1 and q[0]["recording_id"] == 1


def _one_segment_archive(spark, words, turns):
    return make_archive(
        spark,
        runs=[run(10, 1, "transcribe"), run(20, 1, "diarize")],
        segments=[segment(1, 1, 10, 0, words)],
        turn_lines=lines(1, 20, turns),
    )


def test_sentence_bounds_follow_position_not_time(spark):
    a = _one_segment_archive(spark, [(0.5, 0.9, " a"), (0.1, 0.3, " b.")], [])
    got = rows(Pipeline(a, store=True).sentences.select("start_ms", "end_ms", "text", "n_words"))
    assert got == [(100, 900, "a b.", 2)]


def test_touching_turns_do_not_contain(spark):
    a = _one_segment_archive(spark, [(0.0, 1.0, " x.")], ["0,500,A", "500,1000,A"])
    got = Pipeline(a, store=True).attributed.select("speaker", "n_matches").collect()
    assert [tuple(r) for r in got] == [(None, 0)]


def test_last_containing_turn_wins(spark):
    a = _one_segment_archive(spark, [(0.2, 0.3, " x.")], ["100,400,A", "0,900,B"])
    got = Pipeline(a, store=True).attributed.select("speaker", "n_matches").collect()
    assert [tuple(r) for r in got] == [("B", 2)]
    a = _one_segment_archive(spark, [(0.2, 0.3, " x.")], ["100,400,A", "0,900,"])
    got = Pipeline(a, store=True).attributed.select("speaker", "n_matches").collect()
    assert [tuple(r) for r in got] == [(None, 2)]


def test_fill_forward_then_backward(spark):
    words = [(float(i), i + 0.5, f" w{i}.") for i in range(5)]
    # Sentences 1 and 3 sit inside turns of A and B; the others in none.
    a = _one_segment_archive(spark, words, ["900,1600,A", "2900,3600,B"])
    got = rows(Pipeline(a, store=True).filled.select("sentence_id", "speaker", "fill"))
    assert got == [
        (0, "A", "backward"), (1, "A", "matched"), (2, "A", "forward"),
        (3, "B", "matched"), (4, "B", "forward"),
    ]


def test_blank_word_makes_an_empty_last_cue(spark):
    a = _one_segment_archive(spark, [(0.0, 0.5, " Hi."), (0.5, 0.6, " ")], [])
    got = rows(Pipeline(a, store=True).cues.select("cue_idx", "text"))
    assert got == [(0, "Hi."), (1, "")]


def test_null_word_list_quarantines_the_transcript(spark):
    a = make_archive(
        spark,
        runs=[run(10, 1, "transcribe")],
        segments=[segment(1, 1, 10, 0, [(0.0, 0.5, " a.")]), segment(2, 1, 10, 1, None, text=" b")],
    )
    p = Pipeline(a, store=True)
    assert p.words.count() == 0
    assert [tuple(r) for r in p.transcript_problems.select("recording_id", "reason").collect()] == [
        (1, "no_words")
    ]


def test_repeated_segments_and_lines_count_once(spark):
    seg = [segment(100 + i, 1, 10, i * 10, ws) for i, ws in enumerate(GOLDEN_SEGMENTS)]
    turn = lines(1, 20, GOLDEN_TURNS)
    a = make_archive(
        spark,
        runs=[run(10, 1, "transcribe"), run(20, 1, "diarize")],
        segments=seg + seg[:1],
        turn_lines=turn + turn[2:],
    )
    assert cues_of(a) == GOLDEN_CUES


def test_other_recordings_and_failed_runs_do_not_change_a_recording(spark):
    base = golden_archive(spark)
    extra = golden_archive(spark, recording_id=2)
    newer_failed = make_archive(spark, runs=[run(1011, 1, "transcribe", status="failed", started=60)])
    merged = base.replace(
        model_runs=base.model_runs.unionByName(extra.model_runs).unionByName(newer_failed.model_runs),
        transcript_segments=base.transcript_segments.unionByName(extra.transcript_segments),
        turn_lines=base.turn_lines.unionByName(extra.turn_lines),
    )
    got = cues_of(merged)
    assert [r for r in got if r[0] == 1] == GOLDEN_CUES
    assert [r[1:] for r in got if r[0] == 2] == [r[1:] for r in GOLDEN_CUES]


def test_plan_has_no_python_or_cartesian_product(spark):
    p = Pipeline(golden_archive(spark), store=True)
    plan = p.cues._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython"):
        assert bad not in plan


def test_segments_are_read_once_and_numbered_where_they_lie(spark):
    archive, read = golden_archive(spark), spark.sparkContext.accumulator(0)
    feed = archive.transcript_segments

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    p = Pipeline(archive.replace(transcript_segments=feed.mapInArrow(counted, feed.schema)))
    assert (p.numbered_words.count(), p.cues.count(), p.transcript_problems.count()) == (10, 5, 0)
    assert read.value == feed.count() == 2
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        plan = number_words(p.segments, p.transcript_problems)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    above_segments = plan[: plan.index("FileScan")]
    assert "posexplode" in above_segments and "Exchange" not in above_segments


def test_containment_matches_brute_force(spark):
    """The bucketed join finds exactly the pairs a full comparison finds, reversed spans included."""
    import random

    from speakline.operators.speakers import BUCKET_MS, containment_matches

    rnd = random.Random(5)
    sent, turn = [], []
    for rec in (1, 2):
        for i in range(60):
            a = rnd.randrange(0, 4 * BUCKET_MS)
            b = a + rnd.choice([0, 1, 500, 40_000, -300])  # some reversed spans
            sent.append((rec, i, a, b))
        for j in range(40):
            a = rnd.randrange(-BUCKET_MS, 4 * BUCKET_MS)
            b = a + rnd.choice([0, 2000, 70_000, 200_000, -1000])
            turn.append((rec, j, a, b, f"S{j % 3}"))
    turn.append((1, 99, None, 5000, "N"))
    s = spark.createDataFrame(sent, "recording_id long, sentence_id long, start_ms long, end_ms long")
    t = spark.createDataFrame(
        turn, "recording_id long, turn_idx long, start_ms long, end_ms long, speaker string"
    )
    got = sorted(tuple(r) for r in containment_matches(s, t).collect())
    want = sorted(
        (r, i, j, sp)
        for (r, i, a, b) in sent
        for (r2, j, c, d, sp) in turn
        if r == r2 and c is not None and d is not None and c <= a and b <= d
    )
    assert got == want and len(want) > 50


def test_sentences_are_shuffled_once_whatever_the_turn_lengths(spark):
    points = spark.createDataFrame([(1, i, 20_000 * i) for i in range(50)], "recording_id long, sentence_id long, at long")
    bounds = [(0, 10), (0, 10**6), (35_000, 95_000), (-(10**15), 10**15), (400_000, 400_000), (10**6, 0)]
    spans = spark.createDataFrame([(1, i, *b) for i, b in enumerate(bounds)], "recording_id long, turn_idx long, low long, high long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        found = lookups(points, spans)
        plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        got = rows(found.select("sentence_id", "turn_idx"))
    finally:
        spark.conf.set(threshold, before)
    assert got == [(i, j) for i in range(50) for j, (low, high) in enumerate(bounds) if low <= 20_000 * i <= high]
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*sentence_id", plan)) == 1


def test_containment_is_an_equi_join_on_recording_and_bucket(spark):
    from speakline.operators.speakers import containment_matches

    s = spark.createDataFrame([(1, 0, 100, 200)], "recording_id long, sentence_id long, start_ms long, end_ms long")
    t = spark.createDataFrame([(1, 0, 0, 900, "A")], "recording_id long, turn_idx long, start_ms long, end_ms long, speaker string")
    m = containment_matches(s, t)
    assert [tuple(r) for r in m.collect()] == [(1, 0, 0, "A")]
    plan = m._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan
