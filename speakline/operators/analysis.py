"""Reports over words, sentences, turns and cues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakline.functions.text import fold_case
from speakline.functions.timecode import format_timecode
from speakline.operators.ordered import block_of, running_total, with_previous

# Cues per block for the running stretch count.
STRETCH_BLOCK = 4096


def speaker_talk_time(filled: DataFrame) -> DataFrame:
    """Per recording and (non-null) speaker: cues, words and attributed time. A cue is a filled sentence with text."""
    return (
        filled.where(F.col("text").isNotNull() & F.col("speaker").isNotNull())
        .groupBy("recording_id", "speaker")
        .agg(
            F.count(F.lit(1)).alias("n_cues"),
            F.coalesce(F.sum("n_words"), F.lit(0)).cast("long").alias("n_words"),
            F.coalesce(F.sum(F.col("end_ms") - F.col("start_ms")), F.lit(0))
            .cast("long")
            .alias("talk_ms"),
        )
    )


def speaking_rate(words: DataFrame) -> DataFrame:
    """Words per minute of each recording, over the span from first start to last end."""
    per = words.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_words"),
        (F.max("end_ms") - F.min("start_ms")).alias("span_ms"),
    )
    return per.select(
        "recording_id",
        "n_words",
        "span_ms",
        F.when(
            F.col("span_ms") > 0, F.col("n_words") * F.lit(60000.0) / F.col("span_ms")
        ).alias("words_per_minute"),
    )


def attribution_outcomes(filled: DataFrame) -> DataFrame:
    """Per recording, how sentences got their speakers."""

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return filled.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_sentences"),
        count_if(F.col("n_matches") == 1).alias("n_single"),
        count_if(F.col("n_matches") >= 2).alias("n_multi"),
        count_if(F.col("fill") == "forward").alias("n_forward"),
        count_if(F.col("fill") == "backward").alias("n_backward"),
        count_if(F.col("fill") == "none").alias("n_none"),
    )


def ambiguous_sentences(filled: DataFrame) -> DataFrame:
    """Sentences inside turns of two or more different labels; the choice depends on turn order."""
    return filled.where(F.col("n_speakers") >= 2).select(
        "recording_id",
        "sentence_id",
        F.col("n_matches").alias("n_turns"),
        "n_speakers",
        F.when(F.col("fill") == "matched", F.col("speaker")).alias("chosen"),
    )


def silence_gaps(words: DataFrame, min_gap_ms: int = 2000) -> DataFrame:
    """Pauses of at least `min_gap_ms` between word i and word i+1."""
    pairs = with_previous(
        words.select("recording_id", "word_idx", "start_ms", "end_ms"),
        ["recording_id"],
        "word_idx",
        ["end_ms"],
    )
    gap = F.col("start_ms") - F.col("prev_end_ms")
    return pairs.where(gap >= min_gap_ms).select(
        "recording_id",
        (F.col("word_idx") - 1).alias("word_idx"),
        gap.alias("gap_ms"),
        F.col("start_ms").alias("resume_ms"),
    )


def word_time_anomalies(words: DataFrame) -> DataFrame:
    """Words with a missing time, an end before the start, or a start before the previous word's."""
    pairs = with_previous(
        words.select("recording_id", "word_idx", "start_ms", "end_ms"),
        ["recording_id"],
        "word_idx",
        ["start_ms"],
    )
    problem = (
        F.when(F.col("start_ms").isNull() | F.col("end_ms").isNull(), F.lit("null_time"))
        .when(F.col("start_ms") > F.col("end_ms"), F.lit("reversed"))
        .when(F.col("start_ms") < F.col("prev_start_ms"), F.lit("backwards"))
    )
    return pairs.select("recording_id", "word_idx", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def speaker_changes(cues: DataFrame) -> DataFrame:
    """Every cue whose previous cue has a different (both non-null) speaker."""
    pairs = with_previous(
        cues.select("recording_id", "cue_idx", "speaker", "start_ms"),
        ["recording_id"],
        "cue_idx",
        ["speaker"],
    )
    return pairs.where(
        F.col("speaker").isNotNull()
        & F.col("prev_speaker").isNotNull()
        & (F.col("speaker") != F.col("prev_speaker"))
    ).select(
        "recording_id",
        "cue_idx",
        F.col("prev_speaker").alias("from_speaker"),
        F.col("speaker").alias("to_speaker"),
        F.col("start_ms").alias("at_ms"),
    )


def monologues(cues: DataFrame) -> DataFrame:
    """Maximal runs of consecutive cues with the same non-null speaker."""
    pairs = with_previous(
        cues.select("recording_id", "cue_idx", "speaker", "start_ms", "end_ms"),
        ["recording_id"],
        "cue_idx",
        ["speaker"],
    )
    starts = pairs.withColumn(
        "_starts",
        (
            F.col("speaker").isNotNull()
            & (F.col("prev_speaker").isNull() | (F.col("prev_speaker") != F.col("speaker")))
        ).cast("long"),
    )
    numbered = running_total(
        starts,
        ["recording_id"],
        ["cue_idx"],
        "_starts",
        "stretch",
        block_of("cue_idx", STRETCH_BLOCK),
    )
    return (
        numbered.where(F.col("speaker").isNotNull())
        .groupBy("recording_id", "stretch")
        .agg(
            F.min("cue_idx").alias("first_cue"),
            F.first("speaker").alias("speaker"),
            F.count(F.lit(1)).alias("n_cues"),
            (F.max("end_ms") - F.min("start_ms")).alias("duration_ms"),
            (F.min("start_ms") / 1000).alias("start_s"),
            (F.max("end_ms") / 1000).alias("end_s"),
        )
    )


def speaker_timeline(cues: DataFrame) -> DataFrame:
    """Each uninterrupted stretch of cues by one speaker, with its bounds in seconds; stretches without
    times stay in, with null bounds."""
    return monologues(cues).select("recording_id", "speaker", "first_cue", "n_cues", "start_s", "end_s")


def longest_monologues(cues: DataFrame, top: int = 100) -> DataFrame:
    """The `top` longest stretches by one speaker, ranked from 1 (a top-k report)."""
    order = [F.col("duration_ms").desc(), F.col("recording_id").asc(), F.col("first_cue").asc()]
    best = monologues(cues).where(F.col("duration_ms").isNotNull()).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "recording_id",
        "first_cue",
        "speaker",
        "n_cues",
        "duration_ms",
    )


def keyword_search(cues: DataFrame, term: str) -> DataFrame:
    """Cues whose text contains `term`, case-blind, with speaker and a dotted timecode."""
    if not term:
        raise ValueError("the search term must be a non-empty string")
    return cues.where(F.contains(fold_case("text"), fold_case(F.lit(term)))).select(
        "recording_id",
        "cue_idx",
        "speaker",
        format_timecode("start_ms", ".").alias("timecode"),
        "text",
    )


def unattributed_recordings(
    cues: DataFrame, diarization_runs: DataFrame, turns: DataFrame
) -> DataFrame:
    """Recordings whose cues all lack a speaker, and why."""
    per = cues.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_cues"), F.count("speaker").alias("_named")
    )
    has_run = diarization_runs.select("recording_id", F.lit(True).alias("_has_run"))
    has_turns = turns.select("recording_id").distinct().withColumn("_has_turns", F.lit(True))
    return (
        per.where(F.col("_named") == 0)
        .join(has_run, "recording_id", "left")
        .join(has_turns, "recording_id", "left")
        .select(
            "recording_id",
            "n_cues",
            F.when(F.col("_has_run").isNull(), F.lit("no_diarization"))
            .when(F.col("_has_turns").isNull(), F.lit("no_turns"))
            .otherwise(F.lit("no_match"))
            .alias("reason"),
        )
    )


def speaker_count_vs_hint(turns: DataFrame, hints: DataFrame) -> DataFrame:
    """Distinct labels found by diarization against the resolved hints."""
    found = turns.groupBy("recording_id").agg(
        F.count_distinct(F.nullif(F.col("speaker"), F.lit(""))).alias("n_found")
    )
    joined = found.join(hints, "recording_id")
    agrees = (
        F.when(F.col("mode") == "exact", F.col("n_found") == F.col("num_speakers"))
        .when(
            F.col("mode") == "range",
            (F.col("n_found") >= F.col("min_speakers")) & (F.col("n_found") <= F.col("max_speakers")),
        )
    )
    return joined.select("recording_id", "mode", "n_found", agrees.alias("agrees"))


def sentence_duration_quantiles(sentences: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Archive-wide p50, p90 and p99 of sentence duration in one pass (rank error 1/accuracy)."""
    d = sentences.where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()).select(
        (F.col("end_ms") - F.col("start_ms")).alias("d")
    )
    q = d.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def distinct_words_by_language(words: DataFrame, recordings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Word count and approximate vocabulary size per recording language hint."""
    lang = recordings.select("recording_id", "language")
    w = words.where(F.col("text") != "").select("recording_id", fold_case("text").alias("w"))
    return (
        w.join(lang, "recording_id", "left")
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("n_words"),
            F.approx_count_distinct("w", rsd).cast("long").alias("distinct_words"),
        )
    )


def speaking_rate_quantiles(rates: DataFrame, runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of words per minute by transcription model."""
    joined = rates.where(F.col("words_per_minute").isNotNull()).join(
        runs.select("recording_id", "model"), "recording_id"
    )
    q = joined.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.percentile_approx("words_per_minute", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select("model", "n_recordings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def processing_speed(runs: DataFrame, media: DataFrame) -> DataFrame:
    """Seconds that each model was busy per second of audio, over its successful runs.

    Runs that finish before they start, and recordings without a positive length, are left out. A recording
    counts once for each of its runs.
    """
    timed = media.where("duration_s > 0 and duration_s < double('infinity')").select("recording_id", "duration_s")
    done = runs.where("status = 'ok' and finished_at >= started_at")
    busy = F.col("finished_at").cast("timestamp").cast("double") - F.col("started_at").cast("timestamp").cast("double")
    return (
        done.join(timed, "recording_id").groupBy("kind", "model")
        .agg(F.count("*").alias("n_runs"), F.sum("duration_s").alias("audio_s"), F.sum(busy).alias("busy_s"))
        .withColumn("ratio", F.col("busy_s") / F.col("audio_s"))
    )
