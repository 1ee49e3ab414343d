"""Checks on the raw delivery feeds: repeats, lateness, volume and broken output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.functions.text import strip_text
from speakline.sources.transcripts import distinct_segments


def late_segments(segments: DataFrame, model_runs: DataFrame, max_lag_s: int = 86400) -> DataFrame:
    """Segments written more than `max_lag_s` seconds after their run finished."""
    runs = model_runs.where(F.col("finished_at").isNotNull()).select(
        "run_id", "finished_at"
    )
    lag_us = F.unix_micros(F.col("written_at").cast("timestamp")) - F.unix_micros(
        F.col("finished_at").cast("timestamp")
    )
    return (
        distinct_segments(segments)
        .select("segment_id", "recording_id", "run_id", "written_at")
        .join(runs, "run_id")
        .where(lag_us > F.lit(max_lag_s * 1_000_000))
        .select(
            "segment_id",
            "recording_id",
            "run_id",
            F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_s"),
        )
    )


def _repeats(df: DataFrame, source: str, key: str) -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("_versions"))
        .where(F.col("copies") >= 2)
        .select(
            F.lit(source).alias("source"),
            F.col(key).alias("id"),
            "copies",
            (F.col("_versions") == 1).alias("identical"),
        )
    )


def duplicate_deliveries(segments: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids delivered more than once, and whether the copies are identical."""
    return _repeats(segments, "transcript_segments", "segment_id").unionByName(
        _repeats(lines, "turn_lines", "line_id")
    )


def daily_delivery_volume(segments: DataFrame, lines: DataFrame) -> DataFrame:
    """Per UTC day: distinct segments, their words, distinct turn lines and recordings."""
    seg = segments.groupBy("segment_id").agg(
        F.min("written_at").alias("t"),
        F.first("recording_id").alias("recording_id"),
        F.first(F.coalesce(F.size("words"), F.lit(0))).alias("n_words"),
    )
    seg = seg.select(
        F.to_date("t").alias("day"), "recording_id", F.lit(1).alias("s"), "n_words", F.lit(0).alias("l")
    )
    lin = lines.groupBy("line_id").agg(
        F.min("written_at").alias("t"), F.first("recording_id").alias("recording_id")
    )
    lin = lin.select(
        F.to_date("t").alias("day"), "recording_id", F.lit(0).alias("s"), F.lit(0).alias("n_words"),
        F.lit(1).alias("l"),
    )
    return (
        seg.unionByName(lin)
        .groupBy("day")
        .agg(
            F.sum("s").cast("long").alias("segments"),
            F.sum("n_words").cast("long").alias("words"),
            F.sum("l").cast("long").alias("turn_lines"),
            F.count_distinct("recording_id").alias("recordings"),
        )
    )


def segment_text_mismatch(segments: DataFrame) -> DataFrame:
    """Segments whose text differs from their words run together (both stripped)."""
    seg = distinct_segments(segments).where(F.col("words").isNotNull())
    joined = F.array_join(F.transform("words", lambda w: w["word"]), "")
    return (
        seg.select("segment_id", "recording_id", "run_id", "text", joined.alias("joined"))
        .where(strip_text("text") != strip_text("joined"))
    )

