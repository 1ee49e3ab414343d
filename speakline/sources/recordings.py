"""The audio manifest: registered recordings, their paths and diarization hints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.functions.text import fold_case, strip_text


def scan_recordings(spark, root: str, glob: str = "*.{wav,mp3,flac,m4a,mp4,ogg,opus,webm}") -> DataFrame:
    """Audio files under `root` as (recording_id, path, length, content).

    recording_id is the path relative to `root` without its extension. Each file
    is one row holding its whole content, so long audio should be passed by path
    instead.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), "^.*?\\Q" + base + "\\E", "")
    return files.select(
        F.regexp_replace(rel, r"\.[^./]*$", "").alias("recording_id"),
        "path",
        "length",
        "content",
    )


def compare_with_folder(expected: DataFrame, files: DataFrame) -> DataFrame:
    """Which registered recordings have their audio file, and which files nobody registered.

    `expected` holds recording_id, file and expected (its size in bytes), `files` file and size, as `files.list_folder`
    gives them. One row per recording and one per file that no recording expects: file, recording_id, expected,
    found and status: 'missing', 'unregistered', 'wrong_size' or 'ok'. Several recordings may expect one file. A
    recording without registered size accepts any.
    """
    found = files.select("file", F.col("size").alias("found"))
    status = (
        F.when(F.col("found").isNull(), "missing").when(F.col("recording_id").isNull(), "unregistered")
        .when(F.col("expected") != F.col("found"), "wrong_size").otherwise("ok")
    )
    both = expected.join(found, "file", "full")
    return both.select("file", "recording_id", "expected", "found", status.alias("status"))


def audio_manifest_check(recordings: DataFrame) -> DataFrame:
    """File type from each path and paths registered more than once."""
    last_part = F.element_at(F.split(F.col("path"), "/", -1), -1)
    extension = F.when(
        F.contains(last_part, F.lit(".")), F.lower(F.substring_index(last_part, ".", -1))
    )
    copies = recordings.groupBy("path").agg(
        F.count(F.lit(1)).alias("path_copies"), F.min("recording_id").alias("first_id")
    )
    return recordings.join(copies, "path").select(
        "recording_id", extension.alias("extension"), "path_copies", "first_id"
    )


def resolve_speaker_hints(recordings: DataFrame, strict: bool = False) -> DataFrame:
    """Exact count, count range or automatic detection per recording, with a conflict flag.

    A null hint counts as 0. A non-zero count wins; a range needs both bounds
    non-zero, so a lone bound is ignored. A count given together with a full
    range is a conflict; with `strict`, the job fails on the first one instead.
    """
    count = F.coalesce(F.col("speaker_count"), F.lit(0))
    lo = F.coalesce(F.col("min_speakers"), F.lit(0))
    hi = F.coalesce(F.col("max_speakers"), F.lit(0))
    exact = count != 0
    ranged = (lo != 0) & (hi != 0)
    mode = F.when(exact, F.lit("exact")).when(ranged, F.lit("range")).otherwise(F.lit("auto"))
    if strict:
        message = F.concat(
            F.lit("conflicting speaker hints for recording "), F.col("recording_id").cast("string")
        )
        mode = F.when(exact & ranged, F.raise_error(message)).otherwise(mode)
    return recordings.select(
        "recording_id",
        mode.alias("mode"),
        F.when(exact, F.col("speaker_count")).cast("int").alias("num_speakers"),
        F.when(~exact & ranged, F.col("min_speakers")).cast("int").alias("min_speakers"),
        F.when(~exact & ranged, F.col("max_speakers")).cast("int").alias("max_speakers"),
        (exact & ranged).alias("conflict"),
    )


def language_hint_mismatch(recordings: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Transcription runs whose language differs from the recording's hint."""
    runs = model_runs.where(F.col("kind") == "transcribe").select(
        "run_id", "recording_id", F.col("language").alias("run_language")
    )
    hints = recordings.select("recording_id", F.col("language").alias("hint"))

    def norm(c):
        return fold_case(strip_text(c))

    return (
        runs.join(hints, "recording_id")
        .where(
            F.col("run_language").isNotNull()
            & F.col("hint").isNotNull()
            & (norm("run_language") != norm("hint"))
        )
        .select("run_id", "recording_id", "run_language", "hint")
    )
