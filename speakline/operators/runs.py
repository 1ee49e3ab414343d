"""Model-run bookkeeping: which transcription and diarization run each recording uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSCRIBE = "transcribe"
DIARIZE = "diarize"


def select_current_runs(model_runs: DataFrame) -> DataFrame:
    """Per (recording, kind), the latest successful run, which all later jobs use.

    Only status 'ok' can be chosen; ties on started_at go to the larger run_id.
    n_runs counts every attempt of that kind, whatever its status.
    """
    ok = F.col("status") == F.lit("ok")
    rank = F.when(ok, F.struct("started_at", "run_id"))
    return (
        model_runs.groupBy("recording_id", "kind")
        .agg(
            F.max_by(F.struct("run_id", "model", "started_at"), rank).alias("chosen"),
            F.count(F.lit(1)).alias("n_runs"),
            F.max(ok.cast("int")).alias("_has_ok"),
        )
        .where(F.col("_has_ok") == 1)
        .select(
            "recording_id",
            "kind",
            F.col("chosen.run_id").alias("run_id"),
            F.col("chosen.model").alias("model"),
            F.col("chosen.started_at").alias("started_at"),
            "n_runs",
        )
    )


def current_run(model_runs: DataFrame, kind: str) -> DataFrame:
    """(recording_id, run_id) of the current run of one kind."""
    return (
        select_current_runs(model_runs.where(F.col("kind") == F.lit(kind)))
        .select("recording_id", "run_id")
    )


def run_history(model_runs: DataFrame) -> DataFrame:
    """Per recording and kind: attempts by status, the latest outcome and the time span."""
    def count_status(s: str):
        return F.count(F.when(F.col("status") == F.lit(s), 1)).alias(f"n_{s}")

    return model_runs.groupBy("recording_id", "kind").agg(
        count_status("ok"),
        count_status("failed"),
        count_status("running"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("latest_status"),
        F.min("started_at").alias("first_started"),
        F.max("finished_at").alias("last_finished"),
    )


def previous_ok_run(model_runs: DataFrame, kind: str) -> DataFrame:
    """The current and the next-latest successful run per recording, where both exist."""
    ok = model_runs.where((F.col("kind") == F.lit(kind)) & (F.col("status") == F.lit("ok")))
    ranked = ok.groupBy("recording_id").agg(
        F.max_by(
            F.struct("run_id"), F.struct("started_at", "run_id")
        ).alias("current"),
        F.count(F.lit(1)).alias("n_ok"),
    )
    rest = ok.join(
        ranked.select("recording_id", F.col("current.run_id").alias("current_run")), "recording_id"
    ).where(F.col("run_id") != F.col("current_run"))
    previous = rest.groupBy("recording_id", "current_run").agg(
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("previous_run")
    )
    return previous
