"""Interval arithmetic over speaker turns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.operators.ordered import running_total, with_next

# Width, in milliseconds, of the time blocks used for the sweep over turn edges.
SWEEP_BLOCK_MS = 600_000


def activity(turns: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, t, t_next, active): how many of a key's turns run between each two edges in a row.

    A sweep over turn edges: +1 at each start, -1 at each end, and a running sum. Turns are half-open and must have
    a length. `t_next` is null after the last edge, where nothing is active.
    """
    edges = (
        turns.select(*keys, F.col("start_ms").alias("t"), F.lit(1).alias("d"))
        .unionByName(turns.select(*keys, F.col("end_ms").alias("t"), F.lit(-1).alias("d")))
        .groupBy(*keys, "t")
        .agg(F.sum("d").alias("d"))
    )
    block = F.floor(F.col("t") / F.lit(SWEEP_BLOCK_MS)).cast("long")
    active = running_total(edges, keys, ["t"], "d", "active", block).drop("_block")
    return with_next(active, keys, "t", "t", "t_next", block)


def turn_overlap_time(turns: DataFrame) -> DataFrame:
    """Per recording: total turn time, time covered by any turn, time covered by two or more.

    Turns are half-open [start_ms, end_ms); empty ones are ignored (but counted
    in n_turns).
    """
    spans = activity(turns.where(F.col("end_ms") > F.col("start_ms")), ["recording_id"])
    length = F.coalesce(F.col("t_next") - F.col("t"), F.lit(0))
    covered = spans.groupBy("recording_id").agg(
        F.sum(F.when(F.col("active") >= 1, length).otherwise(0)).alias("covered_ms"),
        F.sum(F.when(F.col("active") >= 2, length).otherwise(0)).alias("overlap_ms"),
    )
    totals = turns.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sum(
            F.when(F.col("end_ms") > F.col("start_ms"), F.col("end_ms") - F.col("start_ms")).otherwise(0)
        ).alias("total_ms"),
    )
    return totals.join(covered, "recording_id", "left").select(
        "recording_id",
        "n_turns",
        F.col("total_ms").cast("long").alias("total_ms"),
        F.coalesce(F.col("covered_ms"), F.lit(0)).cast("long").alias("covered_ms"),
        F.coalesce(F.col("overlap_ms"), F.lit(0)).cast("long").alias("overlap_ms"),
    )

