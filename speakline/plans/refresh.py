"""Keeping the cue table, and other tables keyed by recording, current as new deliveries and runs arrive.

Each refresh takes a fingerprint of every recording's input: the ids and delivery times of its segments, documents and
turn lines, and its runs. That reads a few narrow columns. Recordings whose fingerprint differs from that of the last
completed refresh are built anew from all their input and replaced whole in the cue table (see `cue_table`). As no
point in time is compared, a row that lands late is found however old its delivery time says it is.

Progress lives in a state folder that the caller names:

    <state>/inputs-<id>/    fingerprints that a refresh saw
    <state>/progress/       one row for each completed refresh, naming its fingerprints

The progress row is written last. A refresh stopped before that is done again by the next one, which ends in the same
table, so nothing is lost or doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakline.plans import cue_table
from speakline.plans.pipeline import Pipeline
from speakline.session import configure, write_table
from speakline.sources.archive import Archive
from speakline.sources.schemas import CUES

# Narrow columns that tell whether a recording's input has changed.
TELLING = {
    "transcript_segments": ["segment_id", "run_id", "seg_no", "written_at"],
    "transcript_docs": ["doc_id", "run_id", "written_at"],
    "turn_lines": ["line_id", "run_id", "line_no", "written_at"],
    "model_runs": ["run_id", "kind", "status", "started_at", "finished_at"],
}

PROGRESS = "refresh_no bigint, inputs string"
DIGESTS = "recording_id bigint, n bigint, digest decimal(38,0)"


def input_digests(archive: Archive) -> DataFrame:
    """(recording_id, n, digest) of every recording's input rows."""
    rows = [
        archive.table(name).select("recording_id", F.xxhash64(F.lit(name), *columns).alias("row"))
        for name, columns in TELLING.items()
    ]
    return cue_table.recording_digests(reduce(DataFrame.union, rows), ["row"]).select(
        "recording_id", "n", F.col("digest").cast("decimal(38,0)").alias("digest")
    )


@dataclass
class TableKind:
    """A table keyed by recording: its columns, the one that orders a recording's rows, and how to build these rows."""

    schema: str
    order: str
    build: Callable[[Pipeline], DataFrame]


CUE_TABLE = TableKind(CUES, "cue_idx", lambda p: p.cues)


@dataclass
class Refresh:
    """One planned refresh: the recordings it rebuilds and their fresh rows."""

    spark: SparkSession
    state: str
    table: str
    refresh_no: int
    inputs: str
    scope: DataFrame
    fresh: DataFrame
    kind: TableKind

    def apply(self) -> None:
        """Replace the rows of every recording in scope."""
        if not self.scope.isEmpty():
            cue_table.replace_recordings(self.spark, self.table, self.fresh, self.scope, self.kind.schema, self.kind.order)

    def commit(self) -> None:
        """Record the refresh as done; the next one compares with what it saw."""
        cue_table.append_row(self.spark, (self.refresh_no, self.inputs), PROGRESS, f"{self.state}/progress")


def last_progress(spark: SparkSession, state: str) -> tuple[int, str | None]:
    """(number, fingerprint folder) of the last completed refresh, or (0, None)."""
    done = cue_table.stored_rows(spark, f"{state}/progress", PROGRESS)
    last = done.orderBy(F.desc("refresh_no")).first()
    return (last.refresh_no, last.inputs) if last else (0, None)


def plan_refresh(spark: SparkSession, archive: Archive, table: str, state: str, kind: TableKind = CUE_TABLE) -> Refresh:
    """Work out the next refresh: the recordings whose input changed, and their rows."""
    configure(spark)
    done, before = last_progress(spark, state)
    inputs = f"inputs-{uuid.uuid4().hex[:12]}"
    input_digests(archive).write.parquet(f"{state}/{inputs}")
    now = spark.read.schema(DIGESTS).parquet(f"{state}/{inputs}")
    old = spark.read.schema(DIGESTS).parquet(f"{state}/{before}") if before else spark.createDataFrame([], DIGESTS)
    scope = write_table(cue_table.changed_recordings(old, now), "refresh_scope")
    # Rebuild only the recordings in scope: every input is cut to them first.
    cut = archive.replace(**{name: archive.table(name).join(scope, "recording_id", "left_semi") for name in TELLING})
    return Refresh(spark, state, table, done + 1, inputs, scope, kind.build(Pipeline(cut)), kind)


def refresh_cues(spark: SparkSession, archive: Archive, table: str, state: str) -> DataFrame:
    """Run one refresh to completion and return the cue table after it."""
    step = plan_refresh(spark, archive, table, state)
    step.apply()
    step.commit()
    return cue_table.read_cue_table(spark, table)
