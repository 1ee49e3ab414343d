"""Stored tables keyed by recording, such as the cue table, and whole-recording updates to them.

    <path>/updates/<folder>/rows    rows that one update wrote
    <path>/updates/<folder>/scope   recordings that it recomputed, with or without rows
    <path>/log                      one row for each committed update

An update only ever adds a folder, so its cost follows the number of recordings that it recomputed and not the size
of the table. It counts from the moment its row is in the log, which is a single file. One that is stopped earlier
leaves a folder that nobody reads, and the table stays as it was. A reader takes each recording from the last committed
update that recomputed it.

After COMPACT_AFTER updates the table is written anew as one whole update. Folders that no reader starts from any more
are listed by `superseded_folders`, for whoever looks after the storage. One writer at a time may update a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from speakline.session import write_table
from speakline.sources.schemas import CUE_COLUMNS, CUES

LOG = "update_no bigint, folder string, whole boolean"

COMPACT_AFTER = 64


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows at `path`, or none where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_row(spark: SparkSession, row: tuple, schema: str, path: str) -> None:
    """Add one row to a log as one file, which is there whole or not at all."""
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def _log(spark: SparkSession, path: str) -> list[Row]:
    return sorted(stored_rows(spark, f"{path}/log", LOG).collect(), key=lambda update: update.update_no)


def _first_live(log: list[Row]) -> int:
    """Position of the last whole update: readers start there."""
    return max((i for i, update in enumerate(log) if update.whole), default=0)


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of updates before the last whole one. They can go once no reader that began earlier still runs."""
    log = _log(spark, path)
    return [f"{path}/updates/{update.folder}" for update in log[:_first_live(log)]]


def read_cue_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored cues."""
    return read_table(spark, path, CUES)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the table with the given schema; a missing table has none."""
    log = _log(spark, path)
    live = log[_first_live(log):]
    empty = spark.createDataFrame([], schema)
    if not live:
        return empty
    folders = [f"{path}/updates/{update.folder}" for update in live]
    rows = spark.read.schema(f"{schema}, update_no bigint").parquet(*(f"{folder}/rows" for folder in folders))
    if len(live) > 1:
        scopes = spark.read.schema("recording_id bigint, update_no bigint").parquet(*(f"{folder}/scope" for folder in folders[1:]))
        latest = scopes.groupBy("recording_id").agg(F.max("update_no").alias("_latest"))
        rows = rows.join(latest, "recording_id", "left").where(
            F.col("update_no") == F.coalesce("_latest", F.lit(live[0].update_no))
        )
    return rows.select(*empty.columns)


def _add_update(spark: SparkSession, path: str, rows: DataFrame, scope: DataFrame | None, order: str) -> int:
    """Write and commit one update, whole if it has no scope. Returns how many updates a reader now combines."""
    log = _log(spark, path)
    number = log[-1].update_no + 1 if log else 1
    folder = f"{number}-{uuid.uuid4().hex[:12]}"
    (
        rows.withColumn("update_no", F.lit(number).cast("bigint"))
        .repartitionByRange("recording_id", order)
        .sortWithinPartitions("recording_id", order)
        .write.parquet(f"{path}/updates/{folder}/rows")
    )
    if scope is not None:
        scope.withColumn("update_no", F.lit(number).cast("bigint")).write.parquet(f"{path}/updates/{folder}/scope")
    append_row(spark, (number, folder, scope is None), LOG, f"{path}/log")
    return 1 if scope is None else len(log) - _first_live(log) + 1


def create_cue_table(cues: DataFrame, path: str) -> None:
    """Make the table at `path` hold exactly `cues`."""
    _add_update(cues.sparkSession, path, cues.select(*CUE_COLUMNS), None, "cue_idx")


def replace_recordings(
    spark: SparkSession, path: str, fresh: DataFrame, scope: DataFrame, schema: str = CUES, order: str = "cue_idx"
) -> None:
    """Make the table hold exactly `fresh`'s rows for every recording in `scope`.

    `scope` has one column, recording_id: the recordings that were recomputed. Those missing from `fresh` are
    deleted, and all others stay as they are. `schema` and `order` describe the table.
    """
    columns = spark.createDataFrame([], schema).columns
    scope = write_table(scope.select("recording_id").distinct(), "update_scope")
    rows = fresh.join(scope, "recording_id", "left_semi").select(*columns)
    if not _log(spark, path):
        _add_update(spark, path, spark.createDataFrame([], schema), None, order)
    if _add_update(spark, path, rows, scope, order) > COMPACT_AFTER:
        _add_update(spark, path, read_table(spark, path, schema), None, order)


def recording_digests(rows: DataFrame, columns: list[str] = CUE_COLUMNS) -> DataFrame:
    """(recording_id, n, digest): a fingerprint of each recording's rows, whatever their order."""
    row_hash = F.xxhash64(*columns).cast("decimal(38,0)")
    return rows.groupBy("recording_id").agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("digest"))


def changed_recordings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Recordings whose digests differ or that only one side has."""
    return (
        old.alias("o").join(new.alias("n"), "recording_id", "full_outer")
        .where(~F.col("o.n").eqNullSafe(F.col("n.n")) | ~F.col("o.digest").eqNullSafe(F.col("n.digest")))
        .select("recording_id")
    )


def upsert_cues(spark: SparkSession, path: str, fresh: DataFrame) -> DataFrame:
    """Merge a complete, freshly computed cue set into the table at `path`.

    Recordings whose rows differ are replaced whole, those no longer in `fresh` are deleted, and equal ones are not
    written again, so merging the same input twice changes nothing. Returns the table after the merge.
    """
    old = recording_digests(read_cue_table(spark, path))
    changed = write_table(changed_recordings(old, recording_digests(fresh)), "cue_changes")
    if not changed.isEmpty():
        replace_recordings(spark, path, fresh, changed)
    return read_cue_table(spark, path)
