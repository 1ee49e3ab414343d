"""Transcript segments ingested as a stream.

New segment files are read as they land in a folder. Repeated deliveries are
dropped across batches with Spark's streaming deduplication, whose state (one
key per segment_id ever seen) is kept in the checkpoint and spread over the
shuffle partitions. No watermark is set, so a late row is never dropped.

Each micro-batch writes its rows into the table and the quarantine under a
`batch_id=<n>` partition, overwriting that partition only. A batch replayed
after a restart recomputes the same rows from the same state version and
overwrites its own partition, so the result is exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakline.plans.cue_table import stored_rows
from speakline.session import keep_state_on_disk
from speakline.sources import schemas
from speakline.sources.transcripts import SEGMENT_COLUMNS, judge_segments, segment_rows

QUARANTINE = "segment_id bigint, recording_id bigint, run_id bigint, reason string"


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest_segment_stream(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every segment file now in `source` and stop (restartable).

    `table` receives one row per distinct segment_id with the columns of the
    batch ingest; `quarantine` the segments without words or with a null word
    time. Calling again with the same checkpoint picks up only new files.
    """
    keep_state_on_disk(spark)
    reader = spark.readStream.schema(schemas.TRANSCRIPT_SEGMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    deduped = judge_segments(reader.parquet(source)).dropDuplicates(["segment_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows, bad = segment_rows(batch)
            _write_batch_partition(rows, table, batch_id)
            _write_batch_partition(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    query = (
        deduped.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_segment_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested segments, without the batch column."""
    return spark.read.parquet(table).select(*SEGMENT_COLUMNS)


def read_segment_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Segments without words or with a null word time; none where every segment was usable."""
    return stored_rows(spark, quarantine, QUARANTINE)
