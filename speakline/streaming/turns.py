"""Diarization turn lines ingested as a stream, keeping parsed turns current.

Lines of one turn file may arrive over several batches and in any order, so a
file can only be parsed once all its lines so far are in one place. Each
micro-batch therefore:

1. drops lines already seen (streaming deduplication on line_id, no watermark,
   so late lines are kept);
2. appends its lines to a line store, partitioned by a hash bucket of the
   recording and by batch (a replayed batch overwrites its own partitions);
3. re-parses the current diarization file of every recording the batch
   touched, from all of that recording's stored lines;
4. replaces those recordings whole in the turn table and the quarantine.

After the last line has arrived, the tables equal a batch parse of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speakline.operators.runs import DIARIZE, current_run
from speakline.plans.cue_table import read_table, replace_recordings
from speakline.session import keep_state_on_disk, write_table
from speakline.sources import schemas
from speakline.sources.turns import parse_turn_lines, split_parsed

TURNS = "recording_id bigint, turn_idx bigint, start_ms bigint, end_ms bigint, speaker string"
TURN_QUARANTINE = "recording_id bigint, run_id bigint, line_no bigint"

# Buckets of the line store; a batch reads only the buckets it touched.
LINE_BUCKETS = 64

BUCKET = "bucket"


def line_bucket() -> Column:
    return F.pmod(F.xxhash64("recording_id"), F.lit(LINE_BUCKETS)).cast("int").alias(BUCKET)


def ingest_turn_stream(
    spark: SparkSession,
    source: str,
    model_runs: DataFrame,
    line_store: str,
    turns: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every turn-line file now in `source` and stop (restartable)."""
    keep_state_on_disk(spark)
    diarization = current_run(model_runs, DIARIZE)
    reader = spark.readStream.schema(schemas.TURN_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    deduped = reader.parquet(source).dropDuplicates(["line_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BUCKET, line_bucket())
            .withColumn("batch_id", F.lit(batch_id))
            .repartition(BUCKET)  # one file per bucket, not one per bucket and task
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, "batch_id")
            .parquet(line_store)
        )
        store = spark.read.parquet(line_store)
        touched = (
            store.where(F.col("batch_id") == batch_id).select("recording_id").distinct()
        )
        buckets = touched.select(line_bucket()).distinct()
        lines = (
            store.join(F.broadcast(buckets), BUCKET, "left_semi")
            .join(touched, "recording_id", "left_semi")
            .drop(BUCKET, "batch_id")
        )
        runs = diarization.join(touched, "recording_id", "left_semi")
        # Both tables and the ranges they are sorted in need the parsed lines.
        parsed, bad = split_parsed(write_table(parse_turn_lines(lines, runs), "stream_turns"))
        replace_recordings(spark, turns, parsed.drop("run_id"), touched, schema=TURNS, order="turn_idx")
        replace_recordings(spark, quarantine, bad, touched, schema=TURN_QUARANTINE, order="line_no")

    query = (
        deduped.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_turn_table(spark: SparkSession, turns: str) -> DataFrame:
    return read_table(spark, turns, TURNS)


def read_turn_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_table(spark, quarantine, TURN_QUARANTINE)
