"""Take what superseded and failed runs delivered out of the feeds, so that regular jobs read only what they need."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.operators.runs import select_current_runs
from speakline.sources.archive import Archive

FEEDS = ("transcript_segments", "transcript_docs", "turn_lines")


@dataclass
class Retirement:
    """`runs` (feed, run_id, retired, n_rows) counts what each run delivered; `archive` has the new feeds instead of the
    old ones, and `retired` only the rows that were taken out."""

    runs: DataFrame
    archive: Archive
    retired: Archive


def superseded_runs(model_runs: DataFrame) -> DataFrame:
    """run_id of each run that failed, or that succeeded but isn't its recording's current one."""
    done = model_runs.where(F.col("status").isin("ok", "failed")).select("run_id").distinct()
    return done.join(select_current_runs(model_runs), "run_id", "left_anti")


def retire_superseded_output(archive: Archive, output: str) -> Retirement:
    """Write each feed to `<output>/<feed>.parquet`, parted by whether its rows are `retired`, all other columns unchanged.

    Rows of current and running runs stay, and so do those of runs that nobody registered. The old feeds aren't touched:
    switch to the new ones once this returns, which it does only if they hold each run's rows as often as delivered.
    """
    flags = superseded_runs(archive.model_runs).withColumn("retired", F.lit(True))
    stored = {}
    for name in FEEDS:
        feed, path = archive.table(name), f"{output}/{name}.parquet"
        flagged = feed.join(flags, "run_id", "left").select(*feed.columns, F.coalesce("retired", F.lit(False)).alias("retired"))
        flagged.write.partitionBy("retired").parquet(path)
        stored[name] = archive.spark.read.schema(flagged.schema).parquet(path)

    def per_run(tables: dict[str, DataFrame], *keys: str) -> DataFrame:
        counts = [t.groupBy("run_id", *keys).agg(F.count("*").alias("n_rows")).select(F.lit(n).alias("feed"), "*") for n, t in tables.items()]
        return reduce(DataFrame.unionByName, counts)

    runs = per_run(stored, "retired")
    delivered = per_run({name: archive.table(name) for name in FEEDS})
    both = delivered.unionByName(runs.drop("retired")).groupBy("feed", "run_id", "n_rows").count()
    wrong = both.where("count != 2").select("feed", "run_id").first()
    if wrong:
        raise RuntimeError(f"{output} doesn't hold the rows that run {wrong.run_id} delivered to {wrong.feed}; keep the old feeds")

    def part(condition: str) -> dict[str, DataFrame]:
        return {name: table.where(condition).drop("retired") for name, table in stored.items()}

    return Retirement(
        runs=runs.select("feed", "run_id", "retired", "n_rows"),
        archive=archive.replace(**part("not retired")),
        retired=Archive.of(archive.spark, **part("retired")),
    )
