"""Requested subtitle files that later deliveries and re-runs have changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.plans.pipeline import Pipeline
from speakline.plans.requests import fulfil_render_requests
from speakline.session import write_table
from speakline.sources.archive import Archive

# The time at which a row of each table had arrived.
ARRIVAL = {
    "model_runs": "finished_at",
    "transcript_segments": "written_at",
    "transcript_docs": "written_at",
    "turn_lines": "written_at",
}


def files_to_reissue(archive: Archive, cues: DataFrame) -> DataFrame:
    """(recording_id, format, request_id, path, change) of files that differ from those at the time of the request.

    `cues` are the cues that the whole archive gives now. Each recording's latest request is served once from these and
    once from the rows that had arrived by then; `change` is 'new', 'gone' or 'changed'. Only recordings with
    later rows are built again, as no other file can differ.
    """
    asked = archive.render_requests.groupBy("recording_id").agg(F.max("requested_at").alias("_asked"))

    def rows(name: str, arrived: bool) -> DataFrame:
        in_time = F.coalesce(F.col(ARRIVAL[name]) <= F.col("_asked"), F.lit(False))
        return archive.table(name).join(asked, "recording_id").where(in_time == arrived).drop("_asked")

    later = reduce(DataFrame.union, [rows(name, False).select("recording_id") for name in ARRIVAL])
    later = write_table(later.distinct(), "recordings_with_later_rows")
    then = archive.replace(**{name: rows(name, True).join(later, "recording_id", "left_semi") for name in ARRIVAL})
    requests = archive.render_requests.join(later, "recording_id", "left_semi")

    def files(side: DataFrame, name: str) -> DataFrame:
        made, _ = fulfil_render_requests(side, requests)
        return made.select("recording_id", "format", F.struct("request_id", "path", F.sha2("content", 256).alias("digest")).alias(name))

    both = files(cues, "now").join(files(Pipeline(then).cues, "then"), ["recording_id", "format"], "full_outer")
    change = F.when(F.col("then").isNull(), "new").when(F.col("now").isNull(), "gone").otherwise("changed")
    file = F.coalesce("now", "then")
    return both.where(~F.col("now.digest").eqNullSafe(F.col("then.digest"))).select(
        "recording_id", "format", file["request_id"].alias("request_id"), file["path"].alias("path"), change.alias("change")
    )
