"""Cues whose speaker the diarization contradicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.operators.intervals import activity
from speakline.operators.speakers import lookups


def doubtful_speakers(cues: DataFrame, turns: DataFrame) -> DataFrame:
    """Cues during which another label spoke longer than the cue's own speaker.

    `cues` are (recording_id, cue_idx, start_ms, end_ms, speaker, fill). Cues and turns are half-open; those without
    length, cues without speaker and turns without label don't count. A label's time in a cue is what its turns cover
    of it, overlaps counted once. Of labels with equal times, the smallest is named.
    """
    keys = ["recording_id", "cue_idx"]
    cues = cues.where("speaker is not null and start_ms < end_ms")
    labelled = turns.where("speaker != '' and start_ms < end_ms")
    # Disjoint spans of one label: a cue's shares of them can simply be summed.
    spans = activity(labelled, ["recording_id", "speaker"]).where("active > 0").select(
        "recording_id", F.col("speaker").alias("label"), F.col("t").alias("low"), F.col("t_next").alias("high")
    )
    # Where two spans overlap, one of them begins within the other.
    cue_begins = lookups(cues.withColumn("at", F.col("start_ms")), spans)
    bounds = cues.withColumns({"low": F.col("start_ms"), "high": F.col("end_ms")})
    begins = spans.withColumns({"at": F.col("low"), "span_end": F.col("high")}).drop("low", "high")
    span_begins = lookups(begins, bounds).where("start_ms < at")
    shared = cue_begins.select(*keys, "label", (F.least("end_ms", "high") - F.col("start_ms")).alias("ms")).union(
        span_begins.select(*keys, "label", (F.least("end_ms", "span_end") - F.col("at")).alias("ms"))
    )
    per_label = shared.groupBy(*keys, "label").agg(F.sum("ms").alias("ms")).join(cues.select(*keys, "speaker", "fill"), keys)
    own = F.col("label") == F.col("speaker")
    longest = F.min(F.when(~own, F.struct((-F.col("ms")).alias("minus_ms"), "label")))
    return (
        per_label.groupBy(*keys, "speaker", "fill")
        .agg(F.coalesce(F.sum(F.when(own, F.col("ms"))), F.lit(0)).cast("bigint").alias("own_ms"), longest.alias("other"))
        .select(*keys, "speaker", "fill", "own_ms", F.col("other.label").alias("other_speaker"), (-F.col("other.minus_ms")).alias("other_ms"))
        .where("other_ms > own_ms")
    )
