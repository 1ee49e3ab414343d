"""How far two diarization runs of one recording agree on who spoke each sentence.

Speaker labels are local to a run ('SPEAKER_00' of one run need not be the same
person as 'SPEAKER_00' of another), so the runs are first aligned: each label
of the previous run is mapped to the current-run label it shares most
sentences with (ties to the smaller label). A sentence agrees when both runs
attribute it and the mapped previous label equals the current label.
Attribution is the containment rule of `speakers.attribute_speakers`, without
gap filling, so only what each diarization itself says is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakline.operators.speakers import attribute_speakers


def run_agreement(sentences: DataFrame, current_turns: DataFrame, previous_turns: DataFrame,
                  pairs: DataFrame) -> DataFrame:
    """Per recording in `pairs` (recording_id, current_run, previous_run): sentence agreement.

    `current_turns` and `previous_turns` hold (recording_id, turn_idx,
    start_ms, end_ms, speaker), one run per recording each.
    """
    keys = ["recording_id", "sentence_id"]
    s = sentences.join(pairs.select("recording_id"), "recording_id", "left_semi").select(
        "recording_id", "sentence_id", "start_ms", "end_ms"
    )
    a = attribute_speakers(s, current_turns).select(*keys, F.col("speaker").alias("a"))
    b = attribute_speakers(s, previous_turns).select(*keys, F.col("speaker").alias("b"))
    both = a.join(b, keys)
    co = (
        both.where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("recording_id", "b", "a")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = Window.partitionBy("recording_id", "b").orderBy(F.col("n").desc(), F.col("a"))
    mapping = co.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).select(
        "recording_id", "b", F.col("a").alias("mapped")
    )
    judged = both.join(mapping, ["recording_id", "b"], "left")
    per = judged.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_sentences"),
        F.count(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), 1)).alias("n_both"),
        F.count(F.when(F.col("a").isNotNull() & F.col("b").isNull(), 1)).alias("n_current_only"),
        F.count(F.when(F.col("a").isNull() & F.col("b").isNotNull(), 1)).alias("n_previous_only"),
        F.count(F.when(F.col("mapped") == F.col("a"), 1)).alias("n_agree"),
        F.count_distinct("a").alias("current_speakers"),
        F.count_distinct("b").alias("previous_speakers"),
    )
    return pairs.join(per, "recording_id").select(
        "recording_id",
        "current_run",
        "previous_run",
        "n_sentences",
        "n_both",
        "n_agree",
        F.when(F.col("n_both") > 0, F.col("n_agree") / F.col("n_both")).alias("agreement"),
        "n_current_only",
        "n_previous_only",
        "current_speakers",
        "previous_speakers",
    )
