"""Vocabulary and sentence lengths of the whole archive, kept current without reading all words again.

Each recording has one stored row: its counts, a HyperLogLog sketch of its different words and a KLL sketch of its sentence
lengths. Sketches merge, so a report over any group of recordings reads these rows alone. A refresh reads the words only
of recordings whose transcript has changed and replaces their rows (see `refresh`), so nothing of an older transcript stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakline.functions.text import fold_case
from speakline.operators.runs import TRANSCRIBE
from speakline.plans import cue_table, refresh
from speakline.plans.pipeline import Pipeline
from speakline.sources.archive import Archive

PROFILES = "recording_id bigint, n_words bigint, vocabulary binary, n_timed bigint, lengths binary"

WORD_BITS = 15
"""A sketch of words has 2**15 registers: an error under 1.2 % in 95 of 100 cases, in 32 KB at most."""
LENGTH_ITEMS = 1000
"""A sketch of lengths misses ranks by some 0.3 %, in 10 KB or so."""


def recording_profiles(p: Pipeline) -> DataFrame:
    """One row for each recording with words that aren't empty."""
    spoken = p.words.where("text != ''").groupBy("recording_id").agg(
        F.count("*").alias("n_words"), F.hll_sketch_agg(fold_case("text"), WORD_BITS).alias("vocabulary")
    )
    length = F.col("end_ms") - F.col("start_ms")
    timed = p.sentences.where(length.isNotNull()).groupBy("recording_id").agg(
        F.count("*").alias("n_timed"), F.kll_sketch_agg_bigint(length, LENGTH_ITEMS).alias("lengths")
    )
    return spoken.join(timed, "recording_id", "left").fillna(0, ["n_timed"])


PROFILE_TABLE = refresh.TableKind(PROFILES, "n_words", recording_profiles)


def plan_profile_refresh(spark: SparkSession, archive: Archive, table: str, state: str) -> refresh.Refresh:
    """The next refresh of the profiles at `table`. Speaker turns don't matter for them, so new ones change nothing."""
    transcripts = archive.replace(
        model_runs=archive.model_runs.where(F.col("kind") == TRANSCRIBE), turn_lines=archive.turn_lines.where("false")
    )
    return refresh.plan_refresh(spark, transcripts, table, state, PROFILE_TABLE)


def refresh_profiles(spark: SparkSession, archive: Archive, table: str, state: str) -> DataFrame:
    """Bring the profiles up to date and return the report over them."""
    step = plan_profile_refresh(spark, archive, table, state)
    step.apply()
    step.commit()
    return speech_profile(cue_table.read_table(spark, table, PROFILES), archive.recordings)


def speech_profile(profiles: DataFrame, recordings: DataFrame) -> DataFrame:
    """Words, vocabulary and sentence lengths for each language and month of upload, and for each language in all.

    The rows over all months have a null month; recordings without upload time count there alone. No language is a
    language of its own. `p50` and `p90` are sentence lengths in milliseconds, null where no sentence has both bounds.
    """
    month = F.trunc("uploaded_at", "month")
    known = recordings.select("recording_id", "language", F.explode(F.array_distinct(F.array(month, F.lit(None)))).alias("month"))
    merged = profiles.join(known, "recording_id").groupBy("language", "month").agg(
        F.count("*").alias("n_recordings"), F.sum("n_words").alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("vocabulary")).alias("distinct_words"),
        F.sum("n_timed").alias("n_timed"), F.kll_merge_agg_bigint("lengths", LENGTH_ITEMS).alias("lengths"),
    )
    quantiles = [
        F.when(F.col("n_timed") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(q))).alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))
    ]
    return merged.select("language", "month", "n_recordings", "n_words", "distinct_words", "n_timed", *quantiles)
