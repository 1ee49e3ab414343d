"""Speaker attribution: sentences matched to diarization turns, then gap filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakline.operators.ordered import block_of, fill_from_neighbours

# Length of the time blocks in which sentences meet the turns around them.
BUCKET_MS = 30_000

# Sentences per block for the running speaker fill.
FILL_BLOCK = 4096


def lookups(points: DataFrame, spans: DataFrame) -> DataFrame:
    """Pairs of `points` (recording_id, at, ...) and `spans` (recording_id, low, high, ...) with low <= at <= high.

    Points meet the spans around them in time blocks of BUCKET_MS, so each point is shuffled once however long spans are.
    """
    points = points.withColumn("block", _block("at"))
    reaching = spans_by_block(points.select("recording_id", "block").distinct(), spans)
    return points.join(reaching, ["recording_id", "block"]).where("low <= at and at <= high").drop("block")


def _block(column: str) -> Column:
    return F.floor(F.col(column) / BUCKET_MS)


def spans_by_block(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    """For each of `blocks` (recording_id, block), the spans that are open at its beginning or begin in it.

    Each span lies in buckets as wide as itself, rounded up to a power of two of blocks, so it covers two at most and a
    far-off time costs no more than any other. A block is looked up once for each width that its recording uses. A span
    is copied only to blocks that were asked for.
    """
    n_blocks = F.col("last_block") - F.col("first_block") + 1
    spans = spans.withColumns({"first_block": _block("low"), "last_block": _block("high")})
    spans = spans.withColumn("width", F.pow(2.0, F.ceil(F.log2(n_blocks))))

    def bucket(column: str) -> Column:
        return F.floor(F.col(column) / F.col("width"))

    widths = spans.select("recording_id", "width").distinct()
    placed = spans.withColumn("bucket", F.explode(F.sequence(bucket("first_block"), bucket("last_block"))))
    asked = blocks.join(widths, "recording_id").withColumn("bucket", bucket("block"))
    found = asked.join(placed, ["recording_id", "width", "bucket"]).where("first_block <= block and block <= last_block")
    return found.drop("width", "bucket", "first_block", "last_block")


def containment_matches(sentences: DataFrame, turns: DataFrame) -> DataFrame:
    """Every (sentence, turn) pair where the turn fully contains the sentence.

    A turn contains a sentence when turn.start_ms <= sentence.start_ms and
    sentence.end_ms <= turn.end_ms, both ends inclusive; null bounds never match.

    Where that holds, the earlier bound of the sentence lies within the turn. Only for a sentence
    whose end comes before its start can it also be the turn that begins within the sentence. Both cases are
    equi-joins on time blocks whose rows don't multiply with the length of a sentence or turn, so a
    wild time costs no more than any other.
    """
    low, high = F.least("start_ms", "end_ms"), F.greatest("start_ms", "end_ms")
    timed = F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()
    s = sentences.where(timed).select(
        "recording_id", "sentence_id", F.col("start_ms").alias("s_start"), F.col("end_ms").alias("s_end"), low.alias("s_low"), high.alias("s_high")
    )
    t = turns.where(timed).select(
        "recording_id", "turn_idx", "speaker", F.col("start_ms").alias("t_start"), F.col("end_ms").alias("t_end"), low.alias("t_low"), high.alias("t_high")
    )
    within_turn = lookups(s.withColumn("at", F.col("s_low")), t.withColumnsRenamed({"t_low": "low", "t_high": "high"}))
    backwards = s.where("s_end < s_start").withColumnsRenamed({"s_low": "low", "s_high": "high"})
    within_sentence = lookups(t.withColumn("at", F.col("t_low")), backwards).where("low < at")
    columns = ["recording_id", "sentence_id", "turn_idx", "speaker", "s_start", "s_end", "t_start", "t_end"]
    return (
        within_turn.select(columns).union(within_sentence.select(columns))
        .where("t_start <= s_start and s_end <= t_end")
        .select("recording_id", "sentence_id", "turn_idx", "speaker")
    )


def attribute_speakers(sentences: DataFrame, turns: DataFrame) -> DataFrame:
    """Sentences with the label of the last containing turn (largest turn_idx).

    An empty label becomes null; no match gives null. n_matches counts the
    containing turns, and n_speakers the distinct non-empty labels among them.
    """
    matches = containment_matches(sentences, turns)
    per_sentence = matches.groupBy("recording_id", "sentence_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.max_by("speaker", "turn_idx").alias("_last_label"),
        F.count_distinct(F.nullif(F.col("speaker"), F.lit(""))).alias("n_speakers"),
    )
    return sentences.join(per_sentence, ["recording_id", "sentence_id"], "left").select(
        *sentences.columns,
        F.nullif(F.col("_last_label"), F.lit("")).alias("speaker"),
        F.coalesce(F.col("n_matches"), F.lit(0)).alias("n_matches"),
        F.coalesce(F.col("n_speakers"), F.lit(0)).alias("n_speakers"),
    )


def fill_speakers(attributed: DataFrame) -> DataFrame:
    """Fill missing speakers: nearest earlier speaker first, then the first one for leading gaps.

    Adds `fill`: 'matched', 'forward', 'backward' or 'none'. Within a recording
    the speakers end up all null or all set.
    """
    filled = fill_from_neighbours(
        attributed,
        ["recording_id"],
        "sentence_id",
        "speaker",
        block_of("sentence_id", FILL_BLOCK),
    )
    fill = (
        F.when(F.col("speaker").isNotNull(), F.lit("matched"))
        .when(F.col("_forward").isNotNull(), F.lit("forward"))
        .when(F.col("_first").isNotNull(), F.lit("backward"))
        .otherwise(F.lit("none"))
    )
    return filled.select(
        *[c for c in attributed.columns if c != "speaker"],
        F.coalesce("speaker", "_forward", "_first").alias("speaker"),
        fill.alias("fill"),
    )
