"""Sentences: words grouped between sentence stops.

A sentence has no length limit (a transcript without punctuation is one long
sentence), so its words are never collected in one place: they are first
summarised per block of at most WORD_BLOCK consecutive words (min, max, count and the
block's text), then the few block summaries of each sentence are combined in
order. Blocks don't reach across the buckets that words are stored in, so only the summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from speakline.functions.text import strip_text
from speakline.operators.ordered import block_of
from speakline.operators.words import BUCKET

# Consecutive words summarised together before a sentence is assembled.
WORD_BLOCK = 4096


def _in_order(items, field: str):
    return F.transform(F.array_sort(items), lambda x: x[field])


def by_block(words: DataFrame, unit: str) -> GroupedData:
    """Numbered words grouped by `unit`, such as the sentence, within each block."""
    return words.withColumn("_wb", block_of("word_idx", WORD_BLOCK)).groupBy(*BUCKET, unit, "_wb")


def build_sentences(words: DataFrame) -> DataFrame:
    """One row per (recording_id, sentence_id) from numbered words.

    start_ms and end_ms are the smallest start and largest end (not the first
    and last: order is by position, never by time). text is the words joined by
    one space in order, then stripped; n_words counts the words.
    """
    keys = ["recording_id", "sentence_id"]
    pieces = by_block(words, "sentence_id").agg(
        F.min("word_idx").alias("at"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("n_words"),
        F.array_join(_in_order(F.collect_list(F.struct("word_idx", "text")), "text"), " ").alias("piece"),
    )
    return pieces.groupBy(*keys).agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        strip_text(
            F.array_join(_in_order(F.collect_list(F.struct("at", "piece")), "piece"), " ")
        ).alias("text"),
        F.sum("n_words").alias("n_words"),
    )


def sentence_parts(words: DataFrame) -> DataFrame:
    """Each sentence with its timed words nested in word_idx order."""
    keys = ["recording_id", "sentence_id"]
    part = F.struct("word_idx", "start_ms", "end_ms", "text")
    pieces = by_block(words, "sentence_id").agg(F.min("word_idx").alias("at"), F.array_sort(F.collect_list(part)).alias("parts"))
    return pieces.groupBy(*keys).agg(
        F.flatten(_in_order(F.collect_list(F.struct("at", "parts")), "parts")).alias("parts")
    )
