"""From delivered segments to one typed row per spoken word.

Words are numbered per recording in delivery order (segment position, then
position in the segment's word list), never by time. Numbering and sentence
assignment are running counts, done in blocks of segments so that one very long
recording is spread over many tasks (see `ordered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakline.functions.text import PHRASE_STOPS, SENTENCE_STOPS, ends_with_any, rstrip_text, strip_text
from speakline.functions.timecode import seconds_to_ms
from speakline.operators.ordered import BLOCK, block_of, exclusive_prefix
from speakline.session import write_bucketed
from speakline.sources.transcripts import split_docs

# Segments per block for the running word and sentence counts.
SEGMENT_BLOCK = 256

# Segments and their words are stored in buckets of these columns.
BUCKET = ["recording_id", "run_id", BLOCK]


def run_segments(segments: DataFrame, doc_table: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All segments of the given runs, from both delivery shapes, each once, and the runs' problems.

    `doc_table` is the output of `parse_docs_table`; `runs` holds
    (recording_id, run_id). Returns (segments, problems): segments
    have (recording_id, run_id, _block, source_id, seg_no, start, end, text, words,
    n_words, n_stops, n_phrase_stops); problems have (recording_id, run_id, reason) with reason
    'no_words' when a delivered segment has no word list, else 'bad_document'
    when a document is unreadable.

    The segments are stored in buckets of (recording_id, run_id, _block). This is the only step that reads the
    feed, the largest table, and its rows cross the network once: everything later, up to the
    numbered words, happens within the buckets.
    """
    keys = ["recording_id", "run_id"]

    def source(column: str, kind: int):  # a segment and a document may have equal ids
        return F.struct(F.col(column).alias("id"), F.lit(kind).alias("kind")).alias("source_id")

    def n_ending_in(stops: tuple[str, ...]):
        # Only the last character matters, so trimming the end is enough here.
        return F.size(F.filter("words", lambda w: ends_with_any(rstrip_text(w["word"]), stops)))

    doc_segs, doc_bad = split_docs(doc_table.join(runs, keys, "left_semi"))
    fields = ["seg_no", "start", "end", "text", "words"]
    unified = (
        segments.join(runs, keys, "left_semi").select(*keys, source("segment_id", 0), *fields)
        .unionByName(doc_segs.select(*keys, source("doc_id", 1), *fields))
        .withColumn(BLOCK, block_of("seg_no", SEGMENT_BLOCK))
    )
    stored = write_bucketed(
        unified, "segments", [*keys, BLOCK],
        # Repeated deliveries are identical, so any copy will do.
        lambda dealt: dealt.dropDuplicates([*keys, BLOCK, "seg_no", "source_id"]).withColumns({
            "n_words": F.size("words"), "n_stops": n_ending_in(SENTENCE_STOPS), "n_phrase_stops": n_ending_in(PHRASE_STOPS),
        }),
    )
    problems = (
        stored.where("words is null").select(*keys, F.lit("no_words").alias("reason"))
        .unionByName(doc_bad.select(*keys, F.lit("bad_document").alias("reason")))
        .groupBy(*keys).agg(F.max("reason").alias("reason"))  # of two reasons, 'no_words'
    )
    return stored, problems


def number_words(segs: DataFrame, problems: DataFrame) -> DataFrame:
    """Explode the segments of `run_segments` into numbered words per (recording, run), for runs without problems.

    A new sentence starts after each word whose stripped text ends in a sentence
    stop, and a new phrase after one ending in a phrase stop. word_idx,
    sentence_id and phrase_id are dense from 0. Returned columns: recording_id,
    run_id, _block, word_idx, start_ms, end_ms, text, sentence_id, phrase_id,
    ends_sentence.
    """
    keys = ["recording_id", "run_id"]
    counts = ["n_words", "n_stops", "n_phrase_stops"]
    per_block = segs.groupBy(*keys, BLOCK).agg(*(F.sum(c).alias(c) for c in counts)).join(problems, keys, "left_anti")
    offsets = exclusive_prefix(per_block, keys, counts).select(
        *keys,
        BLOCK,
        F.col("_off_n_words").alias("_word_offset"),
        F.col("_off_n_stops").alias("_stop_offset"),
        F.col("_off_n_phrase_stops").alias("_phrase_offset"),
    )
    exploded = segs.join(offsets, [*keys, BLOCK]).select(
        *keys,
        BLOCK,
        "seg_no",
        "source_id",
        "_word_offset",
        "_stop_offset",
        "_phrase_offset",
        F.posexplode("words").alias("pos", "w"),
    )
    text = strip_text(F.col("w.word"))
    words = exploded.select(
        *keys,
        BLOCK,
        "seg_no",
        "source_id",
        "pos",
        "_word_offset",
        "_stop_offset",
        "_phrase_offset",
        seconds_to_ms(F.col("w.start")).alias("start_ms"),
        seconds_to_ms(F.col("w.end")).alias("end_ms"),
        text.alias("text"),
        ends_with_any(text, SENTENCE_STOPS).alias("ends_sentence"),
        ends_with_any(text, PHRASE_STOPS).alias("ends_phrase"),
    )
    in_block = Window.partitionBy(*keys, BLOCK).orderBy("seg_no", "source_id", "pos")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    return words.select(
        *keys,
        BLOCK,
        (F.col("_word_offset") + F.row_number().over(in_block) - F.lit(1)).alias("word_idx"),
        "start_ms",
        "end_ms",
        "text",
        (
            F.col("_stop_offset")
            + F.coalesce(F.sum(F.col("ends_sentence").cast("long")).over(before), F.lit(0))
        ).alias("sentence_id"),
        (
            F.col("_phrase_offset")
            + F.coalesce(F.sum(F.col("ends_phrase").cast("long")).over(before), F.lit(0))
        ).alias("phrase_id"),
        "ends_sentence",
    )


def run_words(
    segments: DataFrame, doc_table: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Numbered words of each given run whose output is usable, and the unusable runs."""
    segs, problems = run_segments(segments, doc_table, runs)
    return number_words(segs, problems), problems


WORD_COLUMNS = ["recording_id", "word_idx", "start_ms", "end_ms", "text"]
