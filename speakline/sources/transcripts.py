"""Readers for delivered transcription output.

Two delivery shapes exist: segment rows with nested words
(`transcript_segments`) and whole JSON documents (`transcript_docs`). Both are
brought to the same segment shape here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_COLUMNS = [
    "segment_id",
    "recording_id",
    "run_id",
    "seg_no",
    "start",
    "end",
    "text",
    "n_words",
    "has_words",
    "written_at",
]


def distinct_segments(segments: DataFrame) -> DataFrame:
    """Each segment_id once. Repeated deliveries are identical copies, so any one is kept."""
    return segments.dropDuplicates(["segment_id"])


def ingest_transcript_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean typed segment table and its quarantine.

    Returns (table, quarantine). The table has one row per segment_id with the
    word count and a has_words flag instead of the nested words; nothing else
    is changed. The quarantine lists segments whose words are missing
    ('no_words') or hold a word with a null start or end ('null_time').
    """
    return segment_rows(distinct_segments(judge_segments(segments)))


def judge_segments(segments: DataFrame) -> DataFrame:
    """The columns of the segment table, and `reason`: why a segment belongs in the quarantine.

    Words, most of a segment's bytes, aren't needed after this.
    """
    null_time = F.exists("words", lambda w: w["start"].isNull() | w["end"].isNull())
    return segments.select(
        "segment_id",
        "recording_id",
        "run_id",
        "seg_no",
        "start",
        "end",
        "text",
        F.when(F.col("words").isNotNull(), F.size("words")).cast("int").alias("n_words"),
        F.col("words").isNotNull().alias("has_words"),
        "written_at",
        F.when(F.col("words").isNull(), F.lit("no_words"))
        .when(null_time, F.lit("null_time"))
        .alias("reason"),
    )


def segment_rows(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(table rows, quarantine rows) of the distinct segments of `judge_segments`."""
    quarantine = judged.where(F.col("reason").isNotNull()).select("segment_id", "recording_id", "run_id", "reason")
    return judged.select(*SEGMENT_COLUMNS), quarantine


# Half of a surrogate pair, which stands for no character, as an escape in a JSON text. An even number of
# backslashes before it are characters of their own.
HALF_PAIR = (
    r"\\(?<=(?:^|[^\\])(?:\\\\){0,99}\\)(?:u[dD][89abAB][0-9a-fA-F]{2}(?!\\u[dD][c-fC-F][0-9a-fA-F]{2})"
    r"|(?<!\\u[dD][89abAB][0-9a-fA-F]{2}\\)u[dD][c-fC-F][0-9a-fA-F]{2})"
)


def _kind(value: Column, path: str) -> Column:
    """The type of the value at `path`; null without one, 'VOID' for JSON's null."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def _number(value: Column, path: str) -> Column:
    """(`value`, whether it is `missing`, whether it is a `number` that a double can hold) at `path`."""
    kind, number = _kind(value, path), F.try_variant_get(value, path, "double")
    is_number = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    finite = F.coalesce(is_number & (F.abs(number) < float("inf")), F.lit(False))
    return F.struct(F.when(finite, number).alias("value"), F.coalesce(kind == "VOID", F.lit(True)).alias("missing"), finite.alias("number"))


def _string(value: Column, path: str) -> Column:
    return F.when(_kind(value, path) == "STRING", F.try_variant_get(value, path, "string"))


SEGMENTS = (
    "array<struct<start: double, end: double, text: string, words: array<struct<start: double, end: double, word: string>>>>"
)
_NUMBER = r"(?:BIGINT|DOUBLE|DECIMAL\([0-9,]+\))"
_OTHERS = r"(?:[^<>]+, )?"
# The type that Spark finds for a list of segments, by name of key, where every value has the kind it should have.
_WORDS = rf"VOID|ARRAY<(?:VOID|OBJECT<{_OTHERS}end: (?:{_NUMBER}|VOID), {_OTHERS}start: (?:{_NUMBER}|VOID), {_OTHERS}word: STRING(?:, [^<>]+)?>)>"
USUAL_TYPE = (
    rf"ARRAY<OBJECT<{_OTHERS}end: {_NUMBER}, {_OTHERS}start: {_NUMBER}, {_OTHERS}text: STRING"
    rf"(?:, tokens: ARRAY<[A-Z]+>)?(?:, words: (?:{_WORDS}))?(?:, (?:(?!words: )[^<>])+)?>>"
)


def _complete(segments: Column) -> Column:
    """Whether typed segments lack nothing but lists of words, and have no endless times."""
    endless = float("inf")

    def good_word(w: Column) -> Column:
        times = F.greatest(F.abs(w["start"]), F.abs(w["end"]))  # of those that aren't null
        return w["word"].isNotNull() & (F.coalesce(times, F.lit(0.0)) < endless)

    def good(s: Column) -> Column:
        timed = (F.abs(s["start"]) < endless) & (F.abs(s["end"]) < endless)
        return F.coalesce(timed & s["text"].isNotNull() & F.coalesce(F.forall(s["words"], good_word), F.lit(True)), F.lit(False))

    return F.coalesce(F.forall(segments, good), F.lit(False))


def read_bodies(docs: DataFrame) -> DataFrame:
    """`docs` (body and other columns) with `reason`, why a body can't be used, and `segments` instead of the body.

    Spark's variant functions read the document. Where the values of all segments have the usual types, which is found at
    once, they are read together; else every value is looked at, and the first segment with a fault gives the reason.
    """
    others = [c for c in docs.columns if c != "body"]
    has_half = F.col("body").rlike(r"\\u[dD][89a-fA-F]")
    body = F.when(has_half, F.regexp_replace("body", HALF_PAIR, r"\\ufffd")).otherwise(F.col("body"))
    parsed = docs.select(*others, F.try_parse_json(body).alias("doc"))
    usual = F.coalesce(_kind(F.col("doc"), "$.segments").rlike(f"^{USUAL_TYPE}$"), F.lit(False))
    parsed = parsed.withColumn("typed", F.when(usual, F.try_variant_get("doc", "$.segments", SEGMENTS)))
    parsed = parsed.withColumn("typed", F.when(_complete(F.col("typed")), F.col("typed")))
    listed = parsed.select(
        *others, "typed", F.col("doc").isNotNull().alias("is_json"),
        F.when(F.col("typed").isNull(), F.try_variant_get("doc", "$.segments", "array<variant>")).alias("raw"),
    )
    # Each step names what the next uses more than once, so nothing is looked up twice.
    read = listed.withColumn("raw", F.transform("raw", lambda s: F.struct(
        F.try_variant_get(s, "$.words", "array<variant>").alias("words"), _number(s, "$.start").alias("start"),
        _number(s, "$.end").alias("end"), _string(s, "$.text").alias("text"), s.alias("whole"),
    ))).withColumn("raw", F.transform("raw", lambda s: s.withField("words", F.transform(s["words"], lambda w: F.struct(
        _number(w, "$.start").alias("start"), _number(w, "$.end").alias("end"), _string(w, "$.word").alias("word")
    )))))

    def fault(s: Column) -> Column:
        def bad_word(w: Column) -> Column:
            return w["word"].isNull() | ~(w["start"]["missing"] | w["start"]["number"]) | ~(w["end"]["missing"] | w["end"]["number"])

        is_object = F.try_variant_get(s["whole"], "$", "map<string,variant>").isNotNull()
        wrong = ~s["start"]["number"] | ~s["end"]["number"] | s["text"].isNull() | F.exists(s["words"], bad_word)
        return F.when(s["words"].isNull(), F.when(is_object, "no_words").otherwise("bad_field")).when(wrong, "bad_field")

    faults = F.filter(F.transform("raw", fault), lambda reason: reason.isNotNull())
    no_words = F.when(F.exists("typed", lambda s: s["words"].isNull()), "no_words")
    reason = F.when(F.col("typed").isNotNull(), no_words).when(~F.col("is_json"), "not_json").when(F.col("raw").isNull(), "no_segments").otherwise(F.get(faults, F.lit(0)))
    segments = F.transform("raw", lambda s: F.struct(
        s["start"]["value"].alias("start"), s["end"]["value"].alias("end"), s["text"].alias("text"),
        F.transform(s["words"], lambda w: F.struct(
            w["start"]["value"].alias("start"), w["end"]["value"].alias("end"), w["word"].alias("word")
        )).alias("words"),
    ))
    return read.select(*others, reason.alias("reason"), F.coalesce("typed", segments).alias("segments"))


def parse_docs_table(docs: DataFrame) -> DataFrame:
    """Every document parsed once: one row per segment of a valid document, one
    row with null segment fields and a reason for an invalid one.

    Columns: doc_id, recording_id, run_id, valid, reason, seg_no, start, end,
    text, words. A valid document with no segments gives no row.
    """
    valid = F.col("reason").isNull()
    return read_bodies(docs.select("doc_id", "recording_id", "run_id", "body")).select(
        "doc_id",
        "recording_id",
        "run_id",
        valid.alias("valid"),
        "reason",
        F.posexplode_outer(F.when(valid, F.col("segments"))).alias("seg_no", "seg"),
    ).where(~F.col("valid") | F.col("seg").isNotNull()).select(
        "doc_id",
        "recording_id",
        "run_id",
        "valid",
        "reason",
        F.col("seg_no").cast("long").alias("seg_no"),
        F.col("seg.start").alias("start"),
        F.col("seg.end").alias("end"),
        F.col("seg.text").alias("text"),
        F.col("seg.words").alias("words"),
    )


def split_docs(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(segments of valid documents, quarantine of invalid ones) from `parse_docs_table`."""
    segments = table.where(F.col("valid")).select(
        "doc_id", "recording_id", "run_id", "seg_no", "start", "end", "text", "words"
    )
    quarantine = table.where(~F.col("valid")).select("doc_id", "recording_id", "run_id", "reason")
    return segments, quarantine


def parse_transcript_docs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole JSON documents to segment rows, plus a quarantine of unreadable ones.

    `NaN` and `Infinity` aren't JSON; of a key given twice the last value counts. A document is valid when its body is a JSON object with a 'segments' list
    whose every segment has numeric start and end, a string text and a 'words'
    list of (numeric-or-null start, numeric-or-null end, string word). Extra
    keys are ignored. seg_no is the position in the segments list from 0.
    Returns (segments, quarantine) with quarantine reasons 'not_json',
    'no_segments', 'no_words' or 'bad_field'.
    """
    return split_docs(parse_docs_table(docs))
