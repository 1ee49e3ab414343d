"""Reader for diarization CSV files delivered as lines.

A turn file is a run's lines in line_no order, each `start_ms,end_ms,speaker`.
Rules: a trailing carriage return is removed from each line; blank lines at the
end of the file are dropped, and trailing white space of the last remaining
line; the first line is a header when its first comma field is exactly
`start`. Every other line must have exactly three comma fields, the first two
optional-minus digit strings, or the whole file is rejected. No quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakline.functions.text import rstrip_text, strip_text
from speakline.operators.ordered import BLOCK, block_of, exclusive_prefix

# Lines per block for the running turn number.
LINE_BLOCK = 4096

INTEGER = r"^-?[0-9]+\z"


def parse_turn_lines(lines: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Every kept line of every file, parsed, with a `good` flag.

    Columns: recording_id, run_id, line_no, turn_idx, start_ms, end_ms,
    speaker, good. A file is valid when all its kept lines are good.
    """
    keys = ["recording_id", "run_id"]
    if runs is not None:
        lines = lines.join(runs, keys, "left_semi")
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    # Repeated deliveries are dropped after the shuffle by (file, block) that
    # every later step of the parse reuses, so the lines cross the network once.
    staged = (
        lines.select(*keys, "line_id", "line_no", text.alias("line"))
        .withColumn(BLOCK, block_of("line_no", LINE_BLOCK))
        .repartition(*keys, BLOCK)
        .dropDuplicates([*keys, BLOCK, "line_no", "line_id"])
        .drop("line_id")
    )
    blank = strip_text("line") == F.lit("")
    first_field = F.split(F.col("line"), ",", -1).getItem(0)
    per_block = staged.groupBy(*keys, BLOCK).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(~blank, F.col("line_no"))).alias("_last_content"),
        F.min_by(first_field == F.lit("start"), F.col("line_no")).alias("_starts_with_header"),
        F.min("line_no").alias("_first_no"),
    )
    file_facts = per_block.groupBy(*keys).agg(
        F.max("_last_content").alias("_last_keep"),
        F.min("_first_no").alias("_first_no"),
        F.min_by("_starts_with_header", BLOCK).alias("_header"),
    )
    facts = (
        exclusive_prefix(per_block.select(*keys, BLOCK, "_n"), keys, ["_n"])
        .join(file_facts, keys)
        .select(*keys, BLOCK, F.col("_off__n").alias("_rank_offset"), "_last_keep", "_first_no", "_header")
    )
    in_block = Window.partitionBy(*keys, BLOCK).orderBy("line_no")
    ranked = staged.join(facts, [*keys, BLOCK]).select(
        *keys,
        "line_no",
        "line",
        (F.col("_rank_offset") + F.row_number().over(in_block) - F.lit(1)).alias("_rank"),
        "_last_keep",
        "_first_no",
        "_header",
    )
    is_header = (F.col("line_no") == F.col("_first_no")) & F.col("_header")
    kept = ranked.where(
        (F.col("line_no") <= F.col("_last_keep")) & ~is_header
    )
    last_line = F.col("line_no") == F.col("_last_keep")
    cleaned = F.when(last_line, rstrip_text("line")).otherwise(F.col("line"))
    fields = F.split(cleaned, ",", -1)
    parsed = kept.select(
        *keys,
        "line_no",
        (F.col("_rank") - F.when(F.col("_header"), 1).otherwise(0)).alias("turn_idx"),
        F.size(fields).alias("_n_fields"),
        F.get(fields, 0).alias("_f0"),
        F.get(fields, 1).alias("_f1"),
        F.get(fields, 2).alias("speaker"),
    ).withColumn("start_ms", F.expr("try_cast(_f0 as bigint)")).withColumn(
        "end_ms", F.expr("try_cast(_f1 as bigint)")
    )
    good = (
        (F.col("_n_fields") == 3)
        & F.col("_f0").rlike(INTEGER)
        & F.col("_f1").rlike(INTEGER)
        & F.col("start_ms").isNotNull()
        & F.col("end_ms").isNotNull()
    )
    return parsed.select(*keys, "line_no", "turn_idx", "start_ms", "end_ms", "speaker", good.alias("good"))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(turns of valid files, quarantine with each bad file's first bad line_no)."""
    keys = ["recording_id", "run_id"]
    quarantine = (
        parsed.where(~F.col("good"))
        .groupBy(*keys)
        .agg(F.min("line_no").alias("line_no"))
    )
    turns = parsed.join(quarantine.select(*keys), keys, "left_anti").select(
        *keys, "turn_idx", "start_ms", "end_ms", "speaker"
    )
    return turns, quarantine


def parse_turn_files(lines: DataFrame, runs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed turns of every valid file, and the quarantine of malformed files.

    `lines` has (line_id, recording_id, run_id, line_no, line); each
    (recording_id, run_id) is one file and repeated line_ids count once.
    `runs`, when given, restricts to those files. Returns (turns, quarantine):
    turns are (recording_id, run_id, turn_idx, start_ms, end_ms, speaker) with
    turn_idx the rank from 0 among kept lines; quarantine is (recording_id,
    run_id, line_no) with the first bad line.
    """
    return split_parsed(parse_turn_lines(lines, runs))
