"""Reader for subtitle files, such as those that people have corrected by hand.

A cue begins at a line of digits followed by a line of two timecodes around ` --> `. If the next line is wholly in square
brackets, it names the speaker. The rest, up to the next cue, is the text. A byte-order mark and carriage returns before
line feeds, which some editors add, don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speakline.functions.render import UNKNOWN_SPEAKER
from speakline.sources.files import read_text_files

TIMECODE = "[0-9]{2,12}:[0-9]{2}:[0-9]{2},[0-9]{3}"
CUE_HEAD = rf"[0-9]+\n{TIMECODE} --> {TIMECODE}(?:\n|\z)"


def parse_timecode(timecode: Column) -> Column:
    """Milliseconds of `HH:MM:SS,mmm`; hours may have more digits."""
    hours, minutes, seconds, millis = (F.get(F.split(timecode, "[:,]"), F.lit(i)).cast("bigint") for i in range(4))
    return ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis


def parse_subtitles(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cues of subtitle documents, and the documents that are none.

    `files` has (name, content). Returns (cues, unreadable): cues are (name, cue_idx, start_ms, end_ms, speaker, text), with
    cue_idx the position from 0 whatever the cue's own number is, and line breaks at the end of a text removed.
    `unreadable` lists the names of documents that begin with anything but a cue. Null and empty ones have no cues.
    """
    content = F.regexp_replace(F.regexp_replace("content", "^\ufeff", ""), "\r\n", "\n")
    files = files.select("name", content.alias("content")).where("content != ''")
    readable = F.col("content").rlike(rf"\A{CUE_HEAD}")
    cues = files.where(readable).select("name", F.posexplode(F.split("content", rf"(?<![^\n])(?={CUE_HEAD})")).alias("cue_idx", "cue"))

    def after_line(text: str, line: Column) -> Column:
        return F.substring(F.col(text), F.length(line) + 2, F.length(text))

    times = F.split(F.get(F.split("cue", "\n", 3), F.lit(1)), " --> ")
    cues = cues.withColumns({"times": times, "body": after_line("cue", F.substring_index("cue", "\n", 2))})
    cues = cues.withColumn("line", F.substring_index("body", "\n", 1))
    named = F.col("line").rlike(r"(?s)\A\[.*\]\z")
    speaker = F.nullif(F.substring(F.col("line"), F.lit(2), F.length("line") - 2), F.lit(UNKNOWN_SPEAKER))
    return cues.select(
        "name", F.col("cue_idx").cast("bigint").alias("cue_idx"),
        parse_timecode(F.get("times", F.lit(0))).alias("start_ms"), parse_timecode(F.get("times", F.lit(1))).alias("end_ms"),
        F.when(named, speaker).alias("speaker"),
        F.rtrim(F.when(named, after_line("body", F.col("line"))).otherwise(F.col("body")), F.lit("\n")).alias("text"),
    ), files.where(~readable).select("name")


def read_subtitle_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """`parse_subtitles` of every `.srt` file under `root`; a name is the file's path from there without its extension."""
    return parse_subtitles(read_text_files(spark, root, "*.srt").select(F.col("key").alias("name"), F.col("value").alias("content")))
