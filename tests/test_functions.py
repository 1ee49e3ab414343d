"""Scalar column expressions: time conversion, timecodes, text cleaning, stop characters."""

from __future__ import annotations

from pyspark.sql import functions as F

from speakline.functions import ends_with_any, format_timecode, seconds_to_ms, strip_text, word_count
from speakline.functions.text import WHITESPACE


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(col(F.col("v")).alias("r")).first()["r"]


def test_seconds_to_ms_truncates_the_double_product(spark):
    df = spark.createDataFrame([(2.01,), (4.02,), (1.001,), (None,), (-0.0015,)], "v double")
    got = [r[0] for r in df.select(seconds_to_ms("v")).collect()]
    assert got == [2009, 4019, 1000, None, -1]


def test_timecodes_never_wrap(spark):
    df = spark.createDataFrame([(59999,), (3661001,), (90000000,), (360000000,), (0,)], "v long")
    srt = [r[0] for r in df.select(format_timecode("v", ",")).collect()]
    assert srt == ["00:00:59,999", "01:01:01,001", "25:00:00,000", "100:00:00,000", "00:00:00,000"]
    dotted = [r[0] for r in df.select(format_timecode("v", ".")).collect()]
    assert dotted[1] == "01:01:01.001"


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    assert len(WHITESPACE) == 29
    value = "　  a b,\nc  \r\x1f"
    assert one(spark, strip_text, value, "string") == "a b,\nc"
    assert one(spark, strip_text, " \t ", "string") == ""


def test_sentence_stops_look_at_the_last_character_only(spark):
    df = spark.createDataFrame([("Dr.",), ('no."',), ("",), (None,), ("why?",), ("…",), ("。",)], "v string")
    got = [r[0] for r in df.select(ends_with_any("v")).collect()]
    assert got == [True, False, False, False, True, False, False]


def test_word_count_splits_on_single_spaces(spark):
    df = spark.createDataFrame([("a  b",), ("",), ("one",)], "v string")
    assert [r[0] for r in df.select(word_count("v")).collect()] == [3, 1, 1]
