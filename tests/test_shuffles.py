"""Words stay in the buckets that they are stored in: only summaries of them cross the network."""

from __future__ import annotations

import os
import re

import pytest

from speakline.operators.cues import with_speakers
from speakline.operators.sentences import by_block
from speakline.plans.pipeline import Pipeline
from speakline.sources.archive import Archive


def moved_columns(df) -> set[str]:
    """Names of the columns that the plan of `df` sends through shuffles."""
    execution = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", execution.explainString(mode), re.M)
    return {name for columns in inputs for name in re.findall(r"(\w+)#", columns)}


@pytest.fixture
def large_tables(spark):
    """Joins as they are planned where no side is small enough to be sent to every task."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    yield
    spark.conf.set(setting, usual)


def test_words_are_grouped_and_given_speakers_where_they_lie(spark, data_dir, large_tables):
    p = Pipeline(Archive.load(spark, os.path.join(data_dir, "sf0.001")))
    assert not moved_columns(by_block(p.numbered_words, "sentence_id").count())
    spoken = with_speakers(p.numbered_words, p.filled)
    moved = moved_columns(spoken)
    assert "speaker" in moved and "text" not in moved
    speakers = p.filled.select("recording_id", "sentence_id", "speaker")
    wanted = p.numbered_words.join(speakers, ["recording_id", "sentence_id"]).select("recording_id", "word_idx", "speaker")
    found = spoken.select("recording_id", "word_idx", "speaker")
    assert found.count() == wanted.count() > 0 and found.exceptAll(wanted).isEmpty()


def test_lines_are_merged_without_moving_the_chunks(spark, data_dir, large_tables):
    p = Pipeline(Archive.load(spark, os.path.join(data_dir, "sf0.001")))
    moved = moved_columns(p.word_cues())
    assert "line" in moved and "cues" not in moved
