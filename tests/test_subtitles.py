"""Subtitle files read back into cues, on made-up files as editors save them."""

from __future__ import annotations
from speakline.sources.subtitles import parse_subtitles

from conftest import  rows


def test_corrected_files(spark):
    first, second = "7\n00:00:01,000 --> 00:00:02,500\n", "3\n100:00:00,001 --> 00:00:00,000\n"
    files = {
        "plain": f"{first}[Ann]\nHi.\n\n{second}[nan]\n[sighs]\nWell,\n\n12\nyes.\n\n\n",
        "editor": f"\ufeff{first}Hi.\n{second}[]\nOne".replace("\n", "\r\n"),
        "short": first.strip(), "empty": "", "mark": "\ufeff", "null": None,
        "late": f"\n{first}Hi.", "other": "WEBVTT\n\n" + first, "dots": first.replace(",", "."),
    }
    cues, unreadable = parse_subtitles(spark.createDataFrame(list(files.items()), "name string, content string"))
    assert rows(cues, ["name", "cue_idx"]) == [
        ("editor", 0, 1000, 2500, None, "Hi."), ("editor", 1, 360_000_001, 0, "", "One"),
        ("plain", 0, 1000, 2500, "Ann", "Hi."), ("plain", 1, 360_000_001, 0, None, "[sighs]\nWell,\n\n12\nyes."),
        ("short", 0, 1000, 2500, None, ""),
    ]
    assert rows(unreadable) == [("dots",), ("late",), ("other",)]
