"""Turns whose number is shared by others or missing."""

from __future__ import annotations

from speakline.llm.preference import format_preferences


def test_no_different_turn_is_dropped(spark):
    rows = [  # a made-up conversation: two questions and two answers have the number 1, one turn has none
        (1, side, turn, role, text)
        for side, answer in (("chosen", "Four"), ("rejected", "Five"))
        for turn, role, text in (
            (0, "system", "Count"), (1, "user", "2 + 2?"), (1, "user", "Please"), (1, "assistant", answer),
            (1, "assistant", answer), (None, "assistant", "Lost"), (2, "user", "Thanks"),
        )
    ] + [(1, "chosen", None, "user", "Alone")]
    turns = spark.createDataFrame(rows, "pair_id bigint, side string, turn bigint, role string, text string")
    found = sorted((r.part, r.turn or 0, r.rendered, r.rendered[r.loss_start : r.loss_end]) for r in format_preferences(turns).collect())
    assert found == [
        ("chosen", 1, "<|assistant|>\nFour<|end|>\n", "Four<|end|>"), ("chosen", 2, "<|user|>\nThanks<|end|>\n", ""),
        ("prompt", 0, "<|system|>\nCount<|end|>\n", ""), ("prompt", 1, "<|user|>\n2 + 2?<|end|>\n", ""),
        ("prompt", 1, "<|user|>\nPlease<|end|>\n", ""),
        ("rejected", 1, "<|assistant|>\nFive<|end|>\n", "Five<|end|>"), ("rejected", 2, "<|user|>\nThanks<|end|>\n", ""),
        ("unnumbered", 0, "<|assistant|>\nLost<|end|>\n", ""), ("unnumbered_chosen", 0, "<|user|>\nAlone<|end|>\n", ""),
    ]
