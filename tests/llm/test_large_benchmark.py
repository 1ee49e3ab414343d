"""A benchmark too large for one search gives the same answer in parts."""

from __future__ import annotations

import random

from speakline.llm import decontamination


def test_parts_find_what_the_whole_finds(spark, monkeypatch):
    draw = random.Random(8)
    prose = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]  # made-up words
    items = [(i, " ".join(prose[i * 15 : i * 15 + 25])) for i in range(20)]  # neighbours share ten words
    texts = [(i % 7, " ".join(prose[i * 9 : i * 9 + 70]) + f" own {i} end") for i in range(30)] + [(1, None), (None, "none of them")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3).cache()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def answers():
        found, left = decontamination.find_contamination(docs, benchmark), decontamination.remove_contamination(docs, benchmark)
        assert left.columns == docs.columns
        return [sorted(map(repr, df.collect())) for df in (found, left)]

    whole = answers()
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 800)
    assert answers() == whole
