"""Rows that share their id, or have none, through the stages that compare documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from speakline.llm import ngram_join, queries

DOCS = "doc_id bigint, text string, source string"


def made_up(seed: int, n_words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n_words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: equal rows, one id with two texts, and rows without id, two of them equal."""
    found = [(1, made_up(1)), (1, made_up(1)), (1, made_up(1)), (2, made_up(2)), (2, made_up(3)), (3, made_up(4))]
    found += [(None, made_up(5)), (None, made_up(6)), (None, made_up(6)), (4, made_up(4)), (5, ""), (5, ""), (6, None), (6, None)]
    return [(i, text, "s") for i, text in found]


def in_order(found):
    return sorted(map(tuple, found), key=repr)


def test_one_of_equal_rows_stays_and_keeps_its_text(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = in_order(set(rows) - {(4, made_up(4), "s")})
    assert in_order(kept.collect()) == want and kept.columns == docs.columns
    assert in_order(corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()) == want


def test_repeated_rows_lose_their_passages_one_by_one(spark, rows, tmp_path):
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.remove_repeated_passages(spark, str(tmp_path)).collect()
    texts = [text for _, text, _ in rows]
    want = [(i, len(t or ""), len(t or "") if texts.count(t) > 1 else 0) for i, t, _ in rows]
    assert in_order((r.doc_id, r.n_bytes, r.n_removed) for r in found) == in_order(want)


def test_every_row_gets_its_links(spark, rows):
    docs = spark.createDataFrame([(*r, 9) for r in rows], DOCS + ", row_id int").repartition(3)
    found = in_order(tuple(r) for r in ngram_join.link_documents(docs).collect())
    firsts = {}
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        firsts.setdefault(text, doc_id)
    assert found == in_order((i, 56 if t else 0, firsts[t] if t else i) for i, t, _ in rows)


def test_clashing_columns_come_back_as_they_were(spark):
    shared, own = "Größe� über alles 日本 " * 12, [made_up(20 + i, 30) for i in range(4)]
    names = ["row_id", "text_left", "items_hit", "words_hit", "n_chars"]
    rows = [(i // 2, f"� {text} {shared} {text[::-1]}", *range(i, i + 5)) for i, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, " + ", ".join(f"{n} bigint" for n in names))
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert in_order((r.doc_id, r.row_id, r.text_left, r.items_hit, r.words_hit) for r in found) == in_order((r[0], *r[2:6]) for r in rows)
    for row in found:  # a character from before the passage that belongs to the text stays
        assert row.text.startswith("� ") and row.text.count("�") == 1 and row.n_chars == len(row.text)
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").columns == docs.columns
