"""Which documents a language's dictionary is drawn from."""

from __future__ import annotations

from speakline.llm import language


def test_every_sampled_document_is_in_the_dictionary(spark):
    texts = [(i, f"ä{i:03d} " * 400, "xx") for i in range(100)] + [(100, "short", "xx")]  # made-up words
    found = language.learn_dictionaries(spark.createDataFrame(texts, "doc_id bigint, text string, lang string"))["xx"]
    assert language.DICTIONARY_BYTES * 0.95 < len(found) <= language.DICTIONARY_BYTES
    assert all(f"ä{i:03d} ".encode() in found for i in range(100)) and b"short" in found
