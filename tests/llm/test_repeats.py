"""Passages that very many texts share, each with different text around."""

from __future__ import annotations

import random

from speakline.llm import repeats

LENGTH = 40


def repeated_bytes(texts: dict[int, str], length: int) -> dict[int, set[int]]:
    """The bytes of each text inside a string that occurs more than once, by comparing all strings."""
    starts: dict[str, list[tuple[int, int]]] = {}
    for i, text in texts.items():
        for k in range(len(text) - length + 1):
            starts.setdefault(text[k : k + length], []).append((i, k))
    gone: dict[int, set[int]] = {i: set() for i in texts}
    for places in starts.values():
        for i, k in places if len(places) > 1 else ():
            gone[i].update(range(k, k + length))
    return gone


def test_no_bucket_holds_all_text_around_a_frequent_passage(spark, monkeypatch):
    draw = random.Random(4)

    def letters(n):
        return "".join(draw.choices("abcdefgh", k=n))

    # Made-up texts: all share 36 letters, some also what stands next to them; some are whole copies.
    footer, ends = letters(36), [letters(30) for _ in range(8)]
    texts = {i: letters(60) + footer + (ends[i % 8] if i % 5 == 0 else letters(30)) for i in range(300)}
    texts |= {300 + i: texts[i] for i in range(0, 40, 3)} | {400: texts[1] + texts[1] + letters(50)}
    whole = repeats.repeated_spans

    def bounded(text, places, length):
        assert len(places) <= 100, f"{len(places)} texts in one bucket"
        return whole(text, places, length)

    monkeypatch.setattr(repeats, "MOST_AROUND", 20, raising=False)
    monkeypatch.setattr(repeats, "repeated_spans", bounded)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(docs, LENGTH).collect()}
    gone = repeated_bytes(texts, LENGTH)
    assert found == {i: "".join(c for k, c in enumerate(texts[i]) if k not in own) for i, own in gone.items() if own}
