"""Periodic runs against a search that tries every period, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from speakline.llm.periodic_runs import find_periodic_runs, find_runs


def all_runs(text, least, periods):
    """Every stretch whose words equal those a period before, by trying all periods; the smallest that fits counts."""
    found = {}
    for q in range(1, len(text) // periods + 1):
        equal = [text[i] == text[i + q] for i in range(len(text) - q)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + q - start
                if length >= max(least, periods * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted((s, length, q) for (s, length), q in found.items())


@pytest.mark.parametrize(("least", "periods"), [(6, 4), (2, 2), (5, 2), (1, 3)])
def test_runs_are_those_of_a_full_search(least, periods):
    draw = random.Random(least)
    for _ in range(400):
        text = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(50))]
        if text and draw.random() < 0.5:  # gets stuck somewhere
            a, p = draw.randrange(len(text)), draw.randrange(1, 7)
            text[a:] = [text[min(a + i % p, len(text) - 1)] for i in range(len(text) - a)]
        runs = [tuple(r) for r in find_runs(np.array([*text, 9]), least, periods).tolist()]
        assert runs == sorted(all_runs(text, least, periods), key=lambda r: (r[0], r[2]))


def cut(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_texts_are_searched_and_collapsed(spark):
    draw = random.Random(5)
    stuck = "und  so\tweiter\n" * 40
    texts = [None, "", " \n ", "la", "la la la la la", "la la la la la la", "La la " * 9, stuck, stuck, "x " + stuck + "é\x1c\x85 é", "to be or " * 7000]
    texts += [" ".join(draw.choice("ab") for _ in range(200)) for _ in range(5)]
    rows = [(None if i == 8 else i // 2, t, 7, "s") for i, t in enumerate(texts)]  # ids are repeated, one is missing
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int, collapsed string").repartition(3)
    found = find_periodic_runs(docs).collect()
    want = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 21000, 3)] if len(words) > 20000 else sorted(all_runs(words, 6, 4), key=lambda r: (r[0], r[2]))
        want.append((doc_id, runs, cut(words, runs)))
    key = repr
    assert sorted([(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found], key=key) == sorted(want, key=key)
    assert find_periodic_runs(docs.limit(0)).count() == 0
