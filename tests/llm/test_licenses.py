"""Licence notices and expressions in small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from speakline.llm.licenses import NOTICES, evaluate, find_licences, to_postfix

DOCS = "doc_id bigint, text string, labels int, terms string"  # the last two clash with names of the result


@pytest.mark.parametrize(("text", "postfix", "own", "labels", "terms"), [
    ("MIT", ["MIT"], "MIT", {"mit"}, "permissive"),
    ("MIT OR GPL-2.0-only */", ["MIT", "GPL-2.0-only", "or"], "MIT OR GPL-2.0-only", {"mit", "gpl"}, "permissive"),
    ("MIT AND GPL-3.0+ AND Apache-2.0", ["MIT", "GPL-3.0+", "and", "Apache-2.0", "and"], None, {"mit", "gpl", "apache"}, "copyleft"),
    ("CC0-1.0 or BSD-3-Clause and AGPL-3.0", ["CC0-1.0", "BSD-3-Clause", "AGPL-3.0", "and", "or"], None, {"cc0", "bsd", "agpl"}, "free"),
    ("(CC0-1.0 or MIT) and MPL-2.0", ["CC0-1.0", "MIT", "or", "MPL-2.0", "and"], None, {"cc0", "mit", "mpl"}, "weak copyleft"),
    ("GPL-2.0 WITH Classpath-exception-2.0 OR CC-BY-NC-4.0", ["GPL-2.0", "Classpath-exception-2.0", "with", "CC-BY-NC-4.0", "or"], None, {"gpl", "cc-by-nc"}, "weak copyleft"),
    ("((MIT))) rest", ["MIT"], "((MIT))", {"mit"}, "permissive"),
    ("Own-Terms", ["Own-Terms"], None, {"own-terms"}, "unknown"),
    ("MIT OR", ["MIT"], "MIT", {"mit"}, "permissive"),
])
def test_expressions(text, postfix, own, labels, terms):
    assert to_postfix(text) == (postfix, own or text)
    assert evaluate(postfix) == (labels, terms)


@pytest.mark.parametrize("text", ["", "OR MIT", "(MIT", ")", "()", "(MIT OR ) x", "\n MIT"])
def test_incomplete_expressions(text):
    assert to_postfix(text) == ([], "")


def test_phrases_are_those_of_a_plain_search(spark):
    draw = random.Random(3)
    words = ["mit", "License", "general", "PUBLIC", "apache", "cc", "by", "nc", "sa", "é", "lesser"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "-", ",\n", " ", "("]) for _ in range(draw.randrange(40))) for _ in range(200)]
    texts += [None, "", " .,\t", "mit", "MITLicense", "mit\x00license", "mité license", "a mit license " * 9000]
    rows = [(None if i == 5 else i // 2, t, 1, "x") for i, t in enumerate(texts)]
    want = []
    for doc_id, text, *_ in rows:
        own = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        notices = {}
        for phrase in sorted(NOTICES, key=len):
            parts = phrase.split()
            if set(parts) <= set(own):
                notices |= {i: (i, phrase, NOTICES[phrase]) for i in range(len(own)) if own[i : i + len(parts)] == parts}
        want.append((doc_id, len(own), sorted(notices.values()), sorted({n[2] for n in notices.values()})))
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = [(r.doc_id, r.n_words, [tuple(n) for n in r.notices], r.labels) for r in find_licences(docs).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert find_licences(docs.limit(0)).count() == 0


def test_tags_and_grants(spark):
    texts = [
        "/* é SPDX-License-Identifier: (MIT OR GPL-2.0-only) */\nint main",
        "# spdx-license-identifier:\nMIT", "Released under the MIT License.", "We like the MIT License.",
        'License-Expression: "Apache-2.0"\nreleased under the General Public License', "nothing",
    ]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: ([tuple(e) for e in r.expressions], r.labels, r.terms, r.score) for r in find_licences(docs).collect()}
    assert found == {
        0: ([(1, "(MIT OR GPL-2.0-only)", "permissive")], ["gpl", "mit"], "permissive", 1.0),
        1: ([], [], None, 0.0),
        2: ([], ["mit"], "permissive", 0.9),
        3: ([], ["mit"], "permissive", 0.5),
        4: ([(0, "Apache-2.0", "permissive")], ["apache", "gpl"], "copyleft", 1.0),
        5: ([], [], None, 0.0),
    }
