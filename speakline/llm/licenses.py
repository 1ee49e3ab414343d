"""Finds under which licences texts say they stand.

One Aho-Corasick automaton reads the words of a text once and finds all notice phrases, words that
grant a licence, and identifier tags. What follows a tag is a licence expression, such as
`(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0`; it is put into postfix order by a
shunting-yard parser and evaluated to what the weakest allowed choice demands.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.llm.batches import by_size
from speakline.session import configure

#: What a text under a licence may demand, from the least to the most.
TERMS = ("free", "permissive", "weak copyleft", "copyleft", "restricted", "unknown")

#: The terms of each licence family.
FAMILIES = {
    "cc0": "free", "unlicense": "free", "0bsd": "free",
    "mit": "permissive", "apache": "permissive", "bsd": "permissive", "isc": "permissive", "bsl": "permissive", "cc-by": "permissive",
    "lgpl": "weak copyleft", "mpl": "weak copyleft", "epl": "weak copyleft",
    "gpl": "copyleft", "agpl": "copyleft", "cc-by-sa": "copyleft",
    "cc-by-nc": "restricted", "cc-by-nd": "restricted", "cc-by-nc-sa": "restricted", "cc-by-nc-nd": "restricted",
}

#: Phrases that name a licence, or begin its text, and the family they mean.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
}

TAGS = ("spdx license identifier", "license expression")
GRANTS = ("licensed under", "released under", "distributed under", "available under", "under the terms of")
GRANT_REACH = 8
"""How many words may lie between the beginnings of a grant and of the licence it names."""

TAGGED, GRANTED, NAMED = 1.0, 0.9, 0.5
"""How sure a text's licence is: an expression after a tag, a licence that a grant names, a licence named elsewhere."""

LICENCES = (
    "doc_id bigint, n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>, "
    "expressions array<struct<word: bigint, expression: string, terms: string>>, labels array<string>, terms string, score double"
)

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The family of a licence identifier: `GPL-2.0-only` is of `gpl`."""
    return re.sub(r"-\d.*$|\+$", "", identifier.lower())


def to_postfix(text: str) -> tuple[list[str], str]:
    """(the tokens of the licence expression that `text` begins with, operators after what they join; its own text).

    The expression ends where the next token can't go on with it. Nothing is returned for one with missing parts.
    """
    done: list[str] = []
    waiting: list[str] = []
    wants_name, at, whole = True, 0, ([], "")
    while found := _TOKEN.match(text, at):
        token = found[1]
        operator = _PRECEDENCE.get(token.lower(), 0)
        if wants_name != (token == "(" or (token != ")" and not operator)):
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                done.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif operator:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= operator:
                done.append(waiting.pop())
            waiting.append(token.lower())
            wants_name = True
        else:
            done.append(token)
            wants_name = False
        at = found.end()
        if not wants_name and "(" not in waiting:  # whole so far
            whole = (done + waiting[::-1], text[:at].strip())
    return whole


def evaluate(postfix: list[str]) -> tuple[set[str], str]:
    """(the families that a licence expression names, its terms).

    Of alternatives the one that demands least counts, of licences that hold together the one that demands most. An
    exception softens copyleft, which is what the usual ones for linking do.
    """
    labels, stack = set(), []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((TERMS.index(FAMILIES.get(family(token), "unknown")), family(token)))
            continue
        (right, exception), (left, name) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((TERMS.index("weak copyleft") if TERMS[left] == "copyleft" else left, name))
        else:
            labels |= {exception, name} - {""}
            stack.append(((min if token == "or" else max)(left, right), ""))
    labels |= {name for _, name in stack} - {""}
    return labels, TERMS[stack[0][0]]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("notice", NOTICES), ("tag", TAGS), ("grant", GRANTS)):
        for phrase in phrases:
            found.add_word(f" {phrase} ", (kind, phrase))
    found.make_automaton()
    return found


def _scan(text: bytes, words: str, hits: list) -> tuple[list[dict], list[dict], float]:
    """(notices, expressions, how sure) of a text in which the automaton had `hits`."""
    gaps = np.flatnonzero(np.frombuffer(words.encode("latin-1"), np.uint8) == 0x20)
    places: dict[int, tuple[str, str]] = {}
    for end, (kind, phrase) in hits:  # of phrases that begin at one word the longest counts, which comes last
        places[int(np.searchsorted(gaps, end - len(phrase) - 1))] = (kind, phrase)
    notices, expressions, score, granted, ends = [], [], 0.0, -GRANT_REACH - 1, None
    for word, (kind, phrase) in sorted(places.items()):
        if kind == "grant":
            granted = word
        elif kind == "notice":
            notices.append({"word": word, "phrase": phrase, "label": NOTICES[phrase]})
            score = max(score, GRANTED if word - granted <= GRANT_REACH else NAMED)
        else:
            if ends is None:
                gap = np.frombuffer(text.translate(_WORD_BYTES) + b" ", np.uint8) == 0x20
                ends = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
            rest = text[ends[word + phrase.count(" ")] :].split(b"\n", 1)[0].decode(errors="replace")
            postfix, own = to_postfix(rest.lstrip(" \t:\"'="))
            if postfix:
                labels, terms = evaluate(postfix)
                expressions.append({"word": word, "expression": own, "terms": terms, "labels": labels})
                score = TAGGED
    return notices, expressions, score


def find_licences(docs: DataFrame) -> DataFrame:
    """The licences that every text of `docs` (doc_id, text) names.

    A row for each row of `docs`, repeated and null ids included. Words are runs of ASCII letters and digits and of
    all characters beyond ASCII; case doesn't matter. `notices` lists the phrases that name a licence, with the number
    of their first word (from 0); `expressions` the licence expressions after identifier tags. `labels` are the licence
    families of both, each once, in order. `terms` says what using the text demands when all of them hold, null
    without any. `score` (0 to 1) says how sure it is that the text states its licence; it is 0 without labels. A tag
    without a whole expression counts for nothing. Null and empty texts have no words; an empty table gives no rows;
    extra columns are ignored.
    """
    configure(docs.sparkSession)

    def scan(batches):
        automaton = _automaton()
        for batch in by_size(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                data = (text or "").encode()
                words = data.translate(_WORD_BYTES).split()
                joined = f" {b' '.join(words).decode('latin-1')} "
                notices, expressions, score = [], [], 0.0
                if hits := list(automaton.iter(joined)):
                    notices, expressions, score = _scan(data, joined, hits)
                labels = sorted({n["label"] for n in notices}.union(*(e.pop("labels") for e in expressions)))
                demands = [FAMILIES[n["label"]] for n in notices] + [e["terms"] for e in expressions]
                terms = max(demands, key=TERMS.index, default=None)
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "notices": notices, "expressions": expressions,
                    "labels": labels, "terms": terms, "score": score,
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("notices", pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]))),
        ("expressions", pa.list_(pa.struct([("word", pa.int64()), ("expression", pa.string()), ("terms", pa.string())]))),
        ("labels", pa.list_(pa.string())), ("terms", pa.string()), ("score", pa.float64()),
    ])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, LICENCES)
