"""The corpus jobs against brute-force versions, round trips and held-out accuracy, on small made-up tables."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from speakline.llm import (
    decontamination, language, ngram_join, packing, preference, quality, repeats, sharding, token_files, vector_dedup,
)
from speakline.llm.components import Forest, components
from speakline.llm.fm_index import FMIndex
from speakline.llm.suffix_order import suffix_order

DOCS = "doc_id bigint, text string, source string, ids int"  # the last two clash with names used inside


def made_up(n_words: int, seed: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeäß") for _ in range(1 + draw.randrange(vocabulary) % 7)) for _ in range(n_words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and texts that are null, empty, blank or long."""
    base, passage = made_up(300, 1), made_up(60, 2)
    near = base.split(" ")
    near[150] = "anders"
    found = [base, base, " ".join(near), base.upper(), None, "", "  \n\t ", "ein Wort", "ein  wort", "la la la " * 90]
    found += [made_up(40, s) + " " + passage + " " + made_up(40, s + 50) for s in range(10, 16)]
    found += [made_up(5_000, 3), passage, "x\n \n  y <|endoftext|> z\x1c \x85q", "日本 語́ é 😀  "]
    return {i * 3 + 1: t for i, t in enumerate(found)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s", 5) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids, end]


def test_pieces_put_together_are_the_documents(docs, texts, no_docs):
    file = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, file, 256)
    found = {i: [] for i in texts}
    for row in pieces.orderBy("doc_id", "start").collect():
        assert row.start == len(found[row.doc_id]) and row.offset + row.length <= 256
        found[row.doc_id] += np.frombuffer(row.ids, np.uint32).tolist()
    assert found == {i: encoded("byte_bpe_50k.json", t, 0) for i, t in texts.items()}
    sizes = [len(r.ids) // 4 for r in packing.packed_sequences(pieces).orderBy("sequence_id").collect()]
    assert sizes[:-1] == [256] * (len(sizes) - 1) and 0 < sizes[-1] <= 256
    assert packing.pack_documents(no_docs, file).count() == 0


def test_token_files_come_back_in_order(spark, docs, texts, no_docs, tmp_path):
    file = tokenizer_file("word_bpe_49k.json")
    files = token_files.write_token_files(docs, f"file://{tmp_path}/a", file, 2)
    rows = token_files.read_token_files(files).orderBy("start").collect()
    want = {i: encoded("word_bpe_49k.json", t, 2) for i, t in sorted(texts.items())}
    assert [(r.doc_id, np.frombuffer(r.ids, np.uint32).tolist()) for r in rows] == list(want.items())
    assert [r.start for r in rows] == [0, *itertools.accumulate(map(len, want.values()))][:-1]
    path = files.where("n_docs > 1").first().file
    one = list(token_files.read_token_file(path))[-1]
    assert list(token_files.read_token_file(path, [one[0]])) == [one]
    name = path.removeprefix("file://")
    data = bytearray(open(name, "rb").read())
    data[8] ^= 255  # damaged on purpose
    open(name, "wb").write(data)
    with pytest.raises(Exception, match="damaged|ecompress|corrupt"):
        list(token_files.read_token_file(path))
    empty = token_files.write_token_files(no_docs, f"file://{tmp_path}/b", file, 2)
    assert token_files.read_token_files(empty).count() == 0


def test_language_of_held_out_texts(spark, data_dir, docs, texts, no_docs):
    given = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null")
    held_out = language.remainder("doc_id", 4) == 2
    found = language.identify_languages(given.where(held_out), language.learn_dictionaries(given.where(~held_out)))
    assert found.join(given, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.doc_id: r for r in language.identify_languages(docs, {"a": b"la la la", "b": b"zz"}).collect()}
    for i, text in texts.items():
        assert (odd[i].lang_pred == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= odd[i].score <= 1
    assert {r.lang_pred for r in language.identify_languages(docs, language.learn_dictionaries(no_docs.withColumn("lang", F.col("source")))).collect()} == {"und"}


def test_quality_learns_a_pattern_and_covers_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_STEPS", 400)
    rows = [(i, made_up(30 + i, i).replace(" ", " " if i % 2 else "%% "), i % 2) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id bigint, text string, quality int")
    network = quality.learn_quality(table.where("doc_id < 200 or doc_id >= 900").select("doc_id", "text"), table.select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(table, network).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(200, 300)]) > 0.95
    ends_badly = made_up(300, 1) + " " + made_up(3_000, 2).replace(" ", "%% ")
    data = np.frombuffer(ends_badly.encode(), np.uint8)
    assert network.score(data, np.array([0, len(data)]))[0] < 0.5
    assert quality.keep_good(table, network).count() == sum(s >= 0.5 for s in scores.values())


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(3)
    for size in (1, 5, 300):
        text = draw.integers(1, 4, size)
        patterns = np.array([p + (0,) * (4 - len(p)) for n in (1, 2, 4) for p in itertools.product((2, 3), repeat=n)])
        lengths = (patterns > 0).sum(1)
        which, at = FMIndex(text).search(patterns, lengths)
        want = {(w, i) for w, (p, n) in enumerate(zip(patterns, lengths, strict=True)) for i in range(size - n + 1) if (text[i : i + n] == p[:n]).all()}
        assert set(zip(which.tolist(), at.tolist(), strict=True)) == want


def test_benchmark_passages(spark, docs, texts, no_docs):
    items = {1: made_up(60, 2), 2: "Ein WORT", 3: None, 4: "?!", 5: made_up(300, 1)[100:400], 6: "ein wort"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for i, text in items.items():
        own = words(text)
        for k in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(str(i))
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    cut = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, benchmark).collect()}
    for i, text in texts.items():
        own, hit, held = words(text), set(), set()
        for window, k in itertools.product(windows, range(len(own))):
            if tuple(own[k : k + len(window)]) == window:
                hit |= set(range(k, k + len(window)))
                held |= windows[window]
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(own), len(hit), sorted(held))
        assert words(cut[i]) == [w for k, w in enumerate(own) if k not in hit] and (hit or cut[i] == text)
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("tile", [3, 1024])
def test_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_dedup, "TILE", tile)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + draw.normal(size=16) * 0.06).tolist(), i % 2, "x") for i in range(60)]
    rows += [(100 + i, rows[0][1], 0, "x") for i in range(5)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [None, *rows[0][1][1:]], 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (205, [1.0], 0)]
    table = spark.createDataFrame([*rows, *((*r, "x") for r in odd)], "vec_id bigint, embedding array<float>, label int, kind string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.link_vectors(table).collect()}
    vectors = np.array([r[1] for r in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (vectors @ vectors.T >= 0.98) & (np.array([[a[2] == b[2] for a in rows] for b in rows])) & ~np.eye(len(rows), dtype=bool)
    forest = Forest(len(rows))
    for a, b in np.argwhere(linked).tolist():
        forest.join(a, b)
    want = {rows[i][0]: (int(linked[i].sum()), rows[r][0], r == i) for i, r in enumerate(forest.roots().tolist())}
    assert linked.any() and found == want | {r[0]: (0, r[0], True) for r in odd}
    assert vector_dedup.link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [500, 1_000_000])
def test_near_duplicates(spark, monkeypatch, texts, no_docs, tile):
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", tile)
    texts, draw = dict(texts), random.Random(9)
    for i in range(1_000, 1_060):  # near copies on both sides of the threshold
        words = made_up(60 + i % 3, i % 4).split(" ")
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = "neu"
        texts[i] = " ".join(words)
    table = spark.createDataFrame([(i, t, "s", 5) for i, t in texts.items()], DOCS).repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_texts(table).collect()}
    sets, ids = [], sorted(texts)
    for i in ids:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[i] or ""))
        sets.append({tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set())
    forest = Forest(len(ids))
    for a, b in itertools.combinations(range(len(ids)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            forest.join(a, b)
    assert found == {i: (len(sets[k]), ids[r]) for k, (i, r) in enumerate(zip(ids, forest.roots().tolist(), strict=True))}
    assert ngram_join.link_texts(no_docs).count() == 0


def test_suffixes_are_in_order():
    draw = np.random.default_rng(4)
    for size in range(1, 60):
        text = draw.integers(1, 3, size)
        assert suffix_order(text, 99).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("length", [40, 200])
def test_repeated_passages(docs, texts, no_docs, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts = {}
    for i, text in data.items():
        for k in range(len(text) - length + 1):
            starts.setdefault(text[k : k + length], []).append((i, k))
    gone = {i: set() for i in data}
    for places in starts.values():
        for i, k in places if len(places) > 1 else ():
            gone[i].update(range(k, k + length))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    assert set(found) == {i for i, own in gone.items() if own}
    for i, row in found.items():
        assert row.kept == bytes(b for k, b in enumerate(data[i]) if k not in gone[i])
        assert sum(s.end - s.start for s in row.spans) == len(gone[i])
    assert repeats.remove_repeats(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (2, 1)]
    table = spark.createDataFrame(links, "a bigint, b bigint").repartition(7)
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 120)}
    assert {r.node: r.component for r in components(table).collect()} == want


def test_shards_are_even_and_steady(docs, no_docs):
    shards = [f"s{i}" for i in range(20)]
    owner = sharding.lookup_table(shards, 2003)
    sizes = np.bincount(owner)
    assert len(sizes) == 20 and sizes.max() - sizes.min() <= 1
    assert (owner != np.append(sharding.lookup_table(shards[:-1], 2003), [])).mean() < 0.2
    placed = {r.doc_id: r.shard for r in sharding.assign_shards(docs, shards, 2003).collect()}
    assert len(placed) == docs.count() and set(placed.values()) <= set(shards)
    assert sharding.assign_shards(no_docs, shards).count() == 0
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 2000)


def test_preferences(spark):
    rows = [  # made-up conversations: pair 1 forks at turn 2, pair 2 never, pair 3 has one side only
        (1, "chosen", 0, "system", "Be kind"), (1, "rejected", 0, "system", "Be kind"),
        (1, "chosen", 1, None, "Hi"), (1, "rejected", 1, None, "Hi"),
        (1, "chosen", 2, "assistant", "Hello"), (1, "rejected", 2, "assistant", "No"), (1, "rejected", 3, "user", None),
        (2, "chosen", 0, "assistant", "Same"), (2, "rejected", 0, "assistant", "Same"), (2, "rejected", 0, "assistant", "Same"),
        (3, "chosen", 5, "assistant", ""), (None, "chosen", 0, "user", "a"), (4, "other", 0, "user", "a"),
    ]
    turns = spark.createDataFrame(rows, "pair_id bigint, side string, turn bigint, role string, text string").withColumn("part", F.lit(1))
    found = {(r.pair_id, r.part, r.turn): (r.rendered, r.rendered[r.loss_start : r.loss_end]) for r in preference.format_preferences(turns).collect()}
    assert found == {
        (1, "prompt", 0): ("<|system|>\nBe kind<|end|>\n", ""), (1, "prompt", 1): ("<|user|>\nHi<|end|>\n", ""),
        (1, "chosen", 2): ("<|assistant|>\nHello<|end|>\n", "Hello<|end|>"), (1, "rejected", 2): ("<|assistant|>\nNo<|end|>\n", "No<|end|>"),
        (1, "rejected", 3): ("<|user|>\n<|end|>\n", ""), (2, "prompt", 0): ("<|assistant|>\nSame<|end|>\n", ""),
        (3, "chosen", 5): ("<|assistant|>\n<|end|>\n", "<|end|>"),
    }
    assert preference.format_preferences(turns.limit(0)).count() == 0


def test_checksums_of_ids_are_those_of_their_bytes(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x01\x00\x00\x00"))).first()[0] == zlib.crc32(b"\x01\x00\x00\x00")
