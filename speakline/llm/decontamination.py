"""Finds and removes passages of benchmark items in training text.

Each item is cut into windows of consecutive words. The documents of a training shard are indexed once
(an FM-index over word numbers), all windows are searched in that index together, and the words they cover
merge into the spans to remove. Only words of the benchmark can be part of a window, so the rest of
a shard's text enters its index as gaps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speakline.llm.batches import by_size
from speakline.llm.fm_index import GAP, FMIndex
from speakline.llm.row_ids import free_name
from speakline.session import configure, write_table

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 64 << 20
"""The windows go to every task; a larger benchmark is searched in parts of about this size, one after another."""
SHARD_BYTES = 8 << 20

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_BETWEEN_DOCUMENTS = b" \x00 "

FOUND = (
    "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: int, end: int>>"
)


def words(text: str) -> list[bytes]:
    """The lower-cased words of a text: runs of digits, Latin letters and characters beyond ASCII."""
    return text.encode().translate(_TO_WORDS).split()


@dataclass
class Windows:
    """All different windows of a benchmark, as rows of word numbers, and the items that hold each."""

    numbers: dict[bytes, int]
    patterns: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @staticmethod
    def of(benchmark: list[tuple[str, str]], size: int = WINDOW_WORDS) -> Windows:
        numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in benchmark:
            row = [numbers.setdefault(w, len(numbers) + GAP + 1) for w in words(text or "")]
            for i in range(max(len(row) - size, 0) + 1 if row else 0):
                found.setdefault(tuple(row[i : i + size]), set()).add(item)
        patterns = np.zeros((len(found), size), np.int64)
        for row, window in zip(patterns, found, strict=True):
            row[: len(window)] = window
        return Windows(numbers, patterns, np.array([len(w) for w in found], np.int64), [sorted(s) for s in found.values()])

    def search(self, texts: list[str | None]) -> tuple[np.ndarray, dict[int, tuple[list[str], np.ndarray]]]:
        """(words per text, {text: (its items, a flag for each of its words that a window covers)})."""
        joined = _BETWEEN_DOCUMENTS.join((t or "").encode().translate(_TO_WORDS) for t in texts).split(b" ")
        joined = [w for w in joined if w]
        ends = [i for i, w in enumerate(joined) if w == b"\x00"] if len(texts) > 1 else []
        begins = np.array([0, *(e + 1 for e in ends)])
        counts = np.array([*ends, len(joined)]) - begins
        numbers = np.fromiter(map(self.numbers.get, joined, repeat(GAP)), np.int64, len(joined))
        # Runs of benchmark words that are long enough for the shortest window stay, with a gap after each.
        known = np.concatenate([[False], numbers != GAP, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= self.lengths.min(initial=1 << 30)]
        if not edges.size:
            return counts, {}
        sizes = edges[:, 1] - edges[:, 0] + 1
        place = np.arange(sizes.sum()) + np.repeat(edges[:, 0] - np.cumsum(sizes) + sizes, sizes)
        text = np.append(numbers, GAP)[place]
        window, at = FMIndex(text).search(self.patterns, self.lengths)
        start = place[at]
        covered = np.zeros(len(joined) + 1, np.int64)
        np.add.at(covered, start, 1)
        np.add.at(covered, start + self.lengths[window], -1)
        covered = np.cumsum(covered) > 0
        doc = np.searchsorted(begins, start, "right") - 1
        hits: dict[int, set[str]] = {}
        for d, w in np.unique(np.stack([doc, window], 1), axis=0).tolist():
            hits.setdefault(d, set()).update(self.items[w])
        return counts, {d: (sorted(items), covered[begins[d] : begins[d] + counts[d]]) for d, items in hits.items()}


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> Iterator[Windows]:
    """The windows of `benchmark` (item_id, text), part by part; items without words have none, an item is never split."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(-(-total // MAX_BENCHMARK_BYTES), 1)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        yield Windows.of([tuple(r) for r in own.distinct().collect()], size)


def _search(windows: Windows, batch: pa.RecordBatch, marks: tuple[str, str] | None) -> tuple[np.ndarray, dict[int, tuple[list[str], np.ndarray]]]:
    """`Windows.search` for the texts of `batch`, together with what earlier parts of the benchmark hit in them, which
    the two columns `marks` hold."""
    counts, hits = windows.search(batch["text"].to_pylist())
    if marks:
        for i, (items, covered) in enumerate(zip(*(batch[name].to_pylist() for name in marks), strict=True)):
            if items:
                words_hit = np.unpackbits(np.frombuffer(covered, np.uint8), count=int(counts[i])).astype(bool)
                more, also_hit = hits.get(i, ([], False))
                hits[i] = sorted({*items, *more}), words_hit | also_hit
    return counts, hits


def _search_all_but_last(docs: DataFrame, benchmark: DataFrame, size: int) -> tuple[DataFrame, Windows, tuple[str, str] | None]:
    """(`docs` with what all parts of the benchmark but the last hit, the last part, the names of the columns that hold those hits)."""
    parts = benchmark_windows(benchmark, size)
    last, marks = next(parts), None
    names, schema = (free_name(docs.columns, "items_hit"), free_name(docs.columns, "words_hit")), docs.schema
    marked = T.StructType([*schema, T.StructField(names[0], T.ArrayType(T.StringType())), T.StructField(names[1], T.BinaryType())])
    for following in parts:
        shared = docs.sparkSession.sparkContext.broadcast(last)

        def mark(batches, shared=shared, marks=marks):
            for batch in by_size(batches, "text", SHARD_BYTES):
                hits = _search(shared.value, batch, marks)[1]
                found = [hits.get(i, (None, None)) for i in range(batch.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[n] for n in schema.names), pa.array([items for items, _ in found], pa.list_(pa.string())),
                     pa.array([None if c is None else np.packbits(c).tobytes() for _, c in found], pa.binary())],
                    marked.names,
                )

        docs = write_table(docs.mapInArrow(mark, marked), "benchmark-hits")
        shared.unpersist()
        last, marks = following, names
    return docs, last, marks


def _spans(text: str, covered: np.ndarray) -> list[tuple[int, int]]:
    """The characters from the first to the last word of each run of covered words."""
    places = [m.span() for m in _WORD.finditer(text)]
    flags = np.concatenate([[False], covered, [False]])
    return [(places[a][0], places[b - 1][1]) for a, b in np.flatnonzero(flags[1:] != flags[:-1]).reshape(-1, 2)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """What each document of `docs` (doc_id, text) shares with `benchmark` (item_id, text).

    A window is `size` consecutive words of an item, or all of them where it has fewer. Per document:
    `n_words`; `n_hit`, its words inside any occurrence of a window; `items`, the items with such windows, as
    sorted strings; `spans`, the characters to remove. Null and empty texts have no words; without
    benchmark words nothing is hit; repeated rows are answered one by one; extra columns are ignored.
    """
    spark = docs.sparkSession
    configure(spark)
    docs, windows, marks = _search_all_but_last(docs.select(F.col("doc_id").cast("bigint"), "text"), benchmark, size)
    shared = spark.sparkContext.broadcast(windows)

    def search(batches):
        for batch in by_size(batches, "text", SHARD_BYTES):
            texts = batch["text"].to_pylist()
            counts, hits = _search(shared.value, batch, marks)
            found = [hits.get(i, ([], np.zeros(0, bool))) for i in range(len(texts))]
            spans = [[{"start": a, "end": b} for a, b in _spans(t, c)] if c.size else [] for t, (_, c) in zip(texts, found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts), pa.array([int(c.sum()) for _, c in found], pa.int64()),
                 pa.array([items for items, _ in found], pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "n_words", "n_hit", "items", "spans"],
            )

    return docs.mapInArrow(search, FOUND)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """`docs` with the benchmark's passages cut out of `text`; all rows and other columns stay as they are."""
    spark = docs.sparkSession
    configure(spark)
    schema = docs.schema
    docs, windows, marks = _search_all_but_last(docs, benchmark, size)
    shared = spark.sparkContext.broadcast(windows)

    def cut(batches):
        for batch in by_size(batches, "text", SHARD_BYTES):
            texts = batch["text"].to_pylist()
            for i, (_, covered) in _search(shared.value, batch, marks)[1].items():
                at, kept = 0, []
                for start, end in _spans(texts[i], covered):
                    kept.append(texts[i][at:start])
                    at = end
                texts[i] = "".join([*kept, texts[i][at:]])
            batch = batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), pa.array(texts, pa.string()))
            yield batch.select(schema.names)

    return docs.mapInArrow(cut, schema)
