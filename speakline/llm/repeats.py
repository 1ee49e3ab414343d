"""Removes long byte strings that a corpus repeats anywhere, inside a document or across documents.

Sorting all suffixes of a corpus would move every byte many times. Here each position is tied to an
anchor first: the `ANCHOR`-byte string with the smallest hash inside the `LENGTH` bytes that start there. Equal
strings have equal anchors, so

1. anchors meet by their hash. What hangs on an anchor that occurs once is unique. Where all the text around
   the copies of an anchor is equal, it is repeated, and nothing needs sorting.
2. Only the text around the other anchors is sorted, in buckets by anchor, with a difference cover: sampled triples
   are sorted and named, the names sorted in turn, and the remaining suffixes merged in. Neighbours in that order
   that agree in their first `LENGTH` bytes are repeats.
3. Where more than `MOST_AROUND` different texts surround an anchor, as with a footer of very many documents, one
   bucket can't hold them. Their strings of `LENGTH` bytes are dealt out by their own hash instead, each once per slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.llm.batches import begin_task, by_size, joined, prune_joins
from speakline.llm.shingles import BASE, BYTE_VALUES, INVERSE, powers, mixed
from speakline.llm.suffix_order import suffix_order
from speakline.session import write_table

LENGTH = 200
SLICE = 1 << 19
MOST_AROUND = 1 << 12
COVERED, SORTED, CROWDED = 1, 2, 4
"""What becomes of the text around an anchor: all of it is repeated; it takes part in the sorting; its strings are dealt out."""


class Runs:
    """The runs of positions of some documents that share an anchor, in order."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        anchor = length // 2
        self.data, self.length = data, length
        n, span = len(data), length - anchor + 1
        if n < length:
            self.first = self.last = self.doc = np.zeros(0, np.int64)
            self.anchors = self.texts = self.sums = self.unscaled = np.zeros(0, np.uint64)
            return
        unscaled = powers(INVERSE, n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BASE, n))])
        self.sums, self.unscaled = sums, unscaled
        hashes = mixed((sums[anchor:] - sums[:-anchor]) * unscaled[: n - anchor + 1])
        # The smallest hash of each `span` in a row, the leftmost of equals: from the left within one block,
        # from the right within the next.
        low = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.full(-(-len(low) // span) * span, np.iinfo(np.uint64).max)
        blocks[: len(low)] = low
        blocks = blocks.reshape(-1, span)
        right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[: n - length + 1]
        left = np.minimum.accumulate(blocks, 1).ravel()[span - 1 : span - 1 + len(right)]
        at = (np.minimum(left, right) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(at)]
        valid = np.arange(len(at)) + length <= bounds[1:][doc]
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (doc[1:] != doc[:-1]) | (valid[1:] != valid[:-1])]))
        last = np.append(new[1:], len(at)) - 1
        kept = valid[new]
        self.first, self.last, self.doc = new[kept], last[kept], doc[new[kept]]
        at = at[self.first]
        self.anchors = hashes[at]
        whole = (sums[self.last + length] - sums[self.first]) * unscaled[self.first]
        self.texts = mixed(whole ^ mixed((at - self.first).astype(np.uint64) << np.uint64(32) | (self.last - self.first).astype(np.uint64)))

    def strings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, document, hash) of each string of `length` bytes that starts in one of some runs."""
        sizes = self.last[runs] - self.first[runs] + 1
        at = np.arange(sizes.sum()) + np.repeat(self.first[runs] - np.cumsum(sizes) + sizes, sizes)
        return at, np.repeat(self.doc[runs], sizes), mixed((self.sums[at + self.length] - self.sums[at]) * self.unscaled[at])


def _bucket(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """By the lower half of the hash, as anchors are those whose upper half is small."""
    return ((anchors & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _binary(rows: np.ndarray) -> bytes:
    return np.ascontiguousarray(rows).tobytes()


def _find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """What becomes of each run that isn't unique: doc_id, `text` (the hash of the text around) and `state`.

    Runs with equal text among those that a task sends together are sent once, so copies don't weigh on their bucket.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(nth: int, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc_ids, anchors, texts = map(np.concatenate, zip(*found, strict=True))
        different, first, counts = np.unique(texts, return_index=True, return_counts=True)
        others = np.ones(len(texts), bool)
        others[first] = False
        rows = [(-1 - nth % buckets, _binary(doc_ids[others]), b"", _binary(texts[others]), b"")]
        anchors, owner, often = anchors[first], doc_ids[first], (counts > 1).astype(np.uint8)
        bucket = _bucket(anchors, buckets)
        order = np.lexsort((owner, bucket))
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(bounds)).tolist():
            own = order[bounds[b] : bounds[b + 1]]
            rows.append((b, _binary(owner[own]), _binary(anchors[own]), _binary(different[own]), _binary(often[own])))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows, strict=True))],
            ["bucket", "doc_ids", "anchors", "texts", "often"],
        )

    def deal(batches):
        nth, found = 0, []
        for batch in by_size(batches, "text", SLICE):
            runs = Runs(*joined(batch["text"]), length)
            found.append((batch["doc_id"].to_numpy()[runs.doc], runs.anchors, runs.texts))
            if sum(len(x) for x, *_ in found) > 1 << 17:
                yield send(nth := nth + 1, found)
                found = []
        if found:
            yield send(nth + 1, found)

    def meet(table: pa.Table) -> pa.Table:
        begin_task()

        def whole(name, kind):
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        doc_ids, texts = whole("doc_ids", np.int64), whole("texts", np.uint64)
        if table["bucket"][0].as_py() < 0:
            state = np.full(len(texts), COVERED, np.int8)
        else:
            anchors, often = whole("anchors", np.uint64), whole("often", np.uint8)
            order = np.lexsort((texts, anchors))
            doc_ids, anchors, texts, often = doc_ids[order], anchors[order], texts[order], often[order]
            new_anchor = np.concatenate([[True], anchors[1:] != anchors[:-1]])
            new_text = new_anchor | np.concatenate([[True], texts[1:] != texts[:-1]])
            text, anchor = np.cumsum(new_text) - 1, np.cumsum(new_anchor) - 1
            copies = np.bincount(text, 1 + often)
            different = np.bincount(anchor[new_text])
            compared = np.where(different > MOST_AROUND, CROWDED, SORTED * (different > 1))
            state = (COVERED * (copies[text] > 1) + new_text * compared[anchor]).astype(np.int8)
        found = state > 0
        return pa.table({"doc_id": doc_ids[found], "text": texts[found].view(np.int64), "state": state[found]})

    dealt = docs.mapInArrow(deal, "bucket int, doc_ids binary, anchors binary, texts binary, often binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "doc_id bigint, text bigint, state tinyint")


def _sort_rest(marked: DataFrame, length: int) -> DataFrame:
    """The repeated spans of `marked` documents: doc_id, start and end in bytes."""
    buckets = 4 * int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches):
        nth = 0
        for batch in by_size(batches, "text", SLICE):
            data, bounds = joined(batch["text"])
            runs, doc_ids = Runs(data, bounds, length), batch["doc_id"].to_numpy()
            state = np.zeros(len(runs.texts), np.int8)
            firsts = np.searchsorted(runs.doc, np.arange(batch.num_rows + 1))
            for i, marks in enumerate(batch["marks"]):
                own = slice(firsts[i], firsts[i + 1])
                texts, states = (marks.values.field(f).to_numpy() for f in ("text", "state"))
                order = np.lexsort((-states, texts))  # of a text that the document repeats, one copy may be sorted
                wanted = runs.texts[own].view(np.int64)
                place = np.minimum(np.searchsorted(texts, wanted, sorter=order), len(texts) - 1)
                state[own] = np.where(texts[order[place]] == wanted, states[order[place]], 0)
                # A text is compared once, even if the document repeats it.
                again = np.ones(len(wanted), bool)
                again[np.unique(wanted, return_index=True)[1]] = False
                state[own] &= np.where(again, COVERED, COVERED | SORTED | CROWDED).astype(np.int8)
            start = runs.first - bounds[runs.doc]
            done = state & COVERED > 0
            spans = np.stack([doc_ids[runs.doc[done]], start[done], start[done] + (runs.last - runs.first)[done] + length], 1)
            at, doc, strings = runs.strings(np.flatnonzero(state & CROWDED))
            _, one, which, counts = np.unique(strings, return_index=True, return_inverse=True, return_counts=True)
            often = counts[which] > 1  # repeated within the slice already
            spans = np.concatenate([spans, _joined_strings(doc_ids[doc[often]], (at - bounds[doc])[often], length)])
            nth += 1
            rows = [(-1 - nth % buckets, _binary(spans), b"")]
            bucket = _bucket(strings[one], buckets)
            one = one[np.argsort(bucket, kind="stable")]
            places = np.stack([doc_ids[doc[one]], (at - bounds[doc])[one], often[one]], 1)
            ends = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = slice(ends[b], ends[b + 1])
                rows.append((buckets + b, _binary(places[own]), _binary(strings[one[own]])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows, strict=True))],
                ["bucket", "places", "text"],
            )
            chosen = np.flatnonzero(state & SORTED)
            bucket = _bucket(runs.anchors[chosen], buckets)
            chosen = chosen[np.argsort(bucket, kind="stable")]
            ends = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = chosen[ends[b] : ends[b + 1]]
                sizes = runs.last[own] - runs.first[own] + length
                at = np.arange(sizes.sum()) + np.repeat(runs.first[own] - np.cumsum(sizes) + sizes, sizes)
                places = np.stack([doc_ids[runs.doc[own]], start[own], sizes], 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int32()), pa.array([_binary(places)]), pa.array([_binary(data[at])])], ["bucket", "places", "text"]
                )

    def compare(table: pa.Table) -> pa.Table:
        begin_task()
        places = np.frombuffer(b"".join(table["places"].to_pylist()), np.int64).reshape(-1, 3)
        bucket, text = table["bucket"][0].as_py(), b"".join(table["text"].to_pylist())
        if bucket >= buckets:
            places = _equal_strings(np.frombuffer(text, np.uint64), places, length)
        elif bucket >= 0:
            places = repeated_spans(np.frombuffer(text, np.uint8), places, length)
        return pa.table({"doc_id": places[:, 0], "start": places[:, 1], "end": places[:, 2]})

    dealt = marked.mapInArrow(cut, "bucket int, places binary, text binary")
    return dealt.groupBy("bucket").applyInArrow(compare, "doc_id bigint, start bigint, end bigint")


def _joined_strings(doc_ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Rows of (document, start, end) for strings of `length` bytes, one for all that start in a row."""
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(doc_ids) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return np.stack([doc_ids[first], starts[first], starts[last] + length], 1)


def _equal_strings(strings: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Rows of (document, start, end) for the strings, given by hash, that occur more than once.

    `places` holds the (document, start, whether its slice has told all places already) of each.
    """
    order = np.argsort(strings)
    equal = strings[order][1:] == strings[order][:-1]
    found = places[order[(np.append(equal, False) | np.insert(equal, 0, False))]]
    found = found[found[:, 2] == 0]
    return np.stack([found[:, 0], found[:, 1], found[:, 1] + length], 1)


def repeated_spans(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """What is repeated among pieces of documents: rows of (document, start, end).

    `text` holds the pieces in a row, `places` the (document, start, size) of each.
    """
    ends = np.cumsum(places[:, 2])
    piece = np.repeat(np.arange(len(places)), places[:, 2])
    order = suffix_order(text.astype(np.int64) + 1, length)
    order = order[order + length <= ends[piece[order]]]  # suffixes that their piece ends too early start no string
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[text] * powers(BASE, len(text)))])
    prefix = (sums[order + length] - sums[order]) * powers(INVERSE, len(text) + 1)[order]
    equal = prefix[1:] == prefix[:-1]
    found = np.sort(order[np.append(equal, False) | np.insert(equal, 0, False)] if len(order) else order)
    if not found.size:
        return np.zeros((0, 3), np.int64)
    new = np.concatenate([[True], (np.diff(found) > 1) | (np.diff(piece[found]) > 0)])
    first, last = found[new], found[np.append(np.flatnonzero(new)[1:], len(found)) - 1]
    own = piece[first]
    shift = places[own, 1] - (ends - places[:, 2])[own]
    return np.stack([places[own, 0], first + shift, last + shift + length], 1)


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans without overlaps or touching ends."""
    found: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def remove_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of `length` bytes that also starts anywhere else in `docs`.

    Takes doc_id and text and judges the texts as given, as UTF-8 bytes. One row for each document that loses bytes:
    `kept`, its remaining bytes in a row (with `whole_characters`, without the rest of characters that a cut splits), and `spans`, what was removed, as maximal runs from `start` up to `end`.
    Other documents, null and short texts among them, give no row. Rows without doc_id are left out; so are
    extra columns. Rows that repeat a doc_id count as different texts but must hold the same one.
    """
    prune_joins(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    marks = _find_anchors(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("text", "state")).alias("marks"))
    marks = write_table(marks, "marks").where(F.size("marks") > 0)
    marked = write_table(docs.join(marks, "doc_id"), "marked-texts")
    spans = _sort_rest(marked, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches):
        for batch in by_size(batches, "text", SLICE):
            kept, removed = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, at, parts, spans = text.encode(), 0, [], _merged(spans)
                for start, end in [*spans, (len(data), 0)]:
                    part = data[at:start]
                    parts.append(part.decode(errors="ignore").encode() if whole_characters else part)
                    at = end
                kept.append(b"".join(parts))
                removed.append([{"start": a, "end": b} for a, b in spans])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, kind)], ["doc_id", "kept", "spans"])

    return marked.select("doc_id", "text").join(spans, "doc_id").mapInArrow(
        cut, "doc_id bigint, kept binary, spans array<struct<start: bigint, end: bigint>>"
    )
