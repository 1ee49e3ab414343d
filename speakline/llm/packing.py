"""Concatenate-and-cut packing of tokenized documents into fixed-length training sequences.

All documents form one long row of ids, which is cut every `length` ids. Two passes place each id
without bringing the row together anywhere: the first encodes the documents and notes how many ids
each partition holds, prefix sums over those totals give every partition its place in the row, and
the second pass cuts each document at the window bounds it crosses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakline.llm.batches import binaries, by_size, joined, kept_in_stage
from speakline.llm.tokens import TextEncoder
from speakline.session import configure, write_table


def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for all tasks of a stage in a worker process."""
    return kept_in_stage(TextEncoder, tokenizer_file)


ENCODED = "doc_id bigint, ids binary, n_ids bigint, part int, before bigint"
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several documents in a row, `end_id` put after each document's own."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), counts + 1


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Each document's ids (little-endian unsigned 32-bit) with `end_id` after them, the partition that
    encoded it, and how many ids stand before it there. A null text counts as empty."""

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in by_size(batches, "text", 1 << 20):
            ids, counts = with_end(*encoder(tokenizer_file).encode(batch["text"].to_pylist()), end_id)
            ends = before + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], binaries(ids, 4 * counts), pa.array(counts),
                 pa.array(np.full(len(counts), part, np.int32)), pa.array(ends - counts)],
                ["doc_id", "ids", "n_ids", "part", "before"],
            )
            before = int(ends[-1])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, ENCODED)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every document of `docs` (doc_id, text; further columns are ignored) into sequences.

    One row per piece, the part of a document that lies in one sequence: `start` ids of the document
    come before it, it holds `length` ids (`ids`, little-endian unsigned 32-bit), and it begins at
    `offset` of sequence `sequence_id`. `doc_tokens` counts the document's ids with the end id. All
    sequences are full but the last. Null and empty texts give a piece of the end id alone; repeated rows
    are packed as often as they occur; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    configure(spark)
    encoded = write_table(encode_documents(docs, tokenizer_file, end_id), "encoded")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per partition of the first pass, whatever its documents hold: safe to broadcast.
    bases = (
        encoded.groupBy("part").agg(F.sum("n_ids").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    placed = encoded.join(F.broadcast(bases), "part").select("doc_id", "ids", "n_ids", (F.col("base") + F.col("before")).alias("at"))

    def cut(batches):
        for batch in by_size(batches, "ids"):
            at, counts = batch["at"].to_numpy(), batch["n_ids"].to_numpy()
            ids, _ = joined(batch["ids"])
            pieces = (at + counts - 1) // length - at // length + 1
            row = np.repeat(np.arange(batch.num_rows), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[row] // length + nth
            begins = np.maximum(at[row], sequence * length)
            sizes = np.minimum(at[row] + counts[row], (sequence + 1) * length) - begins
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(begins - at[row]), pa.array(sizes),
                 binaries(ids, 4 * sizes), pa.array(counts[row]), pa.array(sequence), pa.array(begins - sequence * length)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return placed.mapInArrow(cut, PIECES)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The ids of each sequence in order, from its pieces (at most one per id of a sequence)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return pieces.groupBy("sequence_id").agg(whole.alias("ids"))
