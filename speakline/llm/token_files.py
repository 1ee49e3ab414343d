"""Token-id files of independently compressed documents.

A file follows the public seekable layout of zstandard: one frame per document (its ids as
little-endian unsigned 32-bit integers), and at the end a skippable frame with the compressed size,
plain size and checksum of each frame. A further skippable frame before it lists the documents' ids.
Any zstandard tool can unpack a file; a reader that wants a few documents reads the two tables and
then only those documents' frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakline.llm.batches import binaries, by_size
from speakline.llm.packing import encoder, with_end
from speakline.session import configure, write_table

INDEX_MAGIC = 0x184D2A5D
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
NO_ID = np.iinfo(np.int64).min
"""Stands for a null doc_id in a file's list of documents."""

_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
MANIFEST = "file string, part int, n_docs bigint, n_ids bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes one file; it appears under its name only when it is complete."""

    def __init__(self, path: str):
        self.fs, self.path = _filesystem(path)
        self.unfinished = f"{self.path}.{uuid.uuid4().hex}.unfinished"
        self.out = self.fs.open_output_stream(self.unfinished)
        self.packer = zstandard.ZstdCompressor(level=1)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.out.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def close(self) -> None:
        index = np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = np.array([*self.entries, (8 + len(index), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], _ENTRY)
        footer = struct.pack("<IBI", len(table), WITH_CHECKSUMS, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_MAGIC, table.nbytes + len(footer)) + table.tobytes() + footer)
        self.out.close()
        self.fs.move(self.unfinished, self.path)


def read_token_file(path: str, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids of the file before it, its ids) of all documents in a file, or of those `wanted`.

    Only the tables and the frames asked for are read. A frame that doesn't match its checksum raises
    ValueError.
    """
    fs, name = _filesystem(path)
    with fs.open_input_file(name) as f:
        size = f.size()
        n, flags, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(f.read_at(n * _ENTRY.itemsize, size - 9 - n * _ENTRY.itemsize), _ENTRY)
        at = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
        before = np.concatenate([[0], np.cumsum(table["plain"], dtype=np.int64)]) // 4
        doc_ids = np.frombuffer(f.read_at(int(table["packed"][-1]) - 8, int(at[n - 1]) + 8), "<i8")
        rows = range(n - 1) if wanted is None else np.flatnonzero(np.isin(doc_ids, list(wanted)))
        unpacker = zstandard.ZstdDecompressor()
        for i in rows:
            packed = f.read_at(int(table["packed"][i]), int(at[i]))
            ids = unpacker.decompress(packed, max_output_size=int(table["plain"][i]) or 1)
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != table["checksum"][i]:
                raise ValueError(f"{path}: frame {i} is damaged")
            yield None if doc_ids[i] == NO_ID else int(doc_ids[i]), int(before[i]), ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode `docs` (doc_id, text) and write them in ascending doc_id order to files in `folder`.

    `folder` is one that all executors reach. Returns a row per file: its path, its place in the order,
    its documents and ids. A null text counts as empty, so its document is the end id alone; documents
    without doc_id come first; repeated rows are written as often as they occur. A task that runs again
    puts the same file in place of its earlier one.
    """
    configure(docs.sparkSession)
    _fs, _name = _filesystem(folder)
    _fs.create_dir(_name, recursive=True)

    def write(batches):
        part, writer, n_ids = TaskContext.get().partitionId(), None, 0
        path = f"{folder}/tokens-{part:06d}.zst"
        for batch in by_size(batches, "text", 1 << 20):
            writer = writer or TokenFileWriter(path)
            ids, counts = with_end(*encoder(tokenizer_file).encode(batch["text"].to_pylist()), end_id)
            data, ends = ids.tobytes(), 4 * np.cumsum(counts)
            for doc_id, end, count in zip(batch["doc_id"].to_pylist(), ends.tolist(), counts.tolist(), strict=True):
                writer.add(doc_id, data[end - 4 * count : end])
            n_ids += len(ids)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [path], "part": pa.array([part], pa.int32()), "n_docs": [len(writer.doc_ids)], "n_ids": [n_ids]}
            )

    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    return write_table(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files that `write_token_files` lists: doc_id, `start` (ids of all documents
    before it), `n_tokens` and `ids`."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def read(batches):
        for batch in batches:
            for path, base in zip(batch["file"].to_pylist(), batch["base"].to_pylist(), strict=True):
                found, size = [], 0
                for doc_id, start, ids in read_token_file(path):
                    found.append((doc_id, base + start, ids))
                    size += len(ids)
                    if size > 4 << 20:
                        yield _documents(found)
                        found, size = [], 0
                yield _documents(found)

    # A task per file: the number is given, since rows this small would be merged into one task.
    return placed.repartition(max(1, files.count()), "file").mapInArrow(read, DOCUMENTS)


def _documents(found: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    sizes = np.array([len(ids) for *_, ids in found], np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array([d for d, *_ in found], pa.int64()), pa.array([s for _, s, _ in found], pa.int64()),
         pa.array(sizes // 4), binaries(b"".join(ids for *_, ids in found), sizes)],
        ["doc_id", "start", "n_tokens", "ids"],
    )
