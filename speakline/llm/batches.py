"""Helpers for the Arrow batches that Spark hands to Python tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import SparkSession

from speakline.session import configure

SLICE_BYTES = 4 << 20

_KEPT: dict[Callable[..., Any], dict[tuple, Any]] = {}
_STAGE = -1


def begin_task() -> None:
    """Give back the memory that this worker process took for the tasks of other stages.

    Worker processes outlive stages, so what they keep would otherwise add up over a job's stages.
    """
    global _STAGE
    task = TaskContext.get()
    stage = task.stageId() if task else -1
    if stage == _STAGE:
        return
    _STAGE = stage
    _KEPT.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc holds on to freed memory until told
    if trim:
        trim(0)


def kept_in_stage(make: Callable[..., Any], *args: Any) -> Any:
    """`make(*args)`, made once for all tasks of a stage that a worker process runs."""
    begin_task()
    kept = _KEPT.setdefault(make, {})
    if args not in kept:
        kept[args] = make(*args)
    return kept[args]


def by_size(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices whose values of `column` hold at most `most` bytes, or one row if it alone holds more."""
    begin_task()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(first, last - first)
            first = last


def binaries(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """A binary column whose values are consecutive parts of `data`, `sizes` bytes each."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes of a string or binary column in a row, the bounds of its values); null has none."""
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def prune_joins(spark: SparkSession) -> None:
    """Prepare a session for jobs that fetch the texts of some documents.

    Where the wanted ids are few enough, Spark then drops other texts by a Bloom filter as it reads them,
    before the shuffle of the join.
    """
    configure(spark)
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "32m")
