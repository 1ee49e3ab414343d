"""The speech archive: the raw tables every job reads.

An `Archive` is a set of DataFrames, one per table. `Archive.load` reads a folder
holding one Parquet dataset per table (`<root>/<name>.parquet`); tests build one
from small in-memory frames with `Archive.of`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from speakline.sources import schemas

def snapshot(root: str) -> tuple:
    """(path, size, modification time) of every file under `root`, sorted.

    Two equal snapshots mean the archive has not changed, so stage tables
    built from it can be reused.
    """
    from pyarrow import fs

    if "://" in root:
        filesystem, base = fs.FileSystem.from_uri(root)
    else:
        filesystem, base = fs.LocalFileSystem(), root[len("file:"):] if root.startswith("file:") else root
    infos = filesystem.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
    return tuple(sorted((i.path, i.size, i.mtime_ns) for i in infos if i.type == fs.FileType.File))


TABLES = (
    "recordings",
    "model_runs",
    "probe_results",
    "transcript_segments",
    "transcript_docs",
    "turn_lines",
    "render_requests",
)


@dataclass
class Archive:
    spark: SparkSession
    frames: dict[str, DataFrame] = field(default_factory=dict)
    root: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Archive":
        """Tables are read lazily from `<root>/<name>.parquet`."""
        return cls(spark=spark, root=root.rstrip("/"))

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Archive":
        """An archive from given frames; missing tables are empty."""
        return cls(spark=spark, frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is not None:
                self.frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
            else:
                self.frames[name] = self.spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> "Archive":
        """A copy of this archive with some tables swapped, e.g. filtered to a time window."""
        merged = {name: self.table(name) for name in TABLES}
        merged.update(frames)
        return Archive(spark=self.spark, frames=merged, root=None)

    @property
    def recordings(self) -> DataFrame:
        return self.table("recordings")

    @property
    def model_runs(self) -> DataFrame:
        return self.table("model_runs")

    @property
    def probe_results(self) -> DataFrame:
        return self.table("probe_results")

    @property
    def transcript_segments(self) -> DataFrame:
        return self.table("transcript_segments")

    @property
    def transcript_docs(self) -> DataFrame:
        return self.table("transcript_docs")

    @property
    def turn_lines(self) -> DataFrame:
        return self.table("turn_lines")

    @property
    def render_requests(self) -> DataFrame:
        return self.table("render_requests")
