"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "speakline") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


PARTITION_BYTES = 8 << 20
"""Stored input behind one partition of a shuffle. Rows of words take ten times as much in memory and more, and a task has to sort them there."""

OPEN_BYTES = 128 << 10
"""What opening a file counts for when files are dealt to tasks. Folders hold a file per recording, mostly small ones, and a task takes many of them."""

BATCH_BYTES = 4 << 20
"""Rows handed to a Python worker at a time, whatever their number: texts and documents can be long."""

COMPRESSION = "zstd"
"""Of stored stages. They are written once and read a few times, so smaller files are worth more than faster ones."""

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (Arrow UDFs and the
    file writer run there).

    In local mode the package is zipped once per application and added with
    `addPyFile`. On a cluster it is deployed with the job instead
    (`--py-files speakline.zip` or an installed wheel), so nothing is staged in
    a machine-local folder.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="speakline-pkg-")
    archive = os.path.join(folder, "speakline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, dirs, files in os.walk(package):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def configure(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC timestamps, adaptive execution, JSON objects
    that repeat a key, and the package on the executors."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    ship_package(spark)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions that a shuffle begins with."""
    fixed = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or fixed)


def size_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Let the number of partitions grow with the input, so that tasks sort in memory and don't spill.

    Adaptive execution joins partitions that turn out small, up to PARTITION_BYTES. Stored tables are read in pieces of the same order.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", max(least, -(-stored_bytes // PARTITION_BYTES)))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_BYTES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2 * PARTITION_BYTES)
    spark.conf.set("spark.sql.files.openCostInBytes", OPEN_BYTES)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streams, such as every id seen so far, in RocksDB, unless the session names another store."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    A cluster names a folder every executor can reach. Only a local session with
    no such setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="speakline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's written tables under the checkpoint root."""
    return f"{checkpoint_root(spark)}/speakline/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, root: str, name: str) -> str:
    """The stable folder where a job writes its output `name` for the archive at `root`.

    Unlike `work_dir`, the same archive always gets the same folder, so a
    re-run overwrites its earlier output instead of adding a copy.
    """
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/speakline/outputs/{digest}/{name}"


def write_table(df: DataFrame, name: str, partitions: int | None = None) -> DataFrame:
    """Write `df` as Parquet under the checkpoint root and read it back.

    This cuts the lineage: later stages read the stored rows instead of
    recomputing them, and a lost executor costs a re-read, not a re-run.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    if partitions is not None:
        df = df.repartition(partitions)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


def deal(df: DataFrame, columns: list[str]) -> DataFrame:
    """`df` dealt by `columns` into as many partitions as a shuffle begins with."""
    return df.repartition(shuffle_partitions(df.sparkSession), *columns)


def write_bucketed(df: DataFrame, name: str, columns: list[str], finish: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> DataFrame:
    """Like `write_table`, in as many buckets of `columns` as a shuffle has partitions.

    Joins, groupings and windows on these columns then read the stored rows without another shuffle. `finish` is applied
    to the dealt rows before they are written, so whatever it groups by the columns doesn't shuffle either. Spark keeps
    buckets for tables of the catalog only, so the rows are one for as long as it takes to open them.
    """
    return keep_buckets(finish(deal(df, columns)), name, columns)


def keep_buckets(dealt: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """`write_bucketed` for rows that lie in their buckets already, because they come from a table stored so."""
    spark = dealt.sparkSession
    path = work_dir(spark, name)
    table = f"speakline_{name}_{uuid.uuid4().hex}"
    dealt.write.bucketBy(shuffle_partitions(spark), *columns).options(path=path, compression=COMPRESSION).saveAsTable(table, format="parquet")
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay where they are
    return stored


def local_path(path: str) -> str:
    """A plain file-system path for a `file:` URI or bare path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
