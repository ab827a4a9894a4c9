"""Spark runtime utilities: session setup, shared storage, and shipping this package to workers."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
}
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 3 << 20

_batch_size_lock = threading.RLock()
_setup_lock = threading.RLock()
_shipped_to: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the recommended settings. Jobs also accept a custom session."""
    builder = SparkSession.builder.appName("riskloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as it does.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder the cluster shares"
                )
            shared_dir = tempfile.mkdtemp(prefix="riskloom-")
            fs, hadoop_path = files.resolve_hadoop_path(spark, shared_dir)
            fs.deleteOnExit(hadoop_path)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/riskloom/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it recursively when the block exits."""
    path = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class ScratchTable:
    """A temporary Parquet copy of a DataFrame in shared storage, for jobs that read it repeatedly.

    Unlike a checkpoint, it is compressed and supports column pruning. It is deleted by `drop`, at
    the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, df: DataFrame, partition_by: Sequence[str] = ()):
        spark = df.sparkSession
        path = new_scratch_path(spark, "scratch")
        df.write.partitionBy(*partition_by).parquet(path)
        self._file_system, self._folder = files.resolve_hadoop_path(spark, path)
        self._file_system.deleteOnExit(self._folder)
        self.rows = spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        self._file_system.delete(self._folder, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.drop()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising rather than truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to a few MB for queries started in this block.

    A worker holds two batches at a time, which would otherwise dominate its memory for matrix rows.
    The previous setting is restored on exit; a lock serializes threads to make that safe.
    """
    with _batch_size_lock:
        previous = spark.conf.get(ARROW_BYTES_SETTING)
        spark.conf.set(ARROW_BYTES_SETTING, SMALL_BATCH_BYTES)
        try:
            yield
        finally:
            spark.conf.set(ARROW_BYTES_SETTING, previous)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    sc = spark.sparkContext
    package = Path(__file__).parent
    with _setup_lock:
        # A package that is not a directory was imported from an archive passed to spark-submit.
        if sc.applicationId in _shipped_to or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'package')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
        sc.addPyFile(fs.makeQualified(hadoop_path).toString())
        _shipped_to.add(sc.applicationId)
