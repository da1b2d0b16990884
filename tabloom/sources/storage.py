"""Shared storage utilities: fault-tolerant scratch tables, checkpoints and small-file I/O on Hadoop file systems."""

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stager = Callable[[DataFrame], DataFrame]

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value as a single line of JSON."""
    write_bytes(spark, path, f"{json.dumps(value)}\n".encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabloom-")
    return checkpoint_dir


def _scratch_root(spark: SparkSession) -> str:
    """Get or create this application's scratch root under the checkpoint directory. It is deleted on exit."""
    sc = spark.sparkContext
    cache_key = sc.applicationId, spark.conf.get(CHECKPOINT_SETTING, None)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            root = f"{get_checkpoint_dir(spark)}/tabloom-{uuid.uuid4().hex}"
            fs, hadoop_path = _resolve_hadoop_path(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(root)
            _scratch_roots[cache_key] = root
        return _scratch_roots[cache_key]


def scratch_dir(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_scratch_root(spark)}/{uuid.uuid4().hex}"


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table and read it back.

    Downstream reads benefit from column pruning, the data survives executor loss, and joins are planned with the
    table's actual size.
    """
    return _materialize(rows, scratch_dir(rows.sparkSession))


def clean_unused_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection so that Spark deletes unreferenced shuffle files.

    Spark only detects them after a GC, which it otherwise triggers every 30 minutes.
    """
    spark._jvm.System.gc()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path on shared storage and delete it recursively when the context exits."""
    path = scratch_dir(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like :func:`stage` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as staging_dir:
        yield lambda rows: _materialize(rows, f"{staging_dir}/{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of :func:`stage` to preserve partitioning and row order."""
    _scratch_root(rows.sparkSession)
    return rows.checkpoint()


class Checkpoint:
    """A :func:`checkpoint` for iterative jobs, which release each checkpoint once the next is written.

    Upstream shuffle files are cleaned up eagerly, stopping at any cached ancestor. Spark would otherwise keep them
    until its next full GC, letting them accumulate over many iterations.
    """

    def __init__(self, rows: DataFrame):
        self.rows = checkpoint(rows)
        self._own_folder = self.rows._jdf.logicalPlan().rdd().getCheckpointFile().get()
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)

    def release(self) -> None:
        """Delete the checkpoint files. The DataFrame cannot be read afterwards."""
        fs, hadoop_path = _resolve_hadoop_path(self.rows.sparkSession, self._own_folder)
        fs.delete(hadoop_path, True)


class CachedCheckpoint:
    """A cached :class:`Checkpoint` of a frequently scanned RDD. Partitions not in memory are read from its files."""

    def __init__(self, rdd: RDD):
        self.items = rdd.cache()
        self._spark = SparkSession.active()
        _scratch_root(self._spark)
        rdd.checkpoint()
        rdd._jrdd.count()
        self._own_folder = rdd.getCheckpointFile()

    def release(self) -> None:
        """Unpersist the RDD and delete the checkpoint files."""
        self.items.unpersist()
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._own_folder)
        fs.delete(hadoop_path, True)
