"""Utilities for small files and scratch space on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CHECKPOINT_FOLDER_LOCK = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the paths from the JVM as one string, since a stream's folders can hold many thousands.
    statuses = file_system.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def get_folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of ``path`` if it is a folder, else of its nearest existing ancestor."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    while hadoop_path.depth() and not file_system.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.depth()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting: its one machine is the whole cluster.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='regulars-')}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, to be deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/regulars-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return f"{folder}/data"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    The table survives executor loss and, unlike an RDD checkpoint, supports column pruning and
    gives the planner accurate size statistics.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` variant whose tables are deleted when the context exits."""
    folder = new_scratch_path(spark)
    try:
        yield lambda df: _write_and_reload(df, f"{folder}/{uuid4().hex}")
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def make_rolling_materializer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`materialize` variant for loops that retains only the latest table.

    The previous table is deleted only after the new one is written, so each iteration can read
    the previous result. At most two tables are stored, regardless of the number of iterations.
    """
    folder, counter = new_scratch_path(spark), count()

    def materialize_next(df: DataFrame) -> DataFrame:
        iteration = next(counter)
        materialized_df = _write_and_reload(df, f"{folder}/{iteration}")
        if iteration:
            file_system, hadoop_path = _resolve_hadoop_path(
                spark, f"{folder}/{iteration - 1}"
            )
            file_system.delete(hadoop_path, True)
        return materialized_df

    return materialize_next


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and row order."""
    spark = df.sparkSession
    with _CHECKPOINT_FOLDER_LOCK:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(new_scratch_path(spark))
    return df.checkpoint()


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
