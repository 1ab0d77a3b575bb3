"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size
statistics, so later joins broadcast it only if it really is small. All data is written to randomly
named folders that this module creates, and only those folders are ever deleted.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import overridden
from reelrank.sources.filesystem import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_conf_override_lock = Lock()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing scope or the application exits."""
    folder = f"{_get_scratch_root(spark)}/reelrank-{label}-{uuid4().hex}"
    filesystem, path = resolve_path(spark, folder)
    filesystem.mkdirs(path)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        filesystem.deleteOnExit(path)
    else:
        tracked_folders.append(folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and return a scan of the output."""
    return materialize_result(df.sparkSession, lambda: df, label)


def materialize_result(
    spark: SparkSession, work: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``work``, then delete the scratch tables that ``work`` created."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(spark):
        df = work()
        with _shuffle_cleanup_enabled(spark):
            df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_partitions(
    df: DataFrame, partition_column: str, values: Sequence[str], label: str
) -> list[DataFrame]:
    """Materialize ``df`` as one table per partition value, each with its own size statistics."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    partition_paths = [f"{folder}/{partition_column}={value}" for value in values]
    for partition_path in partition_paths:
        filesystem, path = resolve_path(spark, partition_path)
        filesystem.mkdirs(path)
    with _shuffle_cleanup_enabled(spark):
        df.write.mode("append").partitionBy(partition_column).parquet(folder)
    return [
        spark.read.schema(df.drop(partition_column).schema).parquet(partition_path)
        for partition_path in partition_paths
    ]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Use this when results are written to a store, as in one micro-batch of a long-running stream.
    """
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            filesystem, path = resolve_path(spark, folder)
            filesystem.delete(path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, since a materialized table's shuffle output is never reused.

    Only one thread at a time overrides the setting; otherwise a second thread could mistake the
    override for the original value and restore it.
    """
    with ExitStack() as stack:
        if _conf_override_lock.acquire(blocking=False):
            stack.callback(_conf_override_lock.release)
            stack.enter_context(overridden(spark, _SHUFFLE_CLEANUP_CONF))
        yield


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
    return sc.getCheckpointDir()
