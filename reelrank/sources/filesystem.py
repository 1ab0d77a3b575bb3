"""File operations via the Hadoop FileSystem API, so they work on any location Spark can read."""

from __future__ import annotations

from collections.abc import Container
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def list_matching_names(
    spark: SparkSession, parent: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted names of the direct children of ``parent`` that match a glob pattern."""
    filesystem, glob_path = resolve_path(spark, f"{parent}/{pattern}")
    return sorted(
        status.getPath().getName() for status in filesystem.globStatus(glob_path) or []
    )


def list_committed_folders(
    spark: SparkSession, parent: str, known_committed: Container[str] = ()
) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that have a ``_SUCCESS`` marker."""
    names = list_matching_names(spark, parent)
    return [
        name
        for name in names
        if name in known_committed or exists(spark, f"{parent}/{name}/_SUCCESS")
    ]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file via a temp file and rename, so a crash never leaves it partial."""
    filesystem, path = resolve_path(spark, location)
    _, temp_path = resolve_path(spark, f"{path.getParent()}/_draft-{uuid4().hex}")
    stream = filesystem.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(temp_path, path, rename_options)
