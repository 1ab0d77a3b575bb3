"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.limits import Limits
from reelrank.sources.csv_files import read_upload_folder
from reelrank.sources.filesystem import exists
from reelrank.sources.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from one folder, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files with a header row, using the schema of the input table ``name``.

    Columns are matched by position, not by header name. A value of the wrong type becomes
    null, and the load jobs then count the row as invalid.
    """
    return spark.read.schema(INPUT_SCHEMAS[name]).csv(path, header=True, escape='"')


def input_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``read_csv_or_parquet`` would find the table."""
    return any(
        exists(spark, f"{folder}/{name}.{extension}")
        for extension in ("csv", "parquet")
    )


def read_csv_or_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.csv`` if it exists in the folder, otherwise ``<name>.parquet``."""
    csv_path = f"{folder}/{name}.csv"
    if exists(spark, csv_path):
        return read_csv_table(spark, csv_path, name)
    return read_table(spark, folder, name)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV lines from ``uploads/`` if it exists, otherwise from the ``upload_lines`` table."""
    uploads_folder = f"{folder}/uploads"
    if exists(spark, uploads_folder):
        return read_upload_folder(spark, uploads_folder)
    return read_table(spark, folder, "upload_lines")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, including files that arrive later.

    Micro-batches are limited by ``files_per_batch`` if set, otherwise by ``Limits.batch_bytes``.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", Limits.of(spark).batch_bytes)
    # The file source rejects the plain path of a single file, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
