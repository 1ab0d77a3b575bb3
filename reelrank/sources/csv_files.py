"""CSV helpers for line-by-line upload reads and lossless snapshots."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from reelrank.sources.filesystem import exists
from reelrank.sources.scratch import materialize, create_scratch_folder

_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.csv`` under a folder as rows of ``file_name``, ``line_no`` and ``raw_line``.

    Lines are numbered within each file split and offset by the line counts of the preceding
    splits, so a large file is never processed by a single task.
    """
    text_df = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter="*.csv")
    lines_df = materialize(
        text_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("raw_line"),
        ),
        "upload-lines",
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name", "split", (cumulative_lines - col("last_serial")).alias("shift")
        )
    )
    return lines_df.join(
        materialize(offsets_df, "upload-splits"), ["file_name", "split"]
    ).select("file_name", (col("serial") + col("shift")).alias("line_no"), "raw_line")


class CsvSnapshot:
    """A ``folder`` of plain CSV files that is overwritten on each write.

    Overwriting deletes files, so each snapshot gets a new, dedicated folder: under ``parent``
    if given, otherwise in scratch space.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        folder = (
            f"{parent}/snapshot-{uuid4().hex}"
            if parent
            else create_scratch_folder(spark, "snapshot")
        )
        self.folder = folder

    def write(self, df: DataFrame) -> None:
        """Overwrite the snapshot with ``df``."""
        df.write.mode("overwrite").options(**_LOSSLESS_CSV_OPTIONS).csv(self.folder)


def read_csv_snapshot(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a CSV snapshot, preserving nulls, empty strings and line breaks."""
    if not exists(spark, f"{folder}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished CSV snapshot")
    # Nulls are written as empty fields and empty strings as "". The reader distinguishes them only
    # if nullValue is non-empty, and a random sentinel cannot collide with a real value.
    reader = spark.read.schema(schema).options(
        **_LOSSLESS_CSV_OPTIONS, nullValue=uuid4().hex
    )
    return reader.csv(folder, multiLine=True, mode="FAILFAST")
