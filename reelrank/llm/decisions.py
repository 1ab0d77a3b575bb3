"""Apply decisions computed on narrow tables to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)

_COPIES_PER_BATCH = 4096


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join documents, nested in a ``row`` struct, to a narrow table with a unique ``key``.

    The struct prevents column name collisions. A shuffle hash join is used because the decisions
    are a small fraction of each partition, and sorting the texts would spill to disk.
    """
    nested_docs = docs.select(struct("*").alias("row"), key.alias("key"))
    return nested_docs.join(decisions.hint("shuffle_hash"), "key", how)


def resample_documents(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Resample each ``key`` from ``repeats`` input rows to ``copies`` output rows.

    If ``copies`` is divisible by ``repeats``, the rows are replicated equally. Otherwise one row,
    chosen by content hash, supplies all copies. ``decisions`` should be materialized.
    """
    selected = decisions.filter("copies > 0")
    is_divisible = expr("copies % repeats = 0")
    copy_idx = expr("explode(sequence(1, copies div repeats))")
    even = join_decisions(docs, key, selected.filter(is_divisible), "inner").select(
        "row", copy_idx
    )
    if selected.filter(~is_divisible).isEmpty():
        return even.select("row.*")
    uneven = join_decisions(docs, key, selected.filter(~is_divisible), "inner").groupBy(
        "key", "copies"
    )
    deduplicated = uneven.agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    return even.select("row.*").union(
        replicate_rows(deduplicated, "copies").select("row.*")
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times (must be positive), with a 0-based ``copy`` index.

    Rows with large counts are replicated in batches spread across tasks to avoid skew.
    """
    last_idx = col(count_col) - 1
    is_hot = col(count_col) > _COPIES_PER_BATCH
    starts = explode(sequence(lit(0), last_idx, lit(_COPIES_PER_BATCH)))
    # Without an explicit partition count, Spark would coalesce these few rows into one partition.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    skewed = (
        df.filter(is_hot)
        .withColumn("copy", starts)
        .repartition(parallelism, "copy", count_col)
    )
    batches = df.filter(~is_hot).withColumn("copy", lit(0)).union(skewed)
    copy_indices = sequence(
        "copy", least(col("copy") + _COPIES_PER_BATCH - 1, last_idx)
    )
    return batches.withColumn("copy", explode(copy_indices))
