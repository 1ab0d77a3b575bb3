"""Ranks and running totals that stay distributed even when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelrank.sources.scratch import materialize

LIST_LENGTH = 10


def check_list_length(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is less than 1."""
    if k < 1:
        raise ValueError(f"The list length must be at least 1, not {k}")


def top_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit map-side, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based global row number as ``position``, without a single-partition sort.

    Rows are numbered within each range partition. Only one summary row per partition is collected
    to the driver to compute the offsets.
    """
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        ),
        "positions",
    )
    partition_stats = (
        partitioned.groupBy("range_no").agg(count("*"), F.max("serial")).collect()
    )
    offsets = [0] * (max(partition_stats, default=[0])[0] + 1)
    cumulative_count = 0
    for partition_id, row_count, max_serial in sorted(partition_stats):
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_serial
    return partitioned.select(
        *df.columns, (col("serial") + _lookup_by_partition(offsets)).alias("position")
    )


def with_running_total(
    df: DataFrame, value_column: str, *order_by: Column | str
) -> DataFrame:
    """Add the inclusive cumulative sum of an integer column as ``running``.

    Rows that tie in the sort order get the same sum. Each window covers only one range partition.
    """
    with_partition_id = df.repartitionByRange(*order_by).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = materialize(with_partition_id, "ranges")
    totals = dict(partitioned.groupBy("range_no").agg(F.sum(value_column)).collect())
    prior_totals = (
        totals.get(partition_id) or 0 for partition_id in range(max(totals, default=0))
    )
    local_sum = F.sum(value_column).over(
        Window.partitionBy("range_no").orderBy(*order_by)
    )
    running_total = local_sum + _lookup_by_partition(
        accumulate(prior_totals, initial=0)
    )
    return partitioned.select(*df.columns, running_total.alias("running"))


def _lookup_by_partition(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[range_no]")
