"""Joins between a large, possibly skewed DataFrame and a table with one row per join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.key_filter import prefilter_by_keys
from reelrank.sources.scratch import materialize


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate that grows with the input, such as one row per user.

    An aggregate joined on its grouping key keeps its partitioning, which prevents adaptive query
    execution (AQE) from splitting skewed partitions. Rebalancing adds a shuffle that allows it.
    """
    return df.join(aggregate.hint("rebalance"), key, how)


def join_materialized(
    df: DataFrame, aggregate: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Materialize and join an aggregate that is usually small, such as one row per movie.

    Spark estimates an aggregate to be as large as its input and would plan a shuffle join.
    Materializing gives it accurate size statistics, so Spark can broadcast it if it is small
    enough, and otherwise split the skewed partitions of ``df``.
    """
    return df.join(materialize(aggregate, "lookup"), key, how)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on all columns of ``keys``, prefiltering to shuffle fewer wide rows."""
    return prefilter_by_keys(df, keys).join(keys, keys.columns, "semi")
