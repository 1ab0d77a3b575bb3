"""Size and skew statistics for ratings, which operators use to partition their work."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, lit

from reelrank.functions.shards import shard
from reelrank.limits import Limits, parts_needed
from reelrank.session import overridden
from reelrank.sources.scratch import materialize

# Minimum number of ratings that justifies the overhead of a separate task.
_MIN_TASK_RATINGS = 100_000


class RatingSizes(NamedTuple):
    """Counts of ratings, users and movies in a dataset.

    Attributes:
        split_users: Number of hot users, i.e. those with more than ``Limits.hot_ratings`` ratings.
    """

    ratings: int
    users: int
    movies: int
    split_users: int

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingSizes:
        """Compute the counts for ``ratings`` in a single pass."""
        hot_user_threshold = Limits.of(ratings.sparkSession).hot_ratings
        sizes = count_ratings_by_side(ratings).selectExpr(
            "coalesce(sum(rating_count) div 2, 0)",
            "count_if(side = 'user')",
            "count_if(side = 'movie')",
            f"count_if(side = 'user' AND rating_count > {hot_user_threshold})",
        )
        return cls(*sizes.first())


def count_ratings_by_side(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count`` per ``side`` ('user' or 'movie') and ``id`` in a single pass."""
    unpivoted_ids = ratings.selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (side, id)"
    )
    return unpivoted_ids.groupBy("side", "id").agg(count("*").alias("rating_count"))


def estimate_num_blocks(
    spark: SparkSession, num_ratings: int, num_cores: int | None = None
) -> int:
    """Estimate how many blocks are needed for each to fit in a task and to keep the cores busy."""
    num_cores = num_cores or spark.sparkContext.defaultParallelism
    parallelism = min(num_cores, parts_needed(num_ratings, _MIN_TASK_RATINGS))
    return max(
        2, parallelism, parts_needed(num_ratings, Limits.of(spark).block_ratings)
    )


def materialize_aggregate(
    aggregate: DataFrame, num_input_rows: int, label: str
) -> DataFrame:
    """Materialize an aggregate using about ``Limits.aggregate_rows`` input rows per task.

    Spark sizes tasks by compressed bytes, but with nearly as many groups as rows a task's hash
    table is many times larger. A scan cannot be split more finely than a Parquet row group.
    """
    spark = aggregate.sparkSession
    num_partitions = parts_needed(num_input_rows, Limits.of(spark).aggregate_rows)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    conf_overrides = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, conf_overrides):
        return materialize(aggregate, label)


def with_user_salt(ratings: DataFrame, sizes: RatingSizes) -> DataFrame:
    """Add a salt column, ``part``, that splits hot users' ratings into groups of bounded size.

    The salt is null for all other users. Grouping by user and ``part`` never yields a large group.
    """
    if not sizes.split_users:
        return ratings.withColumn("part", lit(None).cast("int"))
    num_salts = ceil(count("*") / Limits.of(ratings.sparkSession).hot_ratings)
    hot_users = (
        ratings.groupBy("user_id").agg(num_salts.alias("parts")).filter("parts > 1")
    )
    return (
        ratings.join(materialize(hot_users, "split-users"), "user_id", "left")
        .withColumn("part", shard("movie_id", col("parts")))
        .drop("parts")
    )
