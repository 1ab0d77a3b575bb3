"""Plans that delete data from the store once its retention period has expired."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from reelrank.jobs import erasure
from reelrank.operators.ratings import build_keyed_ratings, filter_valid_ratings
from reelrank.plans.inputs import store_with
from reelrank.sources.inputs import read_tables
from reelrank.sources.models import load_model

ACTIVE_SINCE = int(datetime(2022, 1, 1, tzinfo=UTC).timestamp())


def erase_inactive_users(
    spark: SparkSession, data_dir: str, active_since: int = ACTIVE_SINCE
) -> DataFrame:
    """Erase users with no recent rating and return row counts and control totals per table."""
    store = store_with(spark, data_dir, movies=True, predictions=True, model=True)
    valid_ratings = filter_valid_ratings(
        *read_tables(spark, data_dir, "ratings", "rating_feed")
    )
    store.ratings.replace(build_keyed_ratings(valid_ratings))
    affected_counts = erasure.erase_inactive_users(store, active_since).affected
    user_factors = load_model(spark, store.model_folder).users
    audit_specs = {
        "ratings": (store.ratings.read(), "rating"),
        "predictions": (store.predictions.read(), "array_size(movie_ids)"),
        "user_vectors": (
            user_factors,
            "aggregate(features, 0D, (total, entry) -> total + entry)",
        ),
        "movies": (store.movies.read(), "avg_rating"),
    }
    summaries = (
        df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("rows_left"),
            lit(affected_counts[table_name]).cast("long").alias("rows_affected"),
            expr(f"double(coalesce(sum({control_expr}), 0)) AS control_sum"),
        )
        for table_name, (df, control_expr) in audit_specs.items()
    )
    return reduce(DataFrame.union, summaries)
