"""Validate and deduplicate raw ratings, and report on the dropped rows.

A user may rate a movie many times and rows may be delivered twice. The *current* rating of a
user-movie pair is its valid row with the latest ``rated_at``, with ties broken by highest rating.
This rule is independent of arrival order, so loads, merges and streams give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from reelrank.functions.aggregates import latest_submission
from reelrank.functions.ratings import (
    RATING_KEY_COLUMNS,
    RATING_FIELDS,
    is_valid_rating,
    is_in_rating_range,
    rating_id,
)
from reelrank.operators.joins import join_aggregate
from reelrank.operators.sizes import materialize_aggregate


def filter_valid_ratings(*tables: DataFrame) -> DataFrame:
    """Union one or more tables and return the four rating fields of the valid rows."""
    ratings = reduce(
        DataFrame.unionByName, (table.select(RATING_FIELDS) for table in tables)
    )
    return ratings.filter(is_valid_rating())


def latest_ratings(rows: DataFrame, *per: str) -> DataFrame:
    """Deduplicate valid ratings to the latest row per user, movie and any ``per`` columns.

    All columns are preserved. Among duplicates of the latest rating, the first received is kept.
    This uses an aggregate rather than a window, so duplicates are reduced before the shuffle.
    """
    group_keys = [*RATING_KEY_COLUMNS, *per]
    extra_columns = [
        name for name in rows.columns if name not in (*RATING_FIELDS, *per)
    ]
    if extra_columns:
        tiebreakers = (
            [-unix_micros("received_at")] if "received_at" in extra_columns else []
        )
        latest = F.max(struct("rated_at", "rating", *tiebreakers, *extra_columns))
    else:
        latest = latest_submission()
    columns = [
        name if name in group_keys else f"winner.{name}" for name in rows.columns
    ]
    return rows.groupBy(group_keys).agg(latest.alias("winner")).select(columns)


def get_latest_ratings(*tables: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie across all tables."""
    return latest_ratings(filter_valid_ratings(*tables))


def build_keyed_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return current ratings in the store's schema, with their ``id`` and any extra columns."""
    return latest_ratings(raw_ratings.filter(is_valid_rating())).select(
        rating_id().alias("id"), "*"
    )


def get_rating_changes(rows: DataFrame, period_column: str) -> DataFrame:
    """Return the ratings that became current in each period, with their ``previous_rating``.

    ``rows`` must be valid ratings that include ``period_column``; null periods sort first.
    The window processes one row per pair and period, however often the pair was rated.
    """
    version = struct("rated_at", "rating")
    prior_window = (
        Window.partitionBy(RATING_KEY_COLUMNS)
        .orderBy(period_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_ratings(rows, period_column)
        .withColumn("previous", F.max(version).over(prior_window))
        .filter(col("previous").isNull() | (version > col("previous")))
        .select(*rows.columns, col("previous.rating").alias("previous_rating"))
    )


def get_changes_against_stored(
    stored: DataFrame, incoming: DataFrame, period_column: str
) -> DataFrame:
    """Apply ``get_rating_changes`` to valid ``incoming`` rows, with ``stored`` as the baseline."""
    history = incoming.unionByName(
        stored.select(RATING_FIELDS), allowMissingColumns=True
    )
    return get_rating_changes(history, period_column).filter(
        col(period_column).isNotNull()
    )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each rating ``after`` a merge as 'inserted', 'updated' or 'unchanged'."""
    outcome = (
        when(isnull("previous_rating"), "inserted")
        .when(col("previous_rating") != col("rating"), "updated")
        .otherwise("unchanged")
    )
    previous = before.selectExpr(*RATING_KEY_COLUMNS, "rating AS previous_rating")
    return after.join(previous, RATING_KEY_COLUMNS, "left").select(
        *after.columns, outcome.alias("outcome")
    )


def count_rows_by_outcome(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count each source's rows by outcome: a validation error, 'repeat', 'superseded' or 'kept'."""
    validation_error = (
        when(isnull("user_id"), "missing_user")
        .when(isnull("movie_id"), "missing_movie")
        .when(isnull("rating"), "missing_rating")
        .when(isnull("rated_at"), "missing_time")
        .when(~is_in_rating_range(col("rating")), "bad_rating")
    )
    labelled_tables = (
        table.select(
            lit(name).alias("source"), validation_error.alias("defect"), *RATING_FIELDS
        )
        for name, table in sources.items()
    )
    ratings = reduce(DataFrame.unionByName, labelled_tables)
    totals = (
        ratings.groupBy("source", "defect", *RATING_KEY_COLUMNS)
        .agg(
            count("*").alias("rows"),
            count_distinct("rated_at", "rating").alias("versions"),
        )
        .groupBy("source", "defect")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("versions").alias("versions"),
            count("*").alias("pairs"),
        )
    )
    outcome_counts = expr("""if(defect IS NULL,
              map('repeat', rows - versions, 'superseded', versions - pairs, 'kept', pairs),
              map(defect, rows))""")
    source_row_count = F.sum("row_count").over(Window.partitionBy("source"))
    return (
        materialize_aggregate(totals, ratings.count(), "row-totals")
        .select("source", explode(outcome_counts).alias("outcome", "row_count"))
        .filter("row_count > 0")
        .withColumn("share", col("row_count") / source_row_count)
    )


def find_key_conflicts(raw_ratings: DataFrame) -> DataFrame:
    """Return user-movie pairs with conflicting ratings, and their first and latest submissions."""
    submission = struct("rated_at", "rating")
    valid_ratings = filter_valid_ratings(raw_ratings)
    conflicting_keys = (
        valid_ratings.groupBy(RATING_KEY_COLUMNS)
        .agg((F.min("rating") < F.max("rating")).alias("conflicting"))
        .filter("conflicting")
    )
    return (
        join_aggregate(
            valid_ratings,
            conflicting_keys.select(RATING_KEY_COLUMNS),
            RATING_KEY_COLUMNS,
        )
        .select(rating_id().alias("id"), "rating", "rated_at")
        .distinct()
        .groupBy("id")
        .agg(
            count_distinct("rating").alias("distinct_ratings"),
            count("*").alias("submissions"),
            F.min(submission)["rating"].alias("first_rating"),
            F.min("rated_at").alias("first_at"),
            F.max(submission)["rating"].alias("kept_rating"),
            F.max("rated_at").alias("kept_at"),
        )
    )
