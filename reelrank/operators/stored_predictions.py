"""Operators for stored prediction lists: ``id`` plus parallel ``movie_ids`` and ``predicted_ratings``.

Arrays from earlier runs may be null, differ in length, or hold unrounded scores or duplicate movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_prepend,
    avg,
    col,
    count,
    expr,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reelrank.functions.ratings import (
    RATING_KEY_COLUMNS,
    id_as_long,
    id_as_string,
    is_number,
    is_in_rating_range,
    round_to_one_decimal,
    shown_rating,
)
from reelrank.functions.vectors import dot
from reelrank.model import FactorModel, vector_length
from reelrank.operators.averages import movie_averages
from reelrank.operators.joins import join_materialized
from reelrank.sources.scratch import materialize

# Zip the two arrays, padding the shorter one with nulls.
_ENTRIES_EXPR = """CAST(
    arrays_zip(coalesce(movie_ids, array()), coalesce(predicted_ratings, array()))
    AS array<struct<movie_id: bigint, score: double>>)"""
_INDEXED_ENTRIES_TYPE = "array<struct<movie_id: bigint, at: int, score: double>>"


def explode_lists(prediction_lists: DataFrame) -> DataFrame:
    """Explode lists into one row per entry: ``id``, 1-based ``place``, ``movie_id``, raw ``score``."""
    exploded = prediction_lists.selectExpr(
        "id", f"posexplode({_ENTRIES_EXPR}) AS (index, entry)"
    )
    return exploded.selectExpr("id", "index + 1 AS place", "entry.*")


def repair_lists(prediction_lists: DataFrame) -> DataFrame:
    """Drop invalid and duplicate entries, preserving order, and round and clamp the scores.

    ``dropped`` counts the removed entries and ``clamped`` the scores clamped to the rating range.
    Each list is repaired within its row, so no shuffle is needed.
    """
    valid_entries = F.filter(
        "entries", lambda entry: entry.movie_id.isNotNull() & is_number(entry.score)
    )
    has_duplicates = size(array_distinct("usable.movie_id")) < size("usable")
    deduplicated = when(has_duplicates, _deduplicate_entries("usable")).otherwise(
        col("usable")
    )
    out_of_range = F.filter(
        "kept.score", lambda score: ~is_in_rating_range(round_to_one_decimal(score))
    )
    return (
        prediction_lists.selectExpr("id", f"{_ENTRIES_EXPR} AS entries")
        .select("id", size("entries").alias("positions"), valid_entries.alias("usable"))
        .select("id", "positions", deduplicated.alias("kept"))
        .select(
            "id",
            col("kept.movie_id").alias("movie_ids"),
            transform("kept.score", shown_rating).alias("predicted_ratings"),
            expr("positions - size(kept) AS dropped"),
            size(out_of_range).alias("clamped"),
        )
    )


def compute_drift(prediction_lists: DataFrame, model: FactorModel) -> DataFrame:
    """Compute the drift in displayed ratings between stored lists and a model, per user in both."""
    user_factors = model.users.selectExpr("user_id", "features AS user_vector")
    matched_lists = prediction_lists.join(
        user_factors, id_as_string("user_id") == col("id")
    )
    new_score = dot("user_vector", "features", vector_length(model.movies))
    abs_change = F.abs(shown_rating(col("new_score")) - shown_rating(col("score")))
    return (
        matched_lists.selectExpr("id", "user_vector", f"inline_outer({_ENTRIES_EXPR})")
        .join(model.movies.select("movie_id", "features"), "movie_id", "left")
        .select("id", "score", new_score.alias("new_score"))
        .select("id", round_to_one_decimal(abs_change).alias("change"))
        .groupBy("id")
        .agg(
            expr("int(count(change)) AS compared"),
            expr("int(count_if(change > 0)) AS changed"),
            avg("change").alias("mean_change"),
            F.max("change").alias("max_change"),
        )
    )


def compute_staleness(
    prediction_lists: DataFrame, valid_ratings: DataFrame
) -> DataFrame:
    """Compare the stored list with the set of all rated movies, per user with ratings or a list."""
    rated_movies = materialize(
        valid_ratings.selectExpr("movie_id", "true AS is_rated").distinct(), "rated"
    )
    entries = prediction_lists.selectExpr(
        "id", "explode_outer(array_distinct(movie_ids)) AS movie_id"
    )
    flagged_entries = entries.join(rated_movies, "movie_id", "left").withColumn(
        "has_list", lit(True)
    )
    active_users = valid_ratings.select("user_id").distinct()
    counts = (
        active_users.select(
            id_as_string("user_id").alias("id"), lit(True).alias("is_active")
        )
        .unionByName(flagged_entries, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("has_list").alias("has_list"),
            F.max("is_active").alias("is_active"),
            count("is_rated").alias("covered"),
            (count("movie_id") - count("is_rated")).alias("obsolete_movies"),
        )
        .withColumn("missing_movies", rated_movies.count() - col("covered"))
    )
    status = (
        when(isnull("has_list"), "no_list")
        .when(isnull("is_active"), "no_ratings")
        .when(expr("missing_movies > 0 OR obsolete_movies > 0"), "outdated")
        .otherwise("complete")
    )
    return counts.select(
        "id", status.alias("status"), "missing_movies", "obsolete_movies"
    )


def build_movie_details(
    prediction_lists: DataFrame, movies: DataFrame, latest_ratings: DataFrame
) -> DataFrame:
    """Join predictions for stored movies to their metadata, average and the user's own rating."""
    predictions = (
        explode_lists(prediction_lists)
        .filter(is_number(col("score")))
        .groupBy(col("id").alias("user_ref"), "movie_id")
        .agg(shown_rating(min_by("score", "place")).alias("predicted_rating"))
    )
    own_ratings = latest_ratings.selectExpr(*RATING_KEY_COLUMNS, "rating AS own_rating")
    averages = movie_averages(latest_ratings).select(
        id_as_string("movie_id").alias("id"), "avg_rating"
    )
    metadata = movies.select("id", "title", "released", "poster_link").join(
        averages, "id", "left"
    )
    enriched = predictions.withColumn("user_id", id_as_long("user_ref")).join(
        own_ratings, RATING_KEY_COLUMNS, "left"
    )
    return join_materialized(
        enriched.withColumn("id", id_as_string("movie_id")), metadata, "id"
    ).select(
        "user_ref", "movie_id", *metadata.columns[1:], "predicted_rating", "own_rating"
    )


def _deduplicate_entries(entries_col: str) -> Column:
    """Keep the first entry per movie. Sorting finds duplicates without comparing all pairs."""
    by_movie = sort_array(
        transform(
            entries_col, lambda entry, index: struct(entry.movie_id, index, entry.score)
        )
    )
    previous_ids = array_prepend(sort_array(f"{entries_col}.movie_id"), None)

    def null_if_duplicate(entry: Column, previous_id: Column) -> Column:
        is_first = entry.isNotNull() & ~entry.movie_id.eqNullSafe(previous_id)
        return when(is_first, struct(entry.at, entry.dropFields("at").alias("entry")))

    first_entries = array_compact(
        zip_with(by_movie.cast(_INDEXED_ENTRIES_TYPE), previous_ids, null_if_duplicate)
    )
    return sort_array(first_entries)["entry"]
