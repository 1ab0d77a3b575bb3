"""Delete departed or inactive users from the store's tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from reelrank.functions.ratings import RATING_KEY_COLUMNS, id_as_string
from reelrank.model import FactorModel
from reelrank.operators.averages import movie_averages, movies_with_averages
from reelrank.sources.models import (
    load_model,
    load_model_params,
    list_model_paths,
    save_model,
)
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.table import Table
from reelrank.store import Store


class ErasureResult(NamedTuple):
    """Row counts from an erasure, and the paths the store's owner still needs to clean up.

    Attributes:
        affected: Number of rows deleted per table (rows updated, for the movies table).
        to_expire: Superseded table versions and candidate models. No job serves from them, but they
            still contain the erased rows until they are deleted, which this library never does.
    """

    affected: dict[str, int]
    to_expire: list[str]


def erase_inactive_users(store: Store, active_since: int) -> ErasureResult:
    """Delete the ratings, predictions, recommendations and vectors of users with no recent rating.

    ``active_since`` is in epoch seconds. Averages and counts of affected movies are recomputed from
    the remaining ratings. Every step derives from the ratings table, which is rewritten last, so
    restarting an interrupted run produces the same tables. Streaming logs are not modified.
    """
    with scratch_scope(store.spark):
        ratings = store.ratings.snapshot()
        recent_ratings = ratings.filter(col("rated_at") >= active_since)
        active_users = materialize(recent_ratings.select("user_id").distinct(), "users")
        active_string_ids = active_users.select(id_as_string("user_id").alias("id"))
        movie_stats = materialize(
            _affected_movie_stats(ratings, active_users), "losses"
        )
        delete_count = movie_stats.agg(F.sum("lost")).first()[0] or 0
        affected = {
            "movies": _correct_averages(store.movies, movie_stats),
            "predictions": _retain_user_rows(store.predictions, active_string_ids),
            "recommendations": _retain_user_rows(store.recommendations, active_users),
            "user_vectors": _retain_user_vectors(store, active_users),
            "ratings": _retain_user_rows(
                store.ratings, active_users, ratings, delete_count
            ),
        }
    tables = (store.ratings, store.predictions, store.recommendations)
    to_expire = [path for table in tables for path in table.superseded_paths()]
    to_expire += list_model_paths(store.spark, store.model_folder)[:-1]
    return ErasureResult(
        affected, to_expire + list_model_paths(store.spark, store.candidate_folder)
    )


def _affected_movie_stats(ratings: DataFrame, active_users: DataFrame) -> DataFrame:
    """Return each affected movie's deleted rating count (``lost``) and recomputed statistics."""
    flagged_ratings = (
        ratings.select(*RATING_KEY_COLUMNS, "rating")
        .join(active_users.withColumn("stays", lit(True)), "user_id", "left")
        .selectExpr("movie_id", "stays", "if(stays, rating, NULL) AS rating")
    )
    return (
        movie_averages(flagged_ratings, count_if(isnull("stays")).alias("lost"))
        .filter("lost > 0")
        .withColumn("num_of_ratings", col("num_of_ratings") - col("lost"))
    )


def _correct_averages(movies: Table, movie_stats: DataFrame) -> int:
    updated_df = materialize(movies_with_averages(movies.read(), movie_stats), "movies")
    update_count = updated_df.count()
    if update_count:
        movies.upsert(updated_df)
    return update_count


def _retain_user_rows(
    table: Table,
    users: DataFrame,
    snapshot_df: DataFrame | None = None,
    delete_count: int | None = None,
) -> int:
    """Delete rows that do not belong to ``users`` and return the number deleted.

    Pass ``snapshot_df`` or ``delete_count`` if already available to avoid extra scans.
    """
    if snapshot_df is None:
        snapshot_df = table.snapshot()
    if delete_count is None:
        delete_count = snapshot_df.join(users, users.columns, "left_anti").count()
    if delete_count:
        table.replace(
            snapshot_df.join(users, users.columns, "semi").select(snapshot_df.columns)
        )
    return delete_count


def _retain_user_vectors(store: Store, active_users: DataFrame) -> int:
    spark, folder = store.spark, store.model_folder
    if not list_model_paths(spark, folder):
        return 0
    model = load_model(spark, folder)
    delete_count = model.users.join(active_users, "user_id", "left_anti").count()
    if delete_count:
        filtered_model = FactorModel(
            model.users.join(active_users, "user_id", "semi"), model.movies
        )
        save_model(filtered_model, load_model_params(spark, folder), folder)
    return delete_count
