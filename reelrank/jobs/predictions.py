"""Publish predicted ratings and recommendations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.functions.ratings import id_as_string
from reelrank.model import DEFAULT_SEED, FactorModel, ModelParams
from reelrank.operators.fitting import fit_model
from reelrank.operators.ordering import LIST_LENGTH
from reelrank.operators.recommendations import get_top_unseen_movies
from reelrank.operators.scoring import filter_to_requested_users, build_prediction_lists
from reelrank.operators.stored_predictions import repair_lists
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.versions import make_step_tag
from reelrank.store import Store, new_run_id


def update_all_predictions(
    store: Store,
    current_ratings: DataFrame,
    params: ModelParams,
    seed: int = DEFAULT_SEED,
    run_id: str = "",
) -> str:
    """Fit a model and store predictions for every user and every rated movie.

    Users without ratings keep their existing lists. Returns the tag stored in new rows' ``run_id``.
    """
    tag = make_step_tag(run_id or new_run_id(), "all-predictions")
    if not store.predictions.has(tag):
        with scratch_scope(store.spark):
            model = fit_model(current_ratings, params, seed)
            keys = model.users.select(id_as_string("user_id").alias("id"))
            prediction_lists = _to_storage_schema(build_prediction_lists(model), tag)
            store.predictions.upsert_and_rewrite(prediction_lists, keys, tag)
    return tag


def update_user_predictions(
    store: Store,
    current_ratings: DataFrame,
    params: ModelParams,
    requests: DataFrame,
    seed: int = DEFAULT_SEED,
    run_id: str = "",
) -> str:
    """Fit a model on all ratings, but compute and store predictions only for the requested users.

    Returns the tag stored in new rows' ``run_id``.
    """
    tag = make_step_tag(run_id or new_run_id(), "user-predictions")
    if not store.predictions.has(tag):
        with scratch_scope(store.spark):
            model = filter_to_requested_users(
                fit_model(current_ratings, params, seed), requests
            )
            upsert_prediction_lists(store, build_prediction_lists(model), tag)
    return tag


def build_user_requests(spark: SparkSession, user_refs: Iterable[str]) -> DataFrame:
    """Build a requests DataFrame from string user ids."""
    return spark.createDataFrame(
        [(user_ref,) for user_ref in user_refs], "user_ref string"
    )


def publish_predictions(store: Store, model: FactorModel, run_id: str = "") -> None:
    """Upsert the full prediction list for each user in an already fitted model."""
    upsert_prediction_lists(
        store,
        build_prediction_lists(model),
        make_step_tag(run_id or new_run_id(), "publish"),
    )


def upsert_prediction_lists(
    store: Store, prediction_lists: DataFrame, tag: str
) -> None:
    """Upsert the output of ``build_prediction_lists`` into the predictions table."""
    store.predictions.upsert(_to_storage_schema(prediction_lists, tag), tag)


def import_predictions(store: Store, prediction_lists: DataFrame) -> None:
    """Initialize the predictions table from externally generated lists, without validating them."""
    cast_expr = "CAST(predicted_ratings AS array<double>) AS predicted_ratings"
    store.predictions.replace(
        prediction_lists.selectExpr(
            "id", "movie_ids", cast_expr, "'imported' AS run_id"
        )
    )


def repair_predictions(store: Store, prediction_lists: DataFrame) -> None:
    """Overwrite the predictions table with repaired ``prediction_lists`` and repair counts."""
    store.predictions.replace(
        repair_lists(prediction_lists).withColumn("run_id", lit("repaired"))
    )


def update_recommendations(
    store: Store,
    current_ratings: DataFrame,
    movies: DataFrame,
    params: ModelParams,
    k: int = LIST_LENGTH,
    seed: int = DEFAULT_SEED,
) -> None:
    """Fit a model and upsert the top ``k`` unrated ``movies`` for each of its users."""
    with scratch_scope(store.spark):
        model = fit_model(current_ratings, params, seed)
        recommendations = get_top_unseen_movies(model, current_ratings, movies, k)
        store.recommendations.upsert_and_rewrite(recommendations, model.users)


def _to_storage_schema(prediction_lists: DataFrame, tag: str) -> DataFrame:
    return prediction_lists.select(
        id_as_string("user_id").alias("id"),
        "movie_ids",
        "predicted_ratings",
        lit(tag).alias("run_id"),
    )
