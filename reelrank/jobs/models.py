"""Fit models and save them for scoring jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelrank.functions.ratings import RATING_KEY_COLUMNS
from reelrank.model import DEFAULT_SEED, FactorModel, ModelParams, Trial, vector_length
from reelrank.operators.als.blocks import RatingBlocks
from reelrank.operators.als.fit import Fit
from reelrank.operators.evaluation import compare_models, new_pairs
from reelrank.operators.fitting import fit_model, next_model
from reelrank.operators.genre_vectors import estimate_vectors, movie_genres
from reelrank.operators.ratings import get_latest_ratings
from reelrank.sources.models import (
    get_estimated_vectors_table,
    load_model,
    load_model_params,
    list_model_paths,
    save_model,
)
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.versions import make_step_tag
from reelrank.store import Store, new_run_id


def fit_and_save(
    store: Store,
    current_ratings: DataFrame,
    params: ModelParams,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit a randomly initialized model and save it as the store's live model."""
    with scratch_scope(store.spark):
        save_model(fit_model(current_ratings, params, seed), params, store.model_folder)
    return load_model(store.spark, store.model_folder)


def refit_and_save(
    store: Store,
    current_ratings: DataFrame,
    movie_vectors: DataFrame,
    params: ModelParams,
    run_id: str = "",
) -> FactorModel:
    """Warm-start a double-precision fit from existing movie vectors and save it as the live model.

    Missing movie vectors are initialized to zero, and the vector length overrides ``factor_rank``.
    Movie vectors are checkpointed after every iteration; a restart resumes from the latest ones.
    """
    run_id = run_id or new_run_id()
    params = replace(
        params, factor_rank=vector_length(movie_vectors) or params.factor_rank
    )
    checkpoints = store.refit_progress
    with scratch_scope(store.spark), RatingBlocks(
        current_ratings.select(*RATING_KEY_COLUMNS, "rating")
    ) as blocks:
        fit = Fit(
            blocks, [Trial(params.factor_rank, params.reg_param)]
        ).start_from_movies(movie_vectors)
        for iteration in range(1, params.max_iter):
            tag = make_step_tag(run_id, f"refit-{iteration}")
            checkpoints.replace(
                fit.next_movies().select("trial", "id", "features"), tag
            )
            fit = fit.with_movies(checkpoints.written_by(tag))
        save_model(next_model(fit), params, store.model_folder)
    return load_model(store.spark, store.model_folder)


def promote_model(
    store: Store,
    current_ratings: DataFrame,
    rating_feed: DataFrame,
    params: ModelParams,
    seed: int = DEFAULT_SEED,
    run_id: str = "",
) -> DataFrame:
    """Fit a candidate and promote it if it beats the live model on the feed's new user-movie pairs.

    The candidate and comparison are always saved, and a replaced model is retained. A restart with
    the same ``run_id`` reuses the candidate and the decision. Returns the comparison plus the
    ``live_users`` and ``live_movies`` counts of the model that scoring jobs now load.
    """
    spark = store.spark
    candidate_folder = store.candidate_folder
    comparisons = store.model_comparisons
    run_id = run_id or new_run_id()
    tag = make_step_tag(run_id, "promote")
    baseline = load_model(spark, store.model_folder)
    if not list_model_paths(spark, candidate_folder, tag):
        with scratch_scope(spark):
            save_model(
                fit_model(current_ratings, params, seed), params, candidate_folder, tag
            )
    candidate = load_model(spark, candidate_folder, tag)
    metrics_df = compare_models(
        new_pairs(get_latest_ratings(rating_feed), current_ratings), baseline, candidate
    )
    comparisons.upsert(metrics_df.withColumn("run_id", lit(run_id)), tag)
    comparison_df = comparisons.written_by(tag).drop("run_id")
    if comparison_df.first().promoted:
        save_model(
            candidate,
            load_model_params(spark, candidate_folder, tag),
            store.model_folder,
            tag,
        )
    live_model = load_model(spark, store.model_folder)
    counts = {
        "live_users": live_model.users.count(),
        "live_movies": live_model.movies.count(),
    }
    return comparison_df.withColumns(
        {name: lit(count).cast("long") for name, count in counts.items()}
    )


def estimate_missing_vectors(store: Store, *catalogue_batches: DataFrame) -> DataFrame:
    """Estimate vectors from genres for stored or incoming movies that are missing from the model.

    Estimates are saved alongside the model for ``load_extended_model``; the model is not modified.
    """
    spark, folder = store.spark, store.model_folder
    movie_vectors = load_model(spark, folder).movies
    params = load_model_params(spark, folder)
    estimates = get_estimated_vectors_table(spark, folder)
    with scratch_scope(spark):
        genres = movie_genres(store.movies.read(), *catalogue_batches)
        estimates.replace(estimate_vectors(genres, movie_vectors, params.reg_param))
    return estimates.read()
