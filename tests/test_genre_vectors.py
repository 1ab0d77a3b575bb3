"""Tests for genre-based factor vector estimates against a least-squares reference."""

import numpy as np
import pytest

from reelrank.jobs.models import estimate_missing_vectors
from reelrank.operators.genre_vectors import estimate_vectors, movie_genres
from reelrank.operators.scoring import build_prediction_lists
from reelrank.plans.inputs import saved_model, saved_params, store_with
from reelrank.sources.inputs import read_table
from reelrank.sources.models import load_extended_model, load_model, save_model
from tests.support import assert_same_rows, collect_sorted_rows

PENALTY = 0.1
CATALOGUE = [
    *(
        ("1", "Drama| WAR "),
        ("1", "drama"),
        ("2", "Drama"),
        ("2", "Drama"),
        ("3", "war"),
    ),
    *(("3", "Comedy||"), ("4", None), ("5", "(none)"), ("6", "comedy|Drama|Opera")),
    *(("-7", "War"), ("-7", None), ("8", "Opera"), ("09", "Drama"), (None, "Drama")),
]
# Multi-hot genres: drama, war, comedy. Movie 99 is not in the catalogue, so its vector is ignored.
KNOWN = {1: [1, 1, 0], 2: [1, 0, 0], 3: [0, 1, 1], 4: [0, 0, 0]}
UNKNOWN = {-7: [0, 1, 0], 5: [0, 0, 0], 6: [1, 0, 1], 8: [0, 0, 0]}
VECTORS = {1: [1.0, 2.0], 2: [-0.5, 2.0], 3: [4.0, 2.0], 4: [0.25, 2.0], 99: [9.0, 9.0]}


def collect_estimated_vectors(spark, movie_ids):
    genres_df = movie_genres(
        spark.createDataFrame(CATALOGUE, "id string, genres string")
    )
    rows = [(movie_id, VECTORS[movie_id]) for movie_id in movie_ids]
    vectors_df = spark.createDataFrame(rows, "movie_id long, features array<float>")
    return collect_sorted_rows(estimate_vectors(genres_df, vectors_df, PENALTY))


def test_estimates_match_least_squares(spark, any_limits):
    design = np.array(list(KNOWN.values()))
    known_vectors = np.array([VECTORS[movie_id] for movie_id in KNOWN])
    ridge_design = np.vstack([design, np.diag(np.sqrt(PENALTY * design.sum(axis=0)))])
    targets = np.vstack([known_vectors - known_vectors.mean(axis=0), np.zeros((3, 2))])
    coefficients = np.linalg.lstsq(ridge_design, targets)[0]
    assert collect_estimated_vectors(spark, VECTORS) == [
        (
            movie_id,
            sum(genre_flags),
            pytest.approx(
                known_vectors.mean(axis=0) + genre_flags @ coefficients, abs=1e-10
            ),
        )
        for movie_id, genre_flags in UNKNOWN.items()
    ]


def test_estimates_fall_back_to_mean_without_known_genres(spark):
    assert [row[1:] for row in collect_estimated_vectors(spark, [4])] == [
        (0, VECTORS[4])
    ] * 7


def test_returns_no_estimates_without_known_movies(spark):
    assert collect_estimated_vectors(spark, [99]) == []


def test_estimates_apply_only_to_their_model_version(spark, small_dir):
    store = store_with(spark, small_dir, model=True)
    model = saved_model(spark, small_dir)
    num_estimated = estimate_missing_vectors(
        store, read_table(spark, small_dir, "movies")
    ).count()
    assert num_estimated
    assert_same_rows(load_model(spark, store.model_folder).movies, model.movies)
    predictions_df = build_prediction_lists(
        load_extended_model(spark, store.model_folder)
    )
    assert (
        len(set(predictions_df.first().movie_ids))
        == model.movies.count() + num_estimated
    )
    save_model(model, saved_params(spark, small_dir), store.model_folder)
    assert (
        load_extended_model(spark, store.model_folder).movies.count()
        == model.movies.count()
    )
