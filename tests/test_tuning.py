"""Tests for the train/test split, cross-validation folds and the hyperparameter grid."""

from pathlib import Path

import numpy as np
import pytest
from reelrank.model import ModelParams
from reelrank.operators.validation import DEFAULT_GRID, ParamGrid
from reelrank.plans.evaluation import split_ratings
from reelrank.sources.models import read_params_file
from reelrank.sources.scratch import materialize
from tests.brute_force import run_als, solve_ridge_vectors, rmse
from tests.support import query_duckdb


@pytest.fixture(scope="module")
def split(spark, odd_dir):
    return materialize(split_ratings(spark, odd_dir), "split")


def collect_ratings_where(split_df, condition):
    return split_df.filter(condition).select("user_id", "movie_id", "rating").collect()


def reference_fit(ratings, initial_factors, reg_param, iterations):
    _, movie_factors = run_als(ratings, initial_factors, reg_param, iterations)
    return solve_ridge_vectors(ratings, movie_factors, reg_param), movie_factors


def test_split_has_expected_proportions_overall_and_per_rating(spark, medium_dir):
    result = split_ratings(spark, medium_dir).toArrow()
    split_stats_sql = """SELECT count(*), avg(is_train::INT), count(fold), histogram(fold)
        FROM result GROUP BY ROLLUP (rating) HAVING count(*) >= 1000"""
    for total_count, train_fraction, train_count, fold_counts in query_duckdb(
        medium_dir, split_stats_sql, result=result
    ):
        assert abs(train_fraction - 0.7) < 5 * np.sqrt(0.21 / total_count)
        assert train_count == pytest.approx(train_fraction * total_count)
        assert sorted(fold_counts) == [0, 1, 2]
        assert max(
            abs(n - train_count / 3) for n in fold_counts.values()
        ) < 5 * np.sqrt(train_count * 2 / 9)


def test_default_grid_has_125_combinations_in_25_trials():
    assert len(DEFAULT_GRID.combinations()) == 125
    assert len(DEFAULT_GRID.trials()) == 25
    assert DEFAULT_GRID.combinations()[0] == ModelParams(10, 5, 0.1)


@pytest.mark.parametrize(
    "values", [([], [1], [0.1]), ([2], [0], [0.1]), ([2], [1], [-1.0])]
)
def test_rejects_invalid_param_grid(values):
    with pytest.raises(ValueError):
        ParamGrid(*values)
