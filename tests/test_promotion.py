"""Tests that a candidate is promoted atomically, and only if it outperforms the deployed model."""

import pytest

from reelrank.jobs.models import promote_model
from reelrank.model import FactorModel, ModelParams
from reelrank.sources.models import (
    load_model,
    load_model_params,
    list_model_paths,
    restore_previous_model,
    save_model,
)
from reelrank.sources.schemas import RATINGS
from tests.support import collect_sorted_rows, stopped_after

SAVED = ModelParams(1, 1, 0.5)
CANDIDATE = ModelParams(1, 3, 0.1)


@pytest.fixture
def promote(spark, store):
    """Return a function that runs model promotion on data where every rating is 4.

    The feed contains one new user-movie pair, one already rated pair and one new user.
    """
    rows = [
        (user_id, movie_id, 4.0, 1) for user_id in range(3) for movie_id in range(3)
    ]
    current_df = spark.createDataFrame(rows[1:], RATINGS)
    feed_df = spark.createDataFrame([*rows[:2], (9, 0, 4.0, 1)], RATINGS)
    return lambda: promote_model(
        store, current_df, feed_df, CANDIDATE, run_id="monday"
    ).first()


def deploy_model(store, score):
    """Deploy a model that can score only the feed's new user-movie pair."""
    users_df = store.spark.createDataFrame(
        [(0, [score])], "user_id long, features array<float>"
    )
    movies_df = store.spark.createDataFrame(
        [(0, [1.0])], "movie_id long, features array<float>"
    )
    save_model(FactorModel(users_df, movies_df), SAVED, store.model_folder)


def test_worse_candidate_is_saved_but_not_promoted(spark, store, promote):
    deploy_model(store, 4.0)
    result = promote()
    assert (*result[:5], *result[6:]) == (2, 1, 1, 1, 0.0, False, 1, 1)
    assert load_model_params(spark, store.model_folder) == SAVED
    assert load_model_params(spark, store.candidate_folder) == CANDIDATE
    with pytest.raises(FileNotFoundError, match="no earlier model"):
        restore_previous_model(spark, store.model_folder)


def test_interrupted_promotion_resumes_and_can_be_rolled_back(spark, store, promote):
    deploy_model(store, 100.0)
    with stopped_after("model"):
        promote()
    assert collect_sorted_rows(load_model(spark, store.model_folder).users) == [
        (0, [100.0])
    ]
    result = promote()
    assert result[6:] == (True, 3, 3)
    assert promote() == result
    assert (
        len(list_model_paths(spark, store.candidate_folder))
        == store.model_comparisons.version()
        == 1
    )
    restore_previous_model(spark, store.model_folder)
    assert collect_sorted_rows(load_model(spark, store.model_folder).users) == [
        (0, [100.0])
    ]
    assert load_model_params(spark, store.model_folder) == SAVED
