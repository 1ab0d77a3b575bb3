"""Test model accuracy on unseen ratings from the sample tables."""

import pytest
from reelrank.plans import evaluation, recommendations
from tests.support import query_duckdb

NEW_PAIRS = "current_feed ANTI JOIN current_export USING (user_id, movie_id)"


@pytest.fixture(scope="module")
def spread(medium_dir):
    return query_duckdb(medium_dir, "SELECT stddev_pop(rating) FROM current_export")[0][
        0
    ]


def test_holdout_rmse_beats_baseline(spark, medium_dir, spread):
    result = evaluation.holdout_predictions(spark, medium_dir).toArrow()
    expected_sql = """SELECT user_id, movie_id, rating FROM split WHERE NOT is_train
        AND user_id IN (SELECT user_id FROM split WHERE is_train)
        AND movie_id IN (SELECT movie_id FROM split WHERE is_train)"""
    actual_rows = query_duckdb(
        medium_dir, "SELECT user_id, movie_id, rating FROM result", result=result
    )
    assert sorted(actual_rows) == sorted(query_duckdb(medium_dir, expected_sql))
    rmse_sql = "SELECT sqrt(avg((rating - prediction) ** 2)) FROM result"
    assert query_duckdb(medium_dir, rmse_sql, result=result)[0][0] < 0.85 * spread


def test_forward_validation_rmse_beats_baseline(spark, medium_dir, spread):
    result = evaluation.forward_validation(spark, medium_dir).toArrow()
    expected_sql = f"""SELECT user_id, movie_id, rating, status, status = 'scored' FROM (
        SELECT *, ['cold_both', 'cold_movie', 'cold_user', 'scored'][1
            + (user_id IN (SELECT user_id FROM current_export))::INT
            + (movie_id IN (SELECT movie_id FROM current_export))::INT * 2] AS status
        FROM {NEW_PAIRS})"""
    actual_sql = "SELECT user_id, movie_id, rating, status, predicted_rating NOT NULL FROM result"
    assert sorted(query_duckdb(medium_dir, actual_sql, result=result)) == sorted(
        query_duckdb(medium_dir, expected_sql)
    )
    rmse_sql = "SELECT sqrt(avg((rating - predicted_rating) ** 2)) FROM result"
    assert query_duckdb(medium_dir, rmse_sql, result=result)[0][0] < 0.85 * spread


def test_recommendations_have_rating_lift_and_vary_by_user(spark, medium_dir):
    result = recommendations.recommend_unseen(spark, medium_dir).toArrow()
    lift_sql = """SELECT avg(rating) - (SELECT avg(rating) FROM current_export)
        FROM result JOIN valid_feed USING (user_id, movie_id)"""
    assert query_duckdb(medium_dir, lift_sql, result=result)[0][0] >= 0.5
    max_list_share_sql = """SELECT max(users) / sum(users) FROM (SELECT count(*) AS users FROM (
        SELECT list(movie_id ORDER BY movie_id) AS movies FROM result GROUP BY user_id
    ) GROUP BY movies)"""
    assert query_duckdb(medium_dir, max_list_share_sql, result=result)[0][0] <= 0.25
