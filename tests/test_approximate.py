"""Approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from reelrank.model import FactorModel
from reelrank.operators.neighbours import similar_users
from reelrank.operators.recommendations import get_approx_top_movies
from reelrank.plans import recommendations, scoring, statistics
from reelrank.session import overridden
from tests.brute_force import load_vectors
from tests.support import query_duckdb, assert_same_rows, collect_sorted_rows


@pytest.fixture(params=["odd", "odd-tight", "sample", "sample-shuffled"])
def data_dir(request, spark, odd_dir, medium_dir):
    if request.param == "odd-tight":
        request.getfixturevalue("tight_limits")
    shuffle_conf = {
        "spark.reelrank.broadcast_values": 0,
        "spark.reelrank.tile_rows": 500,
    }
    with overridden(spark, shuffle_conf if request.param == "sample-shuffled" else {}):
        yield odd_dir if request.param.startswith("odd") else medium_dir


def as_matrix(vectors):
    ids = sorted(vectors)
    return np.array(ids), np.array([vectors[key] for key in ids])


def check_and_compute_recall(result, ids, match_ids, scores):
    """Assert that every ID has ten valid ranked matches and return recall@10."""
    table = (
        result.toDF("id", "place", "match_id", "score").orderBy("id", "place").toArrow()
    )
    query_ids, ranks, matches, actual_scores = (
        c.to_numpy().reshape(-1, 10) for c in table.columns
    )
    assert (query_ids == ids[:, None]).all()
    assert (ranks == np.arange(1, 11)).all()
    assert all(len(set(row)) == 10 for row in matches)
    expected_scores = np.take_along_axis(
        scores, match_ids.searchsorted(matches), axis=1
    )
    np.testing.assert_allclose(actual_scores, expected_scores, atol=1e-9)
    assert (np.diff(actual_scores) <= 0).all()
    return np.mean(expected_scores >= np.sort(scores)[:, [-10]] - 1e-9)


def test_approx_top_movies_recall(spark, data_dir):
    user_ids, users = as_matrix(load_vectors(data_dir, "user"))
    movie_ids, movies = as_matrix(load_vectors(data_dir, "movie"))
    result = recommendations.approx_top_movies(spark, data_dir)
    assert (
        check_and_compute_recall(result, user_ids, movie_ids, users @ movies.T) >= 0.9
    )


def test_approx_similar_users_recall(spark, data_dir):
    vectors = load_vectors(data_dir, "user")
    ids, unit_vectors = as_matrix(
        {key: v / np.linalg.norm(v) for key, v in vectors.items() if v.any()}
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    result = recommendations.approx_similar_users(spark, data_dir)
    assert check_and_compute_recall(result, ids, ids, similarities) >= 0.8


def test_neighbours_are_independent_of_input_partitioning(spark, medium_dir, tmp_path):
    vectors = spark.read.parquet(f"{medium_dir}/user_factors.parquet")
    vectors.repartition(5).write.parquet(f"{tmp_path}/user_factors.parquet")
    folders = (medium_dir, str(tmp_path))
    assert_same_rows(
        *(recommendations.approx_similar_users(spark, folder) for folder in folders)
    )


@pytest.mark.parametrize("vector", [[0.0, 0.0], [1.0, 0.0]])
def test_single_user_gets_all_movies_in_small_catalogue(spark, vector):
    users = spark.createDataFrame(
        [(7, vector)], "user_id bigint, features array<float>"
    )
    movies = spark.range(3).selectExpr(
        "id AS movie_id", "array(float(3 - id), 1F) AS features"
    )
    result = get_approx_top_movies(FactorModel(users.coalesce(1), movies))
    assert collect_sorted_rows(result) == [
        (7, movie + 1, movie, (3 - movie) * vector[0]) for movie in range(3)
    ]


def test_single_nonzero_user_vector_has_no_neighbours(spark):
    users = spark.range(2).selectExpr(
        "id AS user_id", "array(float(id), 0F) AS features"
    )
    assert collect_sorted_rows(similar_users(users)) == []


def test_score_quantiles(spark, data_dir):
    _, users = as_matrix(load_vectors(data_dir, "user"))
    movie_ids, movies = as_matrix(load_vectors(data_dir, "movie"))
    result = (
        scoring.approx_score_quantiles(spark, data_dir).toArrow().sort_by("movie_id")
    )
    assert result["movie_id"].to_pylist() == movie_ids.tolist()
    assert set(result["user_count"].to_pylist()) == {len(users)}
    scores = users @ movies.T
    tolerance = 0.01 + 1 / len(users)
    for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
        estimate = result[name].to_numpy()
        assert (scores < estimate - 1e-12).mean(axis=0).max() <= quantile + tolerance
        assert (scores <= estimate + 1e-12).mean(axis=0).min() >= quantile - tolerance


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_monthly_reach(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_sql = """WITH dated AS (
            SELECT *, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month_start
            FROM valid_export WHERE rated_at BETWEEN 0 AND 4102444799)
        SELECT up_to, count(*) FILTER (month_start = up_to),
            count(DISTINCT user_id) FILTER (month_start = up_to),
            count(DISTINCT user_id), count(DISTINCT movie_id), count(DISTINCT (user_id, movie_id))
        FROM dated JOIN (SELECT DISTINCT month_start AS up_to FROM dated) ON month_start <= up_to
        GROUP BY up_to"""
    estimates = statistics.approx_monthly_reach(spark, folder).collect()
    for estimate, expected in zip(
        sorted(estimates), sorted(query_duckdb(folder, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
