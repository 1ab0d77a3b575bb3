"""Brute-force reference implementations of the numerical operators, for use on small inputs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from tests.support import query_duckdb

Rating = tuple[int, int, float]
Vectors = dict[int, np.ndarray]


def load_ratings(data_dir: str, source: str = "current_export") -> list[Rating]:
    """Load (user, movie, rating) tuples from ``source`` in the data directory."""
    return query_duckdb(data_dir, f"SELECT user_id, movie_id, rating FROM {source}")


def load_vectors(data_dir: str, side: str) -> Vectors:
    """Load the 'user' or 'movie' factor vectors from the data directory."""
    return {
        key: np.array(vector)
        for key, vector in query_duckdb(data_dir, f"FROM {side}_factors")
    }


def collect_vectors(df: DataFrame, id_column: str = "id") -> Vectors:
    """Collect the ``features`` column into a dict keyed by id."""
    return {row[id_column]: np.array(row.features) for row in df.collect()}


def transpose_ratings(ratings: Iterable[Rating]) -> list[Rating]:
    """Return the ratings as (movie, user, rating) tuples."""
    return [(movie, user, rating) for user, movie, rating in ratings]


def solve_ridge_vectors(
    ratings: Iterable[Rating], fixed_factors: Vectors, reg_param: float
) -> Vectors:
    """Solve a ridge regression per leading id in ``ratings``, treating missing factors as zeros."""
    rank = len(next(iter(fixed_factors.values())))
    observations_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        observations_by_id[entity_id].append(
            [*fixed_factors.get(fixed_id, np.zeros(rank)), rating]
        )
    vectors = {}
    for entity_id, observations in observations_by_id.items():
        regularizer = np.sqrt(reg_param * len(observations)) * np.eye(rank, rank + 1)
        system = np.vstack([observations, regularizer])
        vectors[entity_id] = np.linalg.lstsq(system[:, :-1], system[:, -1])[0]
    return vectors


def run_als(
    ratings: list[Rating], movies: Vectors, reg_param: float, iterations: int
) -> tuple[Vectors, Vectors]:
    """Run alternating least squares and return the user and movie factors."""
    for _ in range(iterations):
        users = solve_ridge_vectors(ratings, movies, reg_param)
        movies = solve_ridge_vectors(transpose_ratings(ratings), users, reg_param)
    return users, movies


def compute_residuals(
    ratings: Iterable[Rating], users: Vectors, movies: Vectors
) -> np.ndarray:
    """Return predicted minus actual ratings, excluding cold starts."""
    scorable_ratings = (row for row in ratings if row[0] in users and row[1] in movies)
    return np.array(
        [
            users[user] @ movies[movie] - rating
            for user, movie, rating in scorable_ratings
        ]
    )


def rmse(ratings: Iterable[Rating], users: Vectors, movies: Vectors) -> float:
    """Return the root mean square of the errors from ``compute_residuals``."""
    return float(np.sqrt(np.mean(compute_residuals(ratings, users, movies) ** 2)))


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-9
) -> None:
    """Assert that the ids match and the vectors are element-wise equal within ``tolerance``."""
    assert sorted(actual) == sorted(expected), "the ids differ"
    for key, vector in expected.items():
        np.testing.assert_allclose(
            actual[key], vector, rtol=0, atol=tolerance, err_msg=str(key)
        )
