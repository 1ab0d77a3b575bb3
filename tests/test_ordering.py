"""Tests for running totals and medians when one key spans multiple range partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators.ordering import with_running_total
from reelrank.operators.statistics import compute_movie_distributions
from reelrank.session import overridden


@pytest.fixture(autouse=True)
def several_ranges(spark) -> Iterator[None]:
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_running_total_accumulates_across_range_partitions(spark):
    df = spark.range(200).selectExpr("id div 2 AS pair", "id AS amount")
    actual = with_running_total(df, "amount", "pair").collect()
    expected = {amount: sum(range(amount // 2 * 2 + 2)) for amount in range(200)}
    assert {row.amount: row.running for row in actual} == expected


def test_median_of_a_popular_movie_with_continuous_ratings(spark):
    movie_ids = np.repeat([1, 2, 3, 4], [3, 2000, 1, 10])
    ratings = np.random.default_rng(0).uniform(0.5, 5, len(movie_ids))
    ratings_df = spark.createDataFrame(
        pa.table({"movie_id": movie_ids, "rating": ratings})
    )
    actual = sorted(compute_movie_distributions(ratings_df).collect())
    ratings_per_movie = [ratings[movie_ids == movie_id] for movie_id in (1, 2, 3, 4)]
    assert [row.median_rating for row in actual] == [
        np.median(values) for values in ratings_per_movie
    ]
    assert [row.spread for row in actual] == pytest.approx(
        [values.std() for values in ratings_per_movie]
    )
