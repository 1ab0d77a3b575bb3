"""Erasure of inactive users recovers from failures and reports paths that still hold their data."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from reelrank.jobs.erasure import erase_inactive_users
from reelrank.operators.ratings import build_keyed_ratings
from reelrank.sources import schemas
from tests.support import collect_sorted_rows, stopped_after

ACTIVE_SINCE = 100


@pytest.mark.parametrize("last_written", ["movies", "recommendations", "ratings"])
def test_interrupted_erasure_completes_on_retry(spark, store, last_written):
    ratings = [(1, 1, 4.0, 100), (1, 3, 3.0, 5), (2, 1, 1.0, 99), (2, 2, 2.0, 5)]
    movies = [
        (movie_id, None, None, None, None, 2.5, 7) for movie_id in ("1", "2", "3", "02")
    ]
    recommendations = [(user_id, 1, 9, None, 4.0) for user_id in (1, 2)]
    store.ratings.replace(
        build_keyed_ratings(spark.createDataFrame(ratings, schemas.RATINGS))
    )
    store.movies.replace(spark.createDataFrame(movies, schemas.STORED_MOVIES))
    store.recommendations.replace(
        spark.createDataFrame(recommendations, schemas.RECOMMENDATIONS)
    )

    with stopped_after(last_written):
        erase_inactive_users(store, ACTIVE_SINCE)
    result = erase_inactive_users(store, ACTIVE_SINCE)

    assert collect_sorted_rows(store.ratings.read().drop("id")) == ratings[:2]
    assert collect_sorted_rows(store.recommendations.read()) == recommendations[:1]
    statistics = collect_sorted_rows(
        store.movies.read().select("id", "avg_rating", "num_of_ratings")
    )
    assert statistics == [("02", 2.5, 7), ("1", 4.0, 1), ("2", None, 0), ("3", 2.5, 7)]
    dirs_with_erased_user = {
        str(file.parent)
        for file in Path(store.root).rglob("*.parquet")
        if 2 in pq.read_table(file).to_pydict().get("user_id", [])
    }
    assert dirs_with_erased_user == set(result.to_expire)


def test_ratings_are_merged_once_and_scanned_at_most_three_times(
    spark, store, monkeypatch
):
    ratings = [
        (user_id, movie_id, 3.0, 98 + user_id)
        for user_id in range(4)
        for movie_id in range(5)
    ]
    movies = [(str(movie_id), None, None, None, None, 2.5, 7) for movie_id in range(5)]
    store.ratings.replace(
        build_keyed_ratings(spark.createDataFrame(ratings, schemas.RATINGS))
    )
    store.movies.replace(spark.createDataFrame(movies, schemas.STORED_MOVIES))
    rows_read = spark.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    instrumented_df = store.ratings.read().filter(
        udf(count_row, "boolean").asNondeterministic()()
    )
    monkeypatch.setattr(store.ratings, "snapshot", Mock(return_value=instrumented_df))
    affected = erase_inactive_users(store, ACTIVE_SINCE).affected

    assert (affected["ratings"], affected["movies"]) == (10, 5)
    assert rows_read.value <= 3 * len(ratings)
    store.ratings.snapshot.assert_called_once()


def test_edge_case_ratings_are_counted_and_rerun_is_noop(spark, store, any_limits):
    retained_rows = [
        (1, None, 2.0, 5),
        (1, 1, 3.0, None),
        *2 * [(1, 1, 4.5, 100)],
        (1, 2, None, 5),
    ]
    erased_rows = [
        (None, 1, 1.0, 100),
        (2, None, 1.0, 5),
        (2, 2, 1e300, None),
        *2 * [(3, 9, 1.0, 99)],
    ]
    movies = [
        (movie_id, None, None, None, None, 2.5, 7) for movie_id in ("1", "2", "3")
    ]
    store.ratings.replace(
        spark.createDataFrame(retained_rows + erased_rows, schemas.RATINGS)
    )
    store.movies.replace(spark.createDataFrame(movies, schemas.STORED_MOVIES))

    affected = erase_inactive_users(store, ACTIVE_SINCE).affected
    assert (affected["ratings"], affected["movies"]) == (len(erased_rows), 2)
    assert collect_sorted_rows(store.ratings.read()) == retained_rows
    statistics = collect_sorted_rows(
        store.movies.read().select("id", "avg_rating", "num_of_ratings")
    )
    assert statistics == [("1", 4.0, 3), ("2", None, 1), ("3", 2.5, 7)]

    versions = store.ratings.version(), store.movies.version()
    assert not any(erase_inactive_users(store, ACTIVE_SINCE).affected.values())
    assert (store.ratings.version(), store.movies.version()) == versions
