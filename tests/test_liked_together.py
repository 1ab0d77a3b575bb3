"""Tests that like-based recommendations limit shuffle volume and are independent of tile size."""

import re

import pyarrow as pa
import pytest

from reelrank.functions.ratings import RATING_FIELDS
from reelrank.operators.co_ratings import pair_sums
from reelrank.operators.liked_together import recommend_by_likes
from reelrank.plans.recommendations import because_you_liked
from reelrank.session import overridden
from reelrank.sources.scratch import materialize
from tests.support import assert_same_rows, run_reference_sql, write_tables
from tests.test_physical_plans import get_query_plan

USERS, LIKES, MOVIES = 60, 900, 50


@pytest.fixture
def likes(spark):
    """Return likes for 15 consecutive movies per user, offset by one from the previous user."""
    movie_id_expr = f"(id % {USERS} + id div {USERS}) % {MOVIES} AS movie_id"
    return spark.range(LIKES).selectExpr(
        f"id % {USERS} AS user_id", movie_id_expr, "5D AS rating"
    )


def test_two_groups_shuffle_each_like_once_and_only_final_recommendations(spark, likes):
    with overridden(spark, {"spark.reelrank.tile_movies": MOVIES // 2}):
        result_df = recommend_by_likes(likes)
    assert len(result_df.collect()) == 10 * USERS
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)",
        get_query_plan(result_df, "formatted"),
    )
    assert [float(count) for count in shuffle_row_counts[:2]] == [10 * USERS, LIKES]
    assert "similarity" not in get_query_plan(result_df)


def test_pair_counts_shuffle_by_user_once_and_do_not_require_ratings(likes):
    movies_df = materialize(likes.groupBy("movie_id").count(), "movies")
    pair_counts_df = pair_sums(likes.drop("rating"), movies_df)
    assert (
        get_query_plan(pair_counts_df).count("Exchange hashpartitioning(user_id") == 1
    )
    assert_same_rows(
        pair_counts_df,
        pair_sums(likes, movies_df).select("movie_id", "neighbour_id", "n"),
    )


@pytest.mark.parametrize("tile_movies", [1, 3, 4, 7])
def test_edge_cases_match_reference_sql_for_any_tile_size(spark, tmp_path, tile_movies):
    chained_likes = [
        (user_id, movie_id, 4.0, 1)
        for user_id in range(5)
        for movie_id in (user_id - 2, user_id - 1)
    ]
    isolated_likes = [(7, 2**40, 5.0, 1)]
    not_liked = [(0, 0, 2.0, 1), (8, 1, 3.5, 1), (2, 3, 5.0, 1), (2, 3, 1.0, 2)]
    rows_with_nulls = [
        (None, 1, 5.0, 1),
        (1, None, 5.0, 1),
        (1, 2, None, 1),
        (1, 3, 5.0, None),
    ]
    rows = 2 * chained_likes + isolated_likes + not_liked + rows_with_nulls
    folder = write_tables(
        tmp_path, {"ratings": pa.table([*map(list, zip(*rows))], RATING_FIELDS)}
    )
    expected = run_reference_sql("because_you_liked", folder)
    assert expected.num_rows
    with overridden(spark, {"spark.reelrank.tile_movies": tile_movies}):
        assert_same_rows(because_you_liked(spark, folder), expected)


def test_movies_without_co_occurring_likes_are_not_recommended(spark):
    isolated_likes_df = spark.range(5).selectExpr(
        "id AS user_id", "id AS movie_id", "5D AS rating"
    )
    assert not recommend_by_likes(isolated_likes_df).collect()
