"""Tests for the refit and publish jobs: which users are written and the output layout."""

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id, udf

from reelrank.jobs.predictions import publish_predictions
from reelrank.model import FactorModel
from reelrank.operators.als import blocks
from reelrank.operators.matrix.tiles import ScoreGrid
from reelrank.operators.scoring import (
    build_lists_from_grid,
    build_prediction_lists,
    build_user_movie_grid,
)
from reelrank.plans import evaluation, recommendations
from reelrank.plans.inputs import exported_ratings
from reelrank.session import overridden
from tests.support import (
    query_duckdb,
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
)

RATERS = "SELECT DISTINCT user_id::VARCHAR FROM current_export"


def make_clustered_model(spark, num_clusters):
    """Build a model of 1,000 movies and 4,000 users with ``num_clusters`` user vector directions."""
    vector_template = (
        "transform(sequence(1, 6), i -> {} * xxhash64({}, i) / pow(2, 63)) AS features"
    )
    user_vector_expr = vector_template.format(
        "pow(2, id div 2000)", f"id % {num_clusters}"
    )
    return FactorModel(
        spark.range(4_000).selectExpr("id AS user_id", user_vector_expr),
        spark.range(1_000).selectExpr(
            "id AS movie_id", vector_template.format(1, "-id")
        ),
    )


def test_prediction_lists_of_similar_users_compress_well(spark, store):
    publish_predictions(store, make_clustered_model(spark, 200))
    num_entries = store.predictions.read().selectExpr("sum(size(movie_ids))").first()[0]
    assert num_entries == 4_000 * 1_000
    assert (
        sum(file.stat().st_size for file in Path(store.root).rglob("*.parquet"))
        < num_entries / 4
    )


def test_similar_users_are_distributed_across_partitions(spark):
    with overridden(spark, {"spark.reelrank.task_scores": 500_000}):
        predictions_df = build_prediction_lists(make_clustered_model(spark, 1))
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            predictions_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 4_000
    assert max(partition_sizes) < 1_000


def test_publish_predictions_scans_users_at_most_twice(spark, store):
    model = make_clustered_model(spark, 200)
    rows_read = spark.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    tracked_users_df = model.users.filter(
        udf(count_row, "boolean").asNondeterministic()()
    )
    with overridden(spark, {"spark.reelrank.task_scores": 500_000}):
        publish_predictions(store, FactorModel(tracked_users_df, model.movies))
    assert store.predictions.read().count() == 4_000
    assert rows_read.value <= 2 * 4_000


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_prediction_lists_handle_zero_infinite_and_duplicate_vectors(spark, copies):
    vectors = [
        [0.0, 0.0],
        [0.0, 0.0],
        [float("inf"), 1.0],
        [-1.0, 0.0],
        [1.0, 2.0],
        [2.0, 4.0],
    ]
    schema = "{}_id bigint, features array<float>"
    model = FactorModel(
        spark.createDataFrame(copies * list(enumerate(vectors)), schema.format("user")),
        spark.createDataFrame(
            [(1, [1.0, 0.5]), (2, [0.5, 1.0])], schema.format("movie")
        ),
    )
    with overridden(spark, {"spark.reelrank.task_scores": 1}):
        actual = collect_sorted_rows(build_prediction_lists(model))
        assert actual == collect_sorted_rows(
            build_lists_from_grid(build_user_movie_grid(model))
        )
    assert len(actual) == copies * len(vectors)
    assert actual[:copies] == copies * [(0, [1, 2], [0.5, 0.5])]


def test_recommends_only_stored_movies_the_user_has_not_rated(spark, odd_dir):
    candidates_sql = """SELECT user_id, list((movie_id, title))
        FROM (SELECT DISTINCT user_id FROM current_export)
        CROSS JOIN (export_averages JOIN stored_movies ON id = movie_id::VARCHAR)
        ANTI JOIN current_export USING (user_id, movie_id)
        GROUP BY user_id"""
    rows_by_user = defaultdict(list)
    for row in sorted(recommendations.recommend_unseen(spark, odd_dir).collect()):
        rows_by_user[row.user_id].append(row)
    for user_id, candidates in query_duckdb(odd_dir, candidates_sql):
        _, ranks, movie_ids, titles, predicted_ratings = zip(*rows_by_user.pop(user_id))
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(movie_ids)) == len(movie_ids)
        assert set(zip(movie_ids, titles)) <= set(candidates)
        assert list(predicted_ratings) == sorted(predicted_ratings, reverse=True)
    assert not rows_by_user


def test_block_size_does_not_change_recommendations(spark, odd_dir, monkeypatch):
    expected_df = recommendations.recommend_unseen(spark, odd_dir)
    monkeypatch.setattr(blocks, "_MIN_RATINGS_PER_MOVIE", 1)
    with overridden(spark, {"spark.reelrank.small_block_ratings": 100}):
        rating_blocks = blocks.RatingBlocks(exported_ratings(spark, odd_dir))
        assert rating_blocks.count > rating_blocks.tasks
        assert_same_rows(recommendations.recommend_unseen(spark, odd_dir), expected_df)


def test_exclusions_per_tile_stay_bounded_as_ratings_grow(spark):
    def count_exclusions(tile):
        yield pa.record_batch({"pairs": [len(tile.excluded)]})

    users_df, movies_df = (
        spark.range(n).selectExpr("id", "array(1D) features") for n in (2_000, 600)
    )
    grid = ScoreGrid(users_df, movies_df)
    for num_ratings in (250_000, 1_000_000):
        seen_df = spark.range(num_ratings).selectExpr(
            "id % 2000 AS id", "id div 2000 AS match_id"
        )
        exclusion_counts_df = grid.map(count_exclusions, "pairs bigint", seen_df)
        total, max_per_tile = exclusion_counts_df.selectExpr(
            "sum(pairs)", "max(pairs)"
        ).first()
        assert total == num_ratings
        assert max_per_tile < 300_000


def test_tile_size_does_not_change_rankings(spark, odd_dir, any_limits):
    with overridden(spark, {"spark.reelrank.tile_exclusions": 20}):
        audiences_df = recommendations.movie_audiences(spark, odd_dir)
        quality_df = evaluation.ranking_quality(spark, odd_dir)
    assert_same_rows(audiences_df, run_reference_sql("movie_audiences", odd_dir))
    assert_same_rows(quality_df, run_reference_sql("ranking_quality", odd_dir))


def test_top_k_is_configurable(spark, odd_dir):
    top_ten = run_reference_sql("top_movies_per_user", odd_dir)
    top_three = top_ten.filter(top_ten["place"].to_numpy() <= 3)
    assert_same_rows(
        recommendations.top_movies_per_user(spark, odd_dir, k=3), top_three
    )
    with pytest.raises(ValueError, match="list length"):
        recommendations.top_movies_per_user(spark, odd_dir, k=0)
