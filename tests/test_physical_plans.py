"""Tests for the physical plan properties that scalability depends on."""

import re
from contextlib import redirect_stdout
from io import StringIO

import numpy as np
from pyspark.sql.functions import desc
from reelrank.operators.als.blocks import RatingBlocks
from reelrank.operators.joins import join_aggregate
from reelrank.operators.ordering import top_per_group, with_global_row_number
from reelrank.operators.sizes import RatingSizes, with_user_salt
from reelrank.operators.uploads import get_accepted_ratings
from reelrank.plans import recommendations, scoring
from reelrank.plans.inputs import exported_ratings
from reelrank.session import overridden
from reelrank.sources.inputs import read_table
from reelrank.sources.table import Table
from tests.support import collect_sorted_rows


def get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_current_ratings_use_filter_pushdown_and_partial_aggregation_with_one_shuffle(
    spark, odd_dir
):
    plan = get_query_plan(exported_ratings(spark, odd_dir))
    operators = re.findall(r"\w+Aggregate|Exchange", plan)
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]
    assert "PushedFilters: [IsNotNull(" in plan


def test_scans_prune_unused_columns(spark, odd_dir):
    plan = get_query_plan(scoring.score_feed_pairs(spark, odd_dir))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan


def test_valid_upload_lines_need_one_regex_match_and_no_shuffle(spark, odd_dir):
    plan = get_query_plan(
        get_accepted_ratings(read_table(spark, odd_dir, "upload_lines"))
    )
    assert (plan.count("RLIKE"), plan.count("Exchange")) == (1, 0)


def test_scoring_above_broadcast_limit_uses_no_joins(spark, odd_dir, tight_limits):
    plan = get_query_plan(recommendations.top_movies_per_user(spark, odd_dir))
    assert not re.search("Join|Cartesian|Broadcast", plan)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    plan = get_query_plan(top_per_group(df, "key", ["id"], 3))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_global_row_number(spark.range(500), desc("id"))
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (number, 500 - number) for number in range(500)
    ]


def test_join_aggregate_splits_skewed_partition(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS load"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }
    with overridden(spark, skew_join_conf):
        joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_query_plan(joined_df)


def test_rewrite_does_not_shuffle_replaced_rows(
    spark, tmp_path, tight_limits, monkeypatch
):
    payload_expr = "transform(sequence(1, 1000), i -> xxhash64(id, i)) AS load"
    wide_table = Table(spark, str(tmp_path), "id bigint, load array<bigint>", ["id"])
    wide_table.replace(spark.range(1_000).selectExpr("id", payload_expr))
    updates_df = spark.range(10, 1_000).selectExpr("id", "array(id) AS load")
    captured_dfs = []
    monkeypatch.setattr(wide_table, "replace", lambda df, _tag: captured_dfs.append(df))
    wide_table.upsert_and_rewrite(updates_df, updates_df.select("id"))
    [rewritten_df] = captured_dfs
    assert [len(payload) for _, payload in collect_sorted_rows(rewritten_df)] == [
        1_000
    ] * 10 + [1] * 990
    size_units = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=[\d.]+ (\w+)",
        get_query_plan(rewritten_df, "formatted"),
    )
    assert size_units and set(size_units) <= {"B", "KiB"}


def test_salting_splits_skewed_user(spark):
    ratings_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS user_id", "id AS movie_id"
    )
    with overridden(spark, {"spark.reelrank.hot_ratings": 100}):
        salted_df = with_user_salt(ratings_df, RatingSizes.of(ratings_df))
    group_sizes = [
        size for *_, size in salted_df.groupBy("user_id", "part").count().collect()
    ]
    assert sum(group_sizes) == 3_000
    assert max(group_sizes) < 150
