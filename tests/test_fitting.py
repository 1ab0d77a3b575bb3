"""Tests for ALS fitting, refitting and fold-in against a least-squares reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.jobs.models import refit_and_save
from reelrank.model import FactorModel
from reelrank.operators.als.blocks import RatingBlocks
from reelrank.plans.inputs import exported_ratings, saved_model, saved_params
from reelrank.sources.models import load_model_params
from tests.brute_force import (
    run_als,
    assert_same_vectors,
    load_ratings,
    rmse,
    load_vectors,
    collect_vectors,
)
from tests.odd_tables import ITERATIONS, PENALTY
from tests.support import collect_sorted_rows, stopped_after


def extract_model(factors_df):
    users_df, movies_df = (
        factors_df.filter(f"side = '{side}'")
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
        for side in ("user", "movie")
    )
    return FactorModel(users_df, movies_df)


def collect_model_vectors(model):
    return collect_vectors(model.users, "user_id"), collect_vectors(
        model.movies, "movie_id"
    )


def counts(ratings):
    return sorted(Counter(entity_id for entity_id, _, _ in ratings).items())


def test_block_size_stays_bounded_as_ratings_grow(spark):
    def count_ratings(block, _shared):
        yield pa.record_batch({"ratings": [len(block.rating)]})

    for num_ratings in (400_000, 1_600_000):
        ratings_df = spark.range(num_ratings).selectExpr(
            "id div 9 user_id", "id % 50 movie_id", "3 rating"
        )
        block_sizes_df = RatingBlocks(ratings_df, cores=2).map(
            count_ratings, "ratings bigint", []
        )
        total, max_block_size = block_sizes_df.selectExpr(
            "sum(ratings)", "max(ratings)"
        ).first()
        assert total == num_ratings
        assert max_block_size < 220_000


def test_each_arrow_batch_contains_one_block(spark):
    def count_blocks_per_batch(batches):
        for batch in batches:
            yield pa.record_batch({"blocks": [batch.num_rows]})

    ratings_df = spark.range(1_000_000).selectExpr(
        "id div 9 user_id", "id % 50 movie_id", "3 rating"
    )
    original_conf = spark.conf.getAll
    with RatingBlocks(ratings_df, cores=2) as blocks:
        batch_sizes = collect_sorted_rows(
            blocks._packed.mapInArrow(count_blocks_per_batch, "blocks bigint")
        )
    assert blocks.count > blocks.tasks
    assert batch_sizes == [(1,)] * blocks.count
    assert spark.conf.getAll == original_conf


def test_interrupted_warm_start_resumes_with_same_result(spark, odd_dir, store):
    params = saved_params(spark, odd_dir)
    job_args = (
        store,
        exported_ratings(spark, odd_dir),
        saved_model(spark, odd_dir).movies,
        params,
        "w",
    )
    with stopped_after("refit_progress", writes=2):
        refit_and_save(*job_args)
    _, movie_vectors = collect_model_vectors(refit_and_save(*job_args))
    initial_vectors = load_vectors(odd_dir, "movie")
    assert_same_vectors(
        movie_vectors,
        run_als(load_ratings(odd_dir), initial_vectors, PENALTY, ITERATIONS)[1],
    )
    assert store.refit_progress.version() == ITERATIONS - 1
    assert load_model_params(spark, store.model_folder) == params
