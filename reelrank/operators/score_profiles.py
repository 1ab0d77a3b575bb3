"""Compute per-movie prediction statistics over all users without materializing the predictions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.functions.ratings import MAX_RATING, MIN_RATING
from reelrank.functions.shards import shard
from reelrank.limits import parts_needed
from reelrank.model import FactorModel
from reelrank.operators.matrix.arrays import (
    flatten_lists,
    iter_groups,
    iter_slices,
    to_lists,
)
from reelrank.operators.matrix.tiles import CHUNK_SCORES, Tile, product
from reelrank.operators.matrix.top_k import best_of_scores, top_matches
from reelrank.operators.ordering import LIST_LENGTH
from reelrank.operators.scoring import build_user_movie_grid

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A quantile summary stores the middle score of each of this many equal-frequency bins, which
# limits the rank error to 0.125 %.
_SUMMARY_POINTS = 400
_QUANTILE_LEVELS = (np.arange(_SUMMARY_POINTS) + 0.5) / _SUMMARY_POINTS
_SUMMARY_SCHEMA = (
    "movie_id bigint, origin bigint, user_count bigint, points array<double>"
)
_TOTALS_SCHEMA = "movie_id bigint, users bigint, tenths bigint, low bigint, high bigint, listed bigint"
_MERGE_FAN_IN = 64
_MOVIES_PER_MERGE = 128


def compute_exposure(model: FactorModel) -> DataFrame:
    """Return each movie's top-k list count, mean prediction and counts of clipped predictions."""
    grid = build_user_movie_grid(model)
    has_single_movie_block = grid.right_blocks == 1
    totals = grid.map(
        partial(_compute_tile_totals, with_lists=has_single_movie_block), _TOTALS_SCHEMA
    )
    if not has_single_movie_block:
        # No tile contains all movies, so the top-k lists need a separate pass.
        top_k_entries = top_matches(grid, LIST_LENGTH).selectExpr(
            "match_id AS movie_id", "1L AS listed"
        )
        totals = totals.unionByName(top_k_entries, allowMissingColumns=True)
    return (
        model.movies.select("movie_id")
        .unionByName(totals, allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(
            F.sum("listed").alias("top_ten_users"),
            (F.sum("tenths") / F.sum("users") / 10).alias("mean_predicted"),
            F.sum("low").alias("too_low"),
            F.sum("high").alias("too_high"),
        )
        .fillna({"top_ten_users": 0, "too_low": 0, "too_high": 0})
    )


def estimate_score_quantiles(model: FactorModel) -> DataFrame:
    """Estimate the ``QUANTILES`` of each movie's scores across all users.

    Each tile builds quantile summaries, which are merged by tree aggregation. There is no
    sampling, so the rank error has a hard bound: 0.125 % per level, under 1 % for 10^12 users.
    """
    grid = build_user_movie_grid(model)
    summaries = grid.map(_compute_tile_summaries, _SUMMARY_SCHEMA)
    movie_shard = shard("movie_id", parts_needed(grid.right_rows, _MOVIES_PER_MERGE))
    summaries_per_movie = grid.left_blocks
    while summaries_per_movie > 1:
        summaries_per_movie = parts_needed(summaries_per_movie, _MERGE_FAN_IN)
        merge_groups = summaries.groupBy(
            movie_shard, shard("origin", summaries_per_movie)
        )
        summaries = merge_groups.applyInArrow(_merge_summaries, _SUMMARY_SCHEMA)
    estimates = (
        col("points")[int(q * _SUMMARY_POINTS)].alias(name)
        for name, q in QUANTILES.items()
    )
    return (
        model.movies.join(summaries, "movie_id", "left")
        .select("movie_id", "user_count", *estimates)
        .fillna({"user_count": 0})
    )


def _compute_tile_totals(tile: Tile, with_lists: bool) -> Iterator[pa.RecordBatch]:
    min_tenths = MIN_RATING * 10
    max_tenths = MAX_RATING * 10
    movie_ids = tile.right.ids
    clipped_sums, low_counts, high_counts, top_k_counts = np.zeros(
        (4, len(movie_ids)), np.int64
    )
    for user_ids, scores in tile.scores():
        tenths = np.rint(scores * 10)
        clipped_sums += tenths.clip(min_tenths, max_tenths).sum(axis=0).astype(np.int64)
        low_counts += (tenths < min_tenths).sum(axis=0)
        high_counts += (tenths > max_tenths).sum(axis=0)
        if with_lists:
            top_k = best_of_scores(user_ids, movie_ids, scores, LIST_LENGTH)
            np.add.at(top_k_counts, movie_ids.searchsorted(top_k["match_id"]), 1)
    user_counts = np.full_like(clipped_sums, len(tile.left.ids))
    totals = {
        "users": user_counts,
        "tenths": clipped_sums,
        "low": low_counts,
        "high": high_counts,
        "listed": top_k_counts,
    }
    yield pa.record_batch({"movie_id": movie_ids, **totals})


def _compute_tile_summaries(tile: Tile) -> Iterator[pa.RecordBatch]:
    users, movies = tile.left, tile.right
    user_factors_t = np.ascontiguousarray(users.values.T)
    ranks = (_QUANTILE_LEVELS * len(users.ids)).astype(int)
    for chunk in iter_slices(len(movies.ids), CHUNK_SCORES // len(users.ids)):
        movie_ids = movies.ids[chunk]
        yield pa.record_batch(
            {
                "movie_id": movie_ids,
                "origin": np.full_like(movie_ids, users.ids[0]),
                "user_count": np.full_like(movie_ids, len(users.ids)),
                "points": to_lists(
                    np.sort(product(movies.values[chunk], user_factors_t))[:, ranks]
                ),
            }
        )


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    user_counts = summaries["user_count"].to_numpy()
    points = flatten_lists(summaries["points"]).reshape(-1, _SUMMARY_POINTS)
    movie_ids = []
    merged_counts = []
    merged_points = []
    for movie_id, rows in iter_groups(summaries["movie_id"].to_numpy()):
        scores = points[rows].ravel()
        order = np.argsort(scores, kind="stable")
        cum_weights = np.repeat(user_counts[rows], _SUMMARY_POINTS)[order].cumsum()
        movie_ids.append(movie_id)
        merged_counts.append(user_counts[rows].sum())
        merged_points.append(
            scores[
                order[np.searchsorted(cum_weights, _QUANTILE_LEVELS * cum_weights[-1])]
            ]
        )
    return pa.table(
        {
            "movie_id": movie_ids,
            "origin": np.full(len(movie_ids), summaries["origin"].to_numpy().min()),
            "user_count": merged_counts,
            "points": to_lists(np.array(merged_points)),
        }
    )
