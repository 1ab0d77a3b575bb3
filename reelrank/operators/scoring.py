"""Generate factor model predictions for given pairs, for all pairs, and as top-k lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    isnotnull,
    posexplode,
    struct,
)

from reelrank.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    RATING_KEY_COLUMNS,
    cold_start_status,
    id_as_long,
    shown_rating,
)
from reelrank.functions.vectors import dot
from reelrank.model import FactorModel, vector_length
from reelrank.operators.matrix.arrays import to_lists
from reelrank.operators.matrix.tiles import ScoreGrid, Tile, as_vectors
from reelrank.operators.matrix.top_k import rank_rows, top_matches, top_matches_of_right
from reelrank.operators.ordering import LIST_LENGTH

_LISTS_SCHEMA = (
    "user_id bigint, movie_ids array<bigint>, predicted_ratings array<double>"
)


def filter_to_requested_users(model: FactorModel, requests: DataFrame) -> FactorModel:
    """Filter the model to users that match a request's ``user_ref``, before any scoring."""
    requested_users = requests.select(
        id_as_long("user_ref").alias("user_id")
    ).distinct()
    return FactorModel(
        model.users.join(requested_users, "user_id", "semi"), model.movies
    )


def score_pairs(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``status`` and ``score`` (null for cold starts) to each user-movie pair."""
    status = cold_start_status(isnotnull("user_vector"), isnotnull("movie_vector"))
    score = dot("user_vector", "movie_vector", vector_length(model.movies))
    return (
        pairs.join(
            model.users.selectExpr("user_id", "features AS user_vector"),
            "user_id",
            "left",
        )
        .join(
            model.movies.selectExpr("movie_id", "features AS movie_vector"),
            "movie_id",
            "left",
        )
        .select(*pairs.columns, status.alias("status"), score.alias("score"))
    )


def build_user_movie_grid(model: FactorModel, by_direction: bool = False) -> ScoreGrid:
    """Build a ``ScoreGrid`` with user vectors on the left and movie vectors on the right."""
    users = as_vectors(model.users, "user_id")
    movies = as_vectors(model.movies, "movie_id")
    return ScoreGrid(users, movies, by_direction)


def predict_all_pairs(model: FactorModel) -> DataFrame:
    """Return the ``predicted_rating`` for every user-movie pair."""
    return _score_grid(build_user_movie_grid(model)).select(
        "user_id", "movie_id", shown_rating(col("score")).alias("predicted_rating")
    )


def build_prediction_lists(model: FactorModel) -> DataFrame:
    """Return all ``movie_ids`` and ``predicted_ratings`` per ``user_id``, by descending score."""
    return build_lists_from_grid(build_user_movie_grid(model, by_direction=True))


def build_lists_from_grid(grid: ScoreGrid) -> DataFrame:
    """Compute the output of ``build_prediction_lists`` from a user-movie grid.

    If the movies can be broadcast, each list is built within one tile and no scores are shuffled.
    Users with similar rankings are then adjacent, so their lists compress well on write.
    Otherwise, each tile emits one sorted partial list per user and the partial lists are merged.
    """
    if grid.right_blocks == 1:
        return grid.map_by_direction(
            partial(_build_tile_lists, finish=_round_and_clip), _LISTS_SCHEMA
        )
    partial_lists = grid.map(
        partial(_build_tile_lists, finish=np.asarray), _LISTS_SCHEMA
    )
    list_struct = struct("movie_ids", "predicted_ratings")
    return (
        partial_lists.groupBy("user_id")
        .agg(collect_list(list_struct).alias("pieces"))
        .select(
            "user_id", flatten("pieces.movie_ids"), flatten("pieces.predicted_ratings")
        )
        .toDF("user_id", "movie_ids", "scores")
        .mapInArrow(_merge_partial_lists, _LISTS_SCHEMA)
    )


def rank_predictions(model: FactorModel) -> DataFrame:
    """Explode ``build_prediction_lists`` to one row per user and movie, with rank as ``place``."""
    entries = posexplode("movie_ids").alias("index", "movie_id")
    return (
        build_prediction_lists(model)
        .select("user_id", "predicted_ratings", entries)
        .selectExpr(
            "user_id",
            "movie_id",
            "predicted_ratings[index] AS predicted_rating",
            "index + 1 AS place",
        )
    )


def get_top_movies(
    model: FactorModel, k: int = LIST_LENGTH, seen: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``k`` movies with ``place`` and ``score``, excluding ``seen`` pairs."""
    matches = top_matches(build_user_movie_grid(model), k, _to_grid_cells(seen))
    return matches.toDF("user_id", "place", "movie_id", "score")


def get_top_users(
    model: FactorModel, seen: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each movie's top ``k`` users with ``place`` and ``score``, excluding ``seen`` pairs."""
    matches = top_matches_of_right(
        build_user_movie_grid(model), k, _to_grid_cells(seen)
    )
    return matches.toDF("movie_id", "place", "user_id", "score")


def with_predicted_rating(scored_df: DataFrame) -> DataFrame:
    """Replace the raw ``score`` with the user-facing ``predicted_rating``."""
    return scored_df.withColumn("predicted_rating", shown_rating(col("score"))).drop(
        "score"
    )


def _to_grid_cells(pairs: DataFrame | None) -> DataFrame | None:
    return (
        None
        if pairs is None
        else pairs.select(RATING_KEY_COLUMNS).toDF("id", "match_id")
    )


def _score_grid(grid: ScoreGrid) -> DataFrame:
    return grid.map(_score_tile, "user_id bigint, movie_id bigint, score double")


def _score_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
    for user_ids, scores in tile.scores():
        yield pa.record_batch(
            {
                "user_id": np.repeat(user_ids, len(tile.right.ids)),
                "movie_id": np.tile(tile.right.ids, len(user_ids)),
                "score": scores.ravel(),
            }
        )


def _build_tile_lists(
    tile: Tile, finish: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for user_ids, scores in tile.scores():
        movie_indices, sorted_scores = rank_rows(scores)
        yield _to_list_batch(
            user_ids, tile.right.ids[movie_indices], finish(sorted_scores)
        )


def _merge_partial_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for user_id, movie_list, score_list in zip(*batch.columns):
            movie_ids = movie_list.values.to_numpy()
            scores = score_list.values.to_numpy()
            order = np.lexsort((movie_ids, -scores))[None]
            yield _to_list_batch(
                np.array([user_id.as_py()]),
                movie_ids[order],
                _round_and_clip(scores[order]),
            )


def _round_and_clip(scores: np.ndarray) -> np.ndarray:
    return scores.round(1).clip(MIN_RATING, MAX_RATING)


def _to_list_batch(
    user_ids: np.ndarray, movie_ids: np.ndarray, ratings: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "user_id": user_ids,
            "movie_ids": to_lists(movie_ids),
            "predicted_ratings": to_lists(ratings),
        }
    )
