"""Nearest-neighbour search over the movie and user vectors of a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint

from reelrank.functions.vectors import l2_normalize
from reelrank.operators.catalogue import filter_stored_movies, with_stored_title
from reelrank.operators.matrix.approximate import approximate_matches
from reelrank.operators.matrix.tiles import ScoreGrid, as_vectors
from reelrank.operators.matrix.top_k import top_matches
from reelrank.operators.ordering import LIST_LENGTH

# Similarities equal to this many decimals are ties, so floating-point noise does not affect ranks.
SIMILARITY_DECIMALS = 9


def similar_movies(
    vectors: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each movie's ``k`` nearest other movies in ``movies`` by cosine similarity."""
    normalized = unit_vectors(as_vectors(vectors, "movie_id"))
    grid = ScoreGrid(normalized, filter_stored_movies(normalized, movies, "id"))
    nearest = top_matches(grid, k, decimals=SIMILARITY_DECIMALS, others_only=True)
    return with_stored_title(nearest, movies, "match_id").selectExpr(
        "id AS movie_id",
        "place",
        "match_id AS neighbour_id",
        "title AS neighbour_title",
        "score AS similarity",
    )


def similar_users(
    vectors: DataFrame, k: int = LIST_LENGTH, recall: float = 0.9
) -> DataFrame:
    """Approximate each user's ``k`` nearest other users by cosine, without comparing all pairs."""
    normalized = unit_vectors(as_vectors(vectors, "user_id"))
    nearest = approximate_matches(
        normalized,
        normalized,
        k,
        recall,
        decimals=SIMILARITY_DECIMALS,
        others_only=True,
    )
    scale = 10**SIMILARITY_DECIMALS
    rounded = nearest.withColumn("score", rint(col("score") * scale) / scale)
    return rounded.toDF("user_id", "place", "neighbour_id", "similarity")


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize ``features``. Zero vectors cannot be normalized and are dropped."""
    nonzero = vectors.filter("array_max(features) != 0 OR array_min(features) != 0")
    return nonzero.withColumn("features", l2_normalize(col("features")))
