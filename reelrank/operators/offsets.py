"""Mean ratings adjusted for user and movie bias, with shrinkage for small sample sizes."""

from __future__ import annotations

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from reelrank.functions.ratings import RATING_KEY_COLUMNS
from reelrank.operators.joins import join_aggregate
from reelrank.operators.sizes import RatingSizes, estimate_num_blocks, with_user_salt
from reelrank.sources.scratch import materialize

SHRINKAGE = 5.0
TOLERANCE = 1e-9

_MAX_STEPS = 2_000


def adjusted_means(
    current_ratings: DataFrame,
    shrinkage: float = SHRINKAGE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute each user's and movie's ``adjusted_mean``: the global mean plus its offset.

    The offsets minimise ``sum((rating - mean - user offset - movie offset)^2)`` plus an L2 penalty
    weighted by ``shrinkage``, and each is within ``tolerance`` of the exact solution. User offsets
    can be derived from the movie offsets, which leaves one linear equation per movie.
    """
    ratings = materialize(
        current_ratings.select(*RATING_KEY_COLUMNS, "rating"), "ratings"
    )
    mean = ratings.agg(avg("rating")).first()[0] or 0.0
    ratings = ratings.select(
        *RATING_KEY_COLUMNS, (col("rating") - mean).alias("excess")
    )
    with _RatingsByUser(ratings) as by_user:
        movies = _solve(by_user, shrinkage, tolerance)
    users = (
        ratings.join(movies.select("movie_id", "offset"), "movie_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("rating_count"),
            (expr("sum(excess - offset)") / (count("*") + shrinkage)).alias("offset"),
        )
    )
    return (
        users.selectExpr("'user' AS side", "user_id AS id", "rating_count", "offset")
        .union(movies.selectExpr("'movie'", "movie_id", "rating_count", "offset"))
        .select(
            "side", "id", "rating_count", (col("offset") + mean).alias("adjusted_mean")
        )
    )


class _RatingsByUser:
    """Ratings partitioned by user and cached, so iterations aggregate per user without a shuffle.

    Users with too many ratings for one task are not cached and use a skew-aware join instead.
    """

    def __init__(self, ratings: DataFrame) -> None:
        sizes = RatingSizes.of(ratings)
        salted = with_user_salt(ratings, sizes)
        num_partitions = estimate_num_blocks(ratings.sparkSession, sizes.ratings)
        self._split = (
            salted.filter("part IS NOT NULL").drop("part")
            if sizes.split_users
            else None
        )
        self._whole = (
            salted.filter("part IS NULL")
            .drop("part")
            .repartition(num_partitions, "user_id")
        )

    def __enter__(self) -> Self:
        self._whole.persist().count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._whole.unpersist()

    def with_user_totals(
        self, *aggs: Column, movies: DataFrame | None = None
    ) -> DataFrame:
        """Add per-user aggregates to each rating, computed after joining ``movies`` if given."""

        def aggregate_by_user(ratings: DataFrame) -> DataFrame:
            df = ratings if movies is None else ratings.join(movies, "movie_id")
            return df.groupBy("user_id").agg(*aggs)

        joined = self._whole.join(
            aggregate_by_user(self._whole).hint("shuffle_hash"), "user_id"
        )
        if self._split is None:
            return joined
        return joined.union(
            join_aggregate(self._split, aggregate_by_user(self._split), "user_id")
        )


def _solve(ratings: _RatingsByUser, shrinkage: float, tolerance: float) -> DataFrame:
    """Solve for the movie offsets by conjugate gradient with a Jacobi (diagonal) preconditioner.

    Alternating between user and movie updates would take about ten times as many passes.
    """
    state = _build_equations(ratings, shrinkage)
    for _ in range(_MAX_STEPS):
        state = materialize(_with_matvec(state, ratings, shrinkage), "offsets")
        stats = state.selectExpr(
            "sum(residual * residual / diagonal) AS size",
            "sum(direction * image) AS curvature",
            "sum(residual * image / diagonal) AS overlap",
            "sum(image * image / diagonal) AS image_size",
            "coalesce(max(abs(residual) / row_sum), 0) AS error_bound",
        ).first()
        if stats.error_bound <= tolerance:
            return state
        alpha = stats.size / stats.curvature
        beta = (
            stats.size - 2 * alpha * stats.overlap + alpha**2 * stats.image_size
        ) / stats.size
        residual = col("residual") - alpha * col("image")
        state = state.withColumns(
            {
                "offset": col("offset") + alpha * col("direction"),
                "residual": residual,
                "direction": residual / col("diagonal") + beta * col("direction"),
            }
        )
    raise ArithmeticError(f"The offsets did not converge in {_MAX_STEPS} steps")


def _build_equations(ratings: _RatingsByUser, shrinkage: float) -> DataFrame:
    """Build the initial solver state, with one equation per movie and all offsets set to zero.

    The matrix is diagonally dominant with no positive off-diagonal entries, so the error of every
    offset is bounded by ``max(abs(residual) / row_sum)``.
    """
    weight = count("*") + shrinkage
    aggs = (F.sum("excess") / weight).alias("user_excess"), (shrinkage / weight).alias(
        "slack"
    )
    movies = (
        ratings.with_user_totals(*aggs)
        .groupBy("movie_id")
        .agg(
            count("*").alias("rating_count"),
            weight.alias("diagonal"),
            (F.sum("slack") + shrinkage).alias("row_sum"),
            expr("sum(excess - user_excess) AS residual"),
        )
    )
    return materialize(movies, "offsets").selectExpr(
        "*", "0D AS offset", "residual / diagonal AS direction"
    )


def _with_matvec(
    state: DataFrame, ratings: _RatingsByUser, shrinkage: float
) -> DataFrame:
    """Add ``image``, the product of the coefficient matrix and the ``direction`` vector."""
    user_term = (F.sum("direction") / (count("*") + shrinkage)).alias("absorbed")
    by_movie = (
        ratings.with_user_totals(
            user_term, movies=state.select("movie_id", "direction")
        )
        .groupBy("movie_id")
        .agg(F.sum("absorbed").alias("absorbed"))
    )
    matvec = expr("diagonal * direction - absorbed")
    return state.join(by_movie, "movie_id").withColumn("image", matvec).drop("absorbed")
