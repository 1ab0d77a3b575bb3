"""Estimate vectors for cold-start movies from the genres and vectors of known movies.

Each estimate is the mean known vector plus one *offset* per genre. The offsets are fitted by ridge
regression, with the penalty scaled by each genre's known movie count, so the solution is unique.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode_outer, expr, lit

from reelrank.functions.ratings import id_as_long
from reelrank.functions.titles import parse_genres
from reelrank.limits import Limits
from reelrank.model import vector_length
from reelrank.operators.matrix.arrays import to_lists, to_matrix
from reelrank.sources.schemas import ESTIMATED_VECTORS
from reelrank.sources.scratch import materialize

_TOLERANCE = 1e-11
_MAX_STEPS = 2_000


def movie_genres(*catalogues: DataFrame) -> DataFrame:
    """Return the distinct (``movie_id``, ``genre``) pairs across the given catalogues.

    Rows without genres get a null ``genre``. Rows whose ``id`` is not a canonical decimal integer
    are dropped.
    """
    movies = reduce(
        DataFrame.union, (table.select("id", "genres") for table in catalogues)
    )
    genre = explode_outer(parse_genres(col("genres")))
    exploded = movies.select(id_as_long("id").alias("movie_id"), genre.alias("genre"))
    return exploded.filter("movie_id IS NOT NULL").distinct()


def estimate_vectors(
    genres: DataFrame, vectors: DataFrame, reg_param: float
) -> DataFrame:
    """Return ``features`` and ``genres_used`` for each movie from ``movie_genres`` with no vector.

    Genres without a known movie are ignored. If no movie is known, the result is empty.
    """
    genres = materialize(genres, "genres")
    known_vectors = materialize(vectors.join(genres, "movie_id", "semi"), "vectors")
    dims = range(vector_length(known_vectors))
    if not dims:
        return vectors.sparkSession.createDataFrame([], ESTIMATED_VECTORS)
    values = [col("features")[dim].cast("double") for dim in dims]
    means = known_vectors.agg(*map(avg, values)).first()
    members = genres.filter("genre IS NOT NULL").join(known_vectors, "movie_id")
    targets = members.groupBy("genre").agg(
        F.count("*").alias("movies"),
        array(*(F.sum(values[dim] - means[dim]) for dim in dims)).alias("target"),
    )
    targets = materialize(targets, "genre-sums")
    count = targets.count()
    fits_on_driver = (
        count * (count + len(dims)) <= Limits.of(genres.sparkSession).broadcast_values
    )
    solve = _solve_directly if fits_on_driver else _solve_iteratively
    offsets = solve(members.select("movie_id", "genre"), targets, reg_param)
    offset_sums = (expr(f"coalesce(sum(offset[{dim}]), 0)") for dim in dims)
    return (
        genres.join(known_vectors, "movie_id", "left_anti")
        .join(offsets, "genre", "left")
        .groupBy("movie_id")
        .agg(
            F.count("offset").cast("int").alias("genres_used"),
            array(*(offset + mean for offset, mean in zip(offset_sums, means))).alias(
                "features"
            ),
        )
    )


def _solve_directly(
    members: DataFrame, targets: DataFrame, reg_param: float
) -> DataFrame:
    """Solve for each genre's ``offset`` on the driver, when the normal equations are small."""
    genre_pairs = members.join(members.toDF("movie_id", "other"), "movie_id")
    counts = genre_pairs.groupBy("genre", "other").count().toArrow()
    sums = targets.toArrow().sort_by("genre")
    row, column = (
        pc.index_in(counts[key], sums["genre"]).to_numpy() for key in ("genre", "other")
    )
    matrix = np.diag(reg_param * sums["movies"].to_numpy())
    matrix[row, column] += counts["count"].to_numpy()
    offsets = to_lists(np.linalg.solve(matrix, to_matrix(sums["target"])))
    solution = pa.table({"genre": sums["genre"], "offset": offsets})
    return materialize(members.sparkSession.createDataFrame(solution), "genre-offsets")


def _solve_iteratively(
    members: DataFrame, targets: DataFrame, reg_param: float
) -> DataFrame:
    """Solve for each genre's ``offset`` by conjugate gradient, preconditioned by genre size.

    This scales to any number of genres: the matrix is never built, and each iteration collects
    only four scalars per vector dimension to the driver.
    """
    members = materialize(members, "genres")
    state = targets.selectExpr(
        "genre", "movies", "posexplode(target) AS (entry, residual)"
    )
    state = state.selectExpr("*", "0D AS offset", "residual / movies AS direction")
    for _ in range(_MAX_STEPS):
        state = materialize(_with_matvec(state, members, reg_param), "genre-offsets")
        sums = state.groupBy("entry").agg(
            expr("sum(residual * residual / movies)"),
            expr("sum(direction * image)"),
            expr("sum(residual * image / movies)"),
            expr("sum(image * image / movies)"),
        )
        _, error, curvature, cross_term, image_sq = np.array(sorted(sums.collect())).T
        # The preconditioned matrix's eigenvalues are >= reg_param, bounding each dimension's error.
        if error.max() <= (_TOLERANCE * reg_param) ** 2:
            offset = expr(
                "sort_array(collect_list(struct(entry, offset))).offset AS offset"
            )
            return materialize(state.groupBy("genre").agg(offset), "genre-offsets")
        alpha = _safe_divide(error, curvature)
        beta = _safe_divide(
            (error - 2 * alpha * cross_term + alpha**2 * image_sq).clip(min=0), error
        )
        residual = col("residual") - _lookup_by_entry(alpha) * col("image")
        state = state.withColumns(
            {
                "offset": col("offset") + _lookup_by_entry(alpha) * col("direction"),
                "residual": residual,
                "direction": residual / col("movies")
                + _lookup_by_entry(beta) * col("direction"),
            }
        )
    raise ArithmeticError(
        f"The genres' offsets did not settle within {_MAX_STEPS} steps"
    )


def _with_matvec(state: DataFrame, members: DataFrame, reg_param: float) -> DataFrame:
    """Add ``image``, the matrix times ``direction``, by aggregating per movie, then per genre."""
    by_movie = members.join(state, "genre").groupBy("movie_id", "entry")
    movie_totals = by_movie.agg(F.sum("direction").alias("total"))
    by_genre = members.join(movie_totals, "movie_id").groupBy("genre", "entry")
    genre_totals = by_genre.agg(F.sum("total").alias("total"))
    matvec = col("total") + reg_param * col("movies") * col("direction")
    return (
        state.join(genre_totals, ["genre", "entry"])
        .withColumn("image", matvec)
        .drop("total")
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _lookup_by_entry(values: np.ndarray) -> Column:
    return lit(values.tolist())[col("entry")]
