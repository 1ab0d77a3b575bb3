"""Item-item movie similarity based on co-ratings.

A self-join on ratings would produce n^2 rows for a user with n ratings, so the sums needed for the
correlation are computed as sparse matrix products instead. Movies are hashed into groups, and a
user's ratings in one group form a *basket*. A *tile* holds the baskets of two groups for one shard
of users, and produces one row of partial sums per movie pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, explode, expr, rint, struct

from reelrank.functions.ratings import RATING_KEY_COLUMNS
from reelrank.functions.shards import shard
from reelrank.limits import Limits, partitions_for, parts_needed
from reelrank.operators.matrix.arrays import flatten_lists, iter_groups, list_lengths
from reelrank.operators.neighbours import SIMILARITY_DECIMALS
from reelrank.operators.ordering import LIST_LENGTH, top_per_group
from reelrank.sources.scratch import materialize

MIN_COMMON_USERS = 10

_SUM_COLUMNS = ["n", "x", "y", "xx", "yy", "xy"]
# A variance below this fraction of the sum of squares is rounding error on constant ratings.
_EPSILON = 1e-12
# Smaller groups fit more users per tile, so fewer tiles emit partial sums for each movie pair.
_MIN_GROUPS = 4


def similar_by_ratings(
    current_ratings: DataFrame, k: int = LIST_LENGTH, min_common: int = MIN_COMMON_USERS
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by positive Pearson correlation.

    The correlation is computed over all users who rated both movies, and requires at least
    ``min_common`` such users.
    """
    similarity = (
        f"if(n * xx - x * x > {_EPSILON} * n * xx AND n * yy - y * y > {_EPSILON} * n * yy,"
        " (n * xy - x * y) / sqrt((n * xx - x * x) * (n * yy - y * y)), NULL) AS similarity"
    )
    rank_score = rint(col("similarity") * 10**SIMILARITY_DECIMALS)
    ratings = materialize(
        current_ratings.select(*RATING_KEY_COLUMNS, "rating"), "ratings"
    )
    # Movies with too few raters cannot have neighbours, so this prunes most of the long tail.
    eligible = ratings.groupBy("movie_id").count().filter(col("count") >= min_common)
    neighbours = (
        pair_sums(ratings, materialize(eligible, "movies"), min_common)
        .selectExpr(
            "stack(2, movie_id, neighbour_id, neighbour_id, movie_id) AS (movie_id, neighbour_id)",
            "bigint(n) AS common_users",
            similarity,
        )
        .filter(rank_score > 0)
    )
    return top_per_group(
        neighbours, "movie_id", [rank_score.desc(), "neighbour_id"], k
    ).select("movie_id", "place", "neighbour_id", "common_users", "similarity")


def pair_sums(ratings: DataFrame, movies: DataFrame, min_common: int = 1) -> DataFrame:
    """Aggregate co-ratings for each unordered (``movie_id``, ``neighbour_id``) pair.

    ``n`` counts the common raters and must be at least ``min_common``. The other columns sum their
    ratings ``x`` and ``y`` and the products. Without a ``rating`` column, only ``n`` is computed.
    ``movies`` lists the movies to include, each with its rating ``count``.
    """
    sums = _SUM_COLUMNS if "rating" in ratings.columns else ["n"]
    schema = "movie_id bigint, neighbour_id bigint, " + ", ".join(
        f"{s} double" for s in sums
    )
    return (
        _tiled_baskets(ratings, movies)
        .groupBy("low", "high", "share")
        .applyInArrow(lambda tile: _sums_in_tile(tile, sums, min_common), schema)
        .groupBy("movie_id", "neighbour_id")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .filter(col("n") >= min_common)
    )


def _tiled_baskets(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Replicate each basket to every tile (``low``, ``high``, ``share``) where it forms pairs."""
    spark = ratings.sparkSession
    limits = Limits.of(spark)
    n_groups = max(_MIN_GROUPS, parts_needed(movies.count(), limits.tile_movies))
    movie_group = shard("movie_id", n_groups).alias("group")
    sizes = dict(movies.groupBy(movie_group).sum("count").collect())
    counts = expr(
        f"array({', '.join(f'{sizes.get(group, 0)}L' for group in range(n_groups))})"
    )
    n_shards = ceil((counts[col("low")] + counts[col("high")]) / limits.tile_ratings)
    n_tiles = n_groups * (
        n_groups + parts_needed(sum(sizes.values()), limits.tile_ratings)
    )
    fields = [name for name in ("movie_id", "rating") if name in ratings.columns]
    # Repartition by user so that the basket aggregation and the window share one shuffle.
    return (
        ratings.join(movies, "movie_id")
        .repartition("user_id")
        .groupBy("user_id", movie_group)
        .agg(collect_list(struct(*fields)).alias("basket"))
        .withColumn(
            "rated_groups", collect_list("group").over(Window.partitionBy("user_id"))
        )
        .withColumn("other", explode("rated_groups"))
        .filter("other != group OR size(basket) > 1")
        .selectExpr(
            "user_id",
            "group",
            *(f"basket.{name} AS {name}s" for name in fields),
            "least(group, other) AS low",
            "greatest(group, other) AS high",
        )
        .withColumns(
            {"share": shard("user_id", n_shards), "has_all_users": n_shards == 1}
        )
        .repartition(partitions_for(spark, n_tiles), "low", "high", "share")
    )


def _sums_in_tile(tile: pa.Table, sum_cols: list[str], min_common: int) -> pa.Table:
    """Compute partial sums for each unordered movie pair with common raters in the tile."""
    # Every user has a basket on both sides, so sorting by user aligns the rows.
    low, high = (
        tile.filter(pc.equal(tile["group"], tile[side])).sort_by("user_id")
        for side in ("low", "high")
    )
    ratings = [
        flatten_lists(side["ratings"])
        for side in (low, high)
        if "ratings" in side.column_names
    ]
    user_idx = np.repeat(np.arange(low.num_rows), list_lengths(low["movie_ids"]))
    basket_sizes = list_lengths(high["movie_ids"])
    basket_ends = basket_sizes.cumsum()
    neighbour_ids, neighbour_idx = np.unique(
        flatten_lists(high["movie_ids"]), return_inverse=True
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    min_count = max(min_common, 1) if tile["has_all_users"][0].as_py() else 1
    pairs, sums = [], []
    for movie_id, low_idx in iter_groups(flatten_lists(low["movie_ids"])):
        sizes = basket_sizes[user_idx[low_idx]]
        high_idx = np.arange(sizes.sum()) + np.repeat(
            basket_ends[user_idx[low_idx]] - sizes.cumsum(), sizes
        )
        terms = [None]
        if ratings:
            x = np.repeat(ratings[0][low_idx], sizes)
            y = ratings[1][high_idx]
            terms += [x, y, x * x, y * y, x * y]
        sum_by_neighbour = partial(
            np.bincount, neighbour_idx[high_idx], minlength=len(neighbour_ids)
        )
        totals = np.array([sum_by_neighbour(term) for term in terms], np.float64)
        mask = (totals[0] >= min_count) & (
            (neighbour_ids > movie_id) | (not is_diagonal)
        )
        pairs.append(np.array([np.full(mask.sum(), movie_id), neighbour_ids[mask]]))
        sums.append(totals[:, mask])
    return pa.table(
        [*np.hstack(pairs), *np.hstack(sums)], ["movie_id", "neighbour_id", *sum_cols]
    )
