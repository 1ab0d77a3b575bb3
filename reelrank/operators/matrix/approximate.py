"""Approximate top-k matching using a candidate set per cluster.

Left vectors with similar directions have similar top matches. They are grouped by k-means into
about sqrt(n) clusters, and each cluster is scored only against its *candidates*: the right vectors
that score within a margin of its centroid's top k. The margin is calibrated on the exact matches of
a sample of vectors, and scales with the cluster's spread.

Centroids, candidates and their products remain DataFrames; only scalars are collected. All sampling
uses a hash of the id, so the result does not depend on the file layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    percentile,
    pmod,
    posexplode,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelrank.functions.shards import explode_shards, shard
from reelrank.functions.vectors import dot, norm, l2_normalize
from reelrank.limits import Limits, parts_needed
from reelrank.model import DEFAULT_SEED
from reelrank.operators.matrix.arrays import to_lists
from reelrank.operators.matrix.tiles import (
    LEFT,
    RIGHT,
    ScoreGrid,
    Tile,
    map_tiles,
    collect_vector_stats,
)
from reelrank.operators.matrix.top_k import (
    MATCHES,
    best_in_tile,
    merge_matches,
    top_matches,
    top_matches_of_right,
)
from reelrank.operators.ordering import check_list_length, top_per_group
from reelrank.sources.scratch import materialize

_LLOYD_STEPS = 2
_TRIALS_PER_CLUSTER = 4
# Scale for fixed-point sums, which do not depend on summation order.
_FIXED_POINT = 2**20
# Tolerance below a threshold, so that rounding error cannot exclude the vector that defined it.
_EPSILON = 1e-9


def approximate_matches(
    left: DataFrame,
    right: DataFrame,
    k: int,
    recall: float,
    *,
    decimals: int | None = None,
    others_only: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate ``top_matches``, finding roughly a ``recall`` fraction of the true top matches.

    Scores are exact, and every left id gets ``k`` matches if the right table has enough rows.
    """
    check_list_length(k)
    spark = left.sparkSession
    min_candidates = k + others_only
    left = left.withColumn("features", col("features").cast("array<double>"))
    right = materialize(_limit_duplicate_vectors(right, min_candidates), "candidates")
    left_count, right_count, dim = collect_vector_stats(left, right)
    if not left_count or not right_count:
        return spark.createDataFrame([], MATCHES)

    num_clusters = math.isqrt(left_count)
    id_hash = xxhash64(lit(seed), "id")
    is_sampled = pmod(id_hash, max(num_clusters // _TRIALS_PER_CLUSTER, 1)) == 0
    centroids = _cluster_centres(left, num_clusters, id_hash)
    members = materialize(_assign_clusters(left, centroids), "cluster-members")
    profiles = materialize(
        _build_cluster_profiles(centroids, members, right, min_candidates), "clusters"
    )

    sample = members.filter(is_sampled & col("cosine").isNotNull())
    exact = top_matches_of_right(
        ScoreGrid(right, sample.select(left.columns)), min_candidates
    )
    exact = exact.filter("id != match_id") if others_only else exact
    ground_truth = exact.join(sample.select("id", "cluster"), "id").join(
        right.selectExpr("id AS match_id", "features"), "match_id"
    )
    score_gap = (col("best") - dot("features", "centre", dim)) / col("spread")
    margin = (
        ground_truth.join(profiles, "cluster")
        .agg(percentile(score_gap, recall))
        .first()[0]
    )

    candidates = materialize(
        _select_candidates(profiles, right, max(margin or 0, 0)), "shortlists"
    )
    tiled_df, max_parts = _assign_tiles(members, candidates)
    num_tiles = parts_needed(left_count * max_parts, Limits.of(spark).tile_rows)
    top_k_func = partial(best_in_tile, k=k, decimals=decimals, others_only=others_only)
    matches = map_tiles(
        tiled_df,
        max(num_tiles, spark.sparkContext.defaultParallelism),
        top_k_func,
        MATCHES,
    )
    return matches if max_parts == 1 else merge_matches(matches, k, decimals)


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids among identical vectors; the rest always lose ties."""
    hashed = vectors.withColumn("digest", xxhash64("features"))
    return top_per_group(hashed, "digest", ["id"], max_copies).select(vectors.columns)


def _cluster_centres(
    vectors: DataFrame, num_clusters: int, id_hash: Column
) -> DataFrame:
    """Run spherical k-means and return up to ``num_clusters`` centroids of norm 1 or 0."""
    initial = vectors.orderBy(norm(col("features")) == 0, id_hash).limit(num_clusters)
    centroids = materialize(
        initial.withColumn("features", _normalize_if_nonzero("features")), "centres"
    )
    for _ in range(_LLOYD_STEPS):
        sums = (
            _assign_clusters(vectors, centroids)
            .select("cluster", posexplode(_normalize_if_nonzero("features")))
            .groupBy("cluster", "pos")
            .agg(_exact_sum(col("col")).alias("total"))
            .groupBy(col("cluster").alias("id"))
            .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("sum"))
        )
        centroids = materialize(
            sums.select("id", _normalize_if_nonzero("sum").alias("features")), "centres"
        )
    return centroids


def _assign_clusters(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each vector's nearest ``cluster`` and its ``cosine`` to it (null for zero vectors)."""
    nearest = top_matches(ScoreGrid(vectors, centroids), 1).withColumnRenamed(
        "match_id", "cluster"
    )
    cosine = try_divide("score", norm(col("features"))).alias("cosine")
    return vectors.join(nearest, "id").select("id", "features", "cluster", cosine)


def _build_cluster_profiles(
    centroids: DataFrame, members: DataFrame, right: DataFrame, k: int
) -> DataFrame:
    """Return each ``cluster`` with its ``centre``, ``spread`` and k-th ``best`` centroid score."""
    top_k = top_matches_of_right(ScoreGrid(right, centroids), k)
    kth_scores = top_k.groupBy(col("id").alias("cluster")).agg(
        F.min("score").alias("best")
    )
    mean_distance = try_divide(_exact_sum(1 - col("cosine")), count("cosine"))
    spread = greatest(mean_distance, lit(1 / _FIXED_POINT)).alias("spread")
    clusters = centroids.toDF("cluster", "centre")
    return clusters.join(kth_scores, "cluster").join(
        members.groupBy("cluster").agg(spread), "cluster"
    )


def _select_candidates(
    profiles: DataFrame, right: DataFrame, margin: float
) -> DataFrame:
    """Select, per ``cluster``, the right vectors that score at least ``best - margin * spread``.

    The negated threshold is appended to the centroid as a bias term, so a vector qualifies if
    their dot product is >= 0.
    """
    threshold = col("best") - margin * col("spread") - _EPSILON * (1 + F.abs("best"))
    augmented_centroids = profiles.select(
        "cluster", array_append("centre", -threshold)
    ).toDF("id", "features")
    augmented_right = right.withColumn(
        "features", array_append("features", lit(1).cast("float"))
    )
    schema = "id bigint, features array<double>, cluster bigint"
    return ScoreGrid(augmented_right, augmented_centroids).map(
        _filter_candidates_in_tile, schema
    )


def _filter_candidates_in_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
    for ids, scores in tile.scores():
        rows, columns = np.nonzero(scores >= 0)
        vectors = tile.left.values[tile.left.ids.searchsorted(ids[rows]), :-1]
        yield pa.record_batch(
            {
                "id": ids[rows],
                "features": to_lists(vectors),
                "cluster": tile.right.ids[columns],
            }
        )


def _assign_tiles(members: DataFrame, candidates: DataFrame) -> tuple[DataFrame, int]:
    """Replicate both sides to their tiles, returning the rows and the maximum ``parts``.

    A cluster's members are split into ``bands`` blocks and its candidates into ``parts`` blocks.
    """
    combined = members.withColumn("role", lit(LEFT)).unionByName(
        candidates.withColumn("role", lit(RIGHT)), allowMissingColumns=True
    )
    is_left = col("role") == LEFT
    tile_rows = Limits.of(combined.sparkSession).tile_rows
    tile_layout = combined.groupBy("cluster").agg(
        ceil(count_if(is_left) / tile_rows).cast("int").alias("bands"),
        ceil(count_if(~is_left) / tile_rows).cast("int").alias("parts"),
    )
    bands, parts = col("bands"), col("parts")
    tile_offset = F.sum(bands * parts).over(Window.orderBy("cluster")) - bands * parts
    tile_layout = materialize(
        tile_layout.withColumn("first_tile", tile_offset), "cluster-tiles"
    )
    opposite_block = explode_shards(when(is_left, parts).otherwise(bands))
    band = when(is_left, shard("id", bands)).otherwise(col("other"))
    part = when(is_left, col("other")).otherwise(shard("id", parts))
    tile = (col("first_tile") + band * parts + part).cast("int").alias("tile")
    replicated = combined.join(tile_layout, "cluster").withColumn(
        "other", opposite_block
    )
    return (
        replicated.select(tile, "role", "id", "features"),
        tile_layout.agg(F.max(parts)).first()[0],
    )


def _normalize_if_nonzero(column_name: str) -> Column:
    vector = col(column_name)
    return when(norm(vector) > 0, l2_normalize(vector)).otherwise(vector)


def _exact_sum(values: Column) -> Column:
    return F.sum(rint(values * _FIXED_POINT).cast("bigint")) / _FIXED_POINT
