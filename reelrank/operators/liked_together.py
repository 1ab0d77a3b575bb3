"""Item-based recommendations from co-occurring likes, each with an explanation.

A user's scores are the product of their like vector and the similarity matrix. A join would produce
one row per like and similar movie. Instead, candidates are hashed into groups and users into
shards. A *tile* multiplies one shard by one group's columns and emits only each user's top k.

Every user shard needs the whole matrix, so it is shuffled as co-occurrence counts, which compress
far better than the similarities that each tile derives from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    rint,
    sequence,
    sort_array,
    struct,
    when,
)

from reelrank.functions.ratings import MIN_LIKED_RATING, RATING_KEY_COLUMNS
from reelrank.functions.shards import explode_shards, shard
from reelrank.limits import Limits, partitions_for, parts_needed
from reelrank.operators.co_ratings import pair_sums
from reelrank.operators.matrix.arrays import (
    flatten_lists,
    iter_groups,
    list_lengths,
    find_positions,
)
from reelrank.operators.neighbours import SIMILARITY_DECIMALS
from reelrank.operators.ordering import LIST_LENGTH, check_list_length, top_per_group
from reelrank.operators.sizes import estimate_num_blocks
from reelrank.sources.scratch import materialize

_RECOMMENDATION_SCHEMA = (
    "user_id bigint, movie_id bigint, score double, because_id bigint"
)
_RECOMMENDATION_ARROW_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
        "score": pa.float64(),
        "because_id": pa.int64(),
    }
)
# Tiles per *strip*: a batch of tiles from one user shard that run in the same task, which emits
# only each user's top k across them. Larger strips shuffle less but sort more per task.
_STRIP_TILES = 2


def recommend_by_likes(ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the ``k`` unrated movies most similar to each user's likes, ranked from ``place`` 1.

    Similarity is the cosine between the sets of users who like each movie, and ``score`` is its sum
    over the user's likes. ``because_id`` is the liked movie that contributes most. Ties go to the
    smaller id, and only positive scores are kept. ``ratings`` is scanned several times, so it
    should be materialized.
    """
    check_list_length(k)
    spark = ratings.sparkSession
    limits = Limits.of(ratings.sparkSession)
    is_liked = col("rating") >= MIN_LIKED_RATING
    likes = ratings.filter(is_liked).select(RATING_KEY_COLUMNS)
    like_counts = materialize(likes.groupBy("movie_id").count(), "movies")
    pairs = materialize(pair_sums(likes, like_counts), "pairs")
    groups = max(
        parts_needed(like_counts.count(), limits.tile_movies),
        parts_needed(2 * pairs.count(), limits.tile_ratings),
    )
    num_shards = estimate_num_blocks(spark, ratings.count())

    rated = ratings.select(is_liked.alias("is_liked"), "movie_id", "user_id")
    left, right = _group_by_tile(
        rated, _similarities(pairs, like_counts, groups), groups, num_shards
    )
    candidates = left.cogroup(right).applyInArrow(
        lambda lhs, rhs: _recommend_in_tile(lhs, rhs, k), _RECOMMENDATION_SCHEMA
    )
    sort_key = rint(col("score") * 10**SIMILARITY_DECIMALS)
    return top_per_group(
        candidates, "user_id", [sort_key.desc(), "movie_id"], k
    ).select("user_id", "place", "movie_id", "score", "because_id")


def _similarities(pairs: DataFrame, like_counts: DataFrame, groups: int) -> DataFrame:
    """Build the co-occurrence matrix, with one row per ``liked_id`` and candidate ``group``.

    ``fans`` is the liked movie's like count, and ``common`` holds its co-occurrence count with each
    listed ``movie_id``. The diagonal is included so that every candidate has a row with its
    ``fans`` in its own group.
    """
    symmetric_pairs = pairs.selectExpr(
        "stack(2, movie_id, neighbour_id, neighbour_id, movie_id) AS (liked_id, movie_id)",
        "int(n) AS common",
    )
    # Sorting makes the lists similar across rows, which improves compression.
    return (
        symmetric_pairs.union(
            like_counts.selectExpr("movie_id AS liked_id", "movie_id", "int(count)")
        )
        .groupBy(shard("movie_id", groups).alias("group"), "liked_id")
        .agg(sort_array(collect_list(struct("movie_id", "common"))).alias("links"))
        .select("liked_id", "group", "links.movie_id", "links.common")
        .join(like_counts.toDF("liked_id", "fans"), "liked_id")
    )


def _group_by_tile(
    rated: DataFrame, cooccurrences: DataFrame, groups: int, num_shards: int
) -> list[GroupedData]:
    """Group both sides by tile. Ratings are shuffled once per strip, then replicated per tile."""
    strips_per_shard = parts_needed(groups, _STRIP_TILES)
    num_partitions = partitions_for(rated.sparkSession, num_shards * strips_per_shard)
    first_strip = shard("user_id", num_shards) * strips_per_shard
    movie_group = shard("movie_id", groups)
    strip = _target_partitions(
        sequence(first_strip, first_strip + strips_per_shard - 1),
        first_strip + movie_group % strips_per_shard,
    )
    strip_groups = expr(
        f"sequence(strip % {strips_per_shard}, {groups - 1}, {strips_per_shard})"
    )
    rated = (
        rated.select(strip.alias("strip"), "*")
        .repartitionById(num_partitions, "strip")
        .withColumn("group", _target_partitions(strip_groups, movie_group))
    )
    cooccurrences = (
        cooccurrences.withColumn("share", explode_shards(num_shards))
        .selectExpr(
            f"share * {strips_per_shard} + group % {strips_per_shard} AS strip",
            *cooccurrences.columns,
        )
        .repartitionById(num_partitions, "strip")
    )
    return [side.groupBy("strip", "group") for side in (rated, cooccurrences)]


def _target_partitions(partitions: Column, movie_partition: Column) -> Column:
    """Route likes to all ``partitions``, and other ratings (exclusions) to ``movie_partition``."""
    return explode(when(col("is_liked"), partitions).otherwise(array(movie_partition)))


def _recommend_in_tile(rated: pa.Table, cooccurrences: pa.Table, k: int) -> pa.Table:
    recommendations = (
        list(_recommend_per_user(rated, cooccurrences, k))
        if rated.num_rows and cooccurrences.num_rows
        else []
    )
    if not recommendations:
        return _RECOMMENDATION_ARROW_SCHEMA.empty_table()
    return pa.table(
        [np.concatenate(column) for column in zip(*recommendations)],
        schema=_RECOMMENDATION_ARROW_SCHEMA,
    )


def _recommend_per_user(
    rated: pa.Table, cooccurrences: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``_RECOMMENDATION_SCHEMA`` columns for each user in a tile.

    Ids are in ascending order, so stable sorts break ties by the smaller id.
    """
    rated = rated.sort_by("movie_id")
    cooccurrences = cooccurrences.sort_by("liked_id")
    liked_ids = cooccurrences["liked_id"].to_numpy()
    lengths = list_lengths(cooccurrences["movie_id"])
    end_offsets = lengths.cumsum()
    source_ids = np.repeat(liked_ids, lengths)
    movie_ids, columns = np.unique(
        flatten_lists(cooccurrences["movie_id"]), return_inverse=True
    )
    like_counts = cooccurrences["fans"].to_numpy().astype(np.float64)
    candidate_like_counts = like_counts[find_positions(liked_ids, movie_ids)]
    similarities = flatten_lists(cooccurrences["common"]) / np.sqrt(
        like_counts.repeat(lengths) * candidate_like_counts[columns]
    )
    rated_ids = rated["movie_id"].to_numpy()
    liked_rows = np.where(
        rated["is_liked"].to_numpy(), find_positions(liked_ids, rated_ids), -1
    )
    seen_columns = find_positions(movie_ids, rated_ids)
    for user_id, user_rows in iter_groups(rated["user_id"].to_numpy()):
        liked, seen = (
            idx[idx >= 0] for idx in (liked_rows[user_rows], seen_columns[user_rows])
        )
        if not len(liked):
            continue
        sizes = lengths[liked]
        entries = np.arange(sizes.sum()) + np.repeat(
            end_offsets[liked] - sizes.cumsum(), sizes
        )
        entry_columns = columns[entries]
        scores = np.bincount(entry_columns, similarities[entries], len(movie_ids))
        scores[seen] = 0
        is_top_k = np.zeros(len(movie_ids), bool)
        is_top_k[_sort_by_score_desc(np.flatnonzero(scores), scores)[:k]] = True
        contributors = _sort_by_score_desc(
            entries[is_top_k[entry_columns]], similarities
        )
        top_k, first_idx = np.unique(columns[contributors], return_index=True)
        yield np.full(len(top_k), user_id), movie_ids[top_k], scores[top_k], source_ids[
            contributors[first_idx]
        ]


def _sort_by_score_desc(indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
    sort_keys = np.rint(scores[indices] * 10**SIMILARITY_DECIMALS)
    return indices[np.argsort(-sort_keys, kind="stable")]
