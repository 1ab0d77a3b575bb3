"""Find connected components of near duplicates within LSH buckets.

The result is identical to verifying every pair in each bucket, but needs fewer comparisons:

1. Compare each text with the *pivot* of each of its buckets. This resolves buckets of size two and
   connects a group of near-identical texts of any size in linear time.
2. If a bucket's remaining members still span several components, compare those outside the largest
   component with all members, in tiles (pairs of blocks) of bounded size.
3. If a bucket would need many tiles, e.g. because unrelated texts share boilerplate, first split
   it by its members' rarest k-mers.

``memberships`` has the columns ``bucket``, ``node`` and ``size``; ``words`` maps each node to its
packed word hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    max_by,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from reelrank.functions.shards import shard
from reelrank.llm.arrays import as_hash_lists, sliced_udf
from reelrank.llm.near_dedup.sketches import NearSettings, distinct_kmers, unpack_words
from reelrank.llm.near_dedup.verification import (
    EPSILON,
    are_near_duplicates,
    spanning_links,
)
from reelrank.operators.graphs import connected_roots, with_root
from reelrank.operators.joins import join_aggregate
from reelrank.sources.scratch import materialize

# Overhead added to each text's word count, which bounds the number of texts in a block.
_LARGE_BUCKET_BLOCKS = 100
_CROWDED_BLOCKS = 4


def filter_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Keep the rows of buckets with at least two members and add each bucket's ``pivot``."""
    bucket_stats = memberships.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    pivots = bucket_stats.filter("n > 1").drop("n")
    return materialize(join_aggregate(memberships, pivots, "bucket"), "shared-slots")


def find_duplicate_roots(
    memberships: DataFrame, words: DataFrame, settings: NearSettings
) -> DataFrame:
    """Return the ``connected_roots`` of near duplicates in ``filter_shared_buckets`` output."""
    non_pivots = memberships.filter(col("node") != col("pivot"))
    roots = connected_roots(_pivot_links(non_pivots, words, settings))
    unresolved = _partition_unresolved_buckets(with_root(non_pivots, roots), settings)
    is_oversized = col("outer_blocks") > _CROWDED_BLOCKS
    if not unresolved.filter(is_oversized).isEmpty():
        sub_buckets = _split_by_rare_kmers(
            unresolved.filter(is_oversized), words, settings
        )
        unresolved = unresolved.filter(~is_oversized).unionByName(
            _partition_unresolved_buckets(sub_buckets, settings)
        )
    if unresolved.isEmpty():
        return roots
    return connected_roots(roots.union(_tile_links(unresolved, words, settings)))


def _pivot_links(
    memberships: DataFrame, words: DataFrame, settings: NearSettings
) -> DataFrame:
    def verify_pairs(node_words: pa.Array, pivot_words: pa.Array) -> pa.Array:
        pairs = zip(map(unpack_words, node_words), map(unpack_words, pivot_words))
        return pa.array(
            [are_near_duplicates(*pair, settings) for pair in pairs], pa.bool_()
        )

    # Join on the pivot last: it may be a hot key, and Spark splits skewed partitions by byte size.
    pairs = memberships.select("node", "pivot").distinct().join(words, "node")
    candidates = pairs.join(words.toDF("pivot", "pivot_words"), "pivot")
    is_near_duplicate = arrow_udf(verify_pairs, "boolean")("words", "pivot_words")
    return candidates.filter(is_near_duplicate).select("node", "pivot")


def _partition_unresolved_buckets(
    memberships: DataFrame, settings: NearSettings
) -> DataFrame:
    """Keep the buckets with more than one component ``root`` and assign their members to blocks.

    The smaller components go in the first ``outer_blocks`` of a bucket's ``blocks``, and the
    largest component goes in the remaining ones.
    """
    memberships = memberships.select("bucket", "node", "size", "root")
    weight = F.sum(col("size") + _LARGE_BUCKET_BLOCKS) / settings.block_words
    components = memberships.groupBy("bucket", "root").agg(weight.alias("weight"))
    bucket_stats = components.groupBy("bucket").agg(
        max_by("root", struct("weight", "root")).alias("largest"),
        ceil(F.max("weight")).cast("int").alias("inner_blocks"),
        ceil(F.sum("weight") - F.max("weight")).cast("int").alias("outer_blocks"),
    )
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    block = when(expr("root = largest"), outer_blocks + shard("node", inner_blocks))
    assigned = join_aggregate(
        memberships, bucket_stats.filter(outer_blocks > 0), "bucket"
    ).select(
        *memberships.columns,
        block.otherwise(shard("node", outer_blocks)).alias("block"),
        outer_blocks,
        (outer_blocks + inner_blocks).alias("blocks"),
    )
    return materialize(assigned, "unsettled-slots")


def _tile_links(
    memberships: DataFrame, words: DataFrame, settings: NearSettings
) -> DataFrame:
    """Return edges between component roots by comparing each outer block with every later block.

    Pairs within an outer block are compared in the tile it shares with the next block.
    """

    def compare_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        _, first_block, second_block = (field.as_py() for field in key)
        rows = rows.sort_by("block")
        num_queries = np.count_nonzero(rows["block"].to_numpy() == first_block)
        candidate_start = 0 if second_block == first_block + 1 else num_queries
        texts = [unpack_words(packed) for packed in rows["words"]]
        edges = list(
            spanning_links(
                texts, rows["root"].to_numpy(), num_queries, candidate_start, settings
            )
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
        )

    def build_tile_key(other_block: Column) -> Column:
        pair = col("block"), other_block
        return struct(least(*pair).alias("first"), greatest(*pair).alias("second"))

    candidate_blocks = expr(
        "sequence(0, if(block < outer_blocks, blocks, outer_blocks) - 1)"
    )
    tiles = inline(
        transform(array_remove(candidate_blocks, col("block")), build_tile_key)
    )
    members = memberships.join(words, "node").select(
        "bucket", "block", "root", "words", tiles
    )
    by_tile = members.groupBy("bucket", "first", "second")
    return by_tile.applyInArrow(compare_tile, "node bigint, root bigint")


def _split_by_rare_kmers(
    memberships: DataFrame, words: DataFrame, settings: NearSettings
) -> DataFrame:
    """Split buckets into sub-buckets without separating any near-duplicate pair.

    Uses the prefix filter of Chaudhuri et al. (2006): sets with an overlap of 0.8 must share an
    element among their rarest 20%. Each sub-bucket (``family``) is a connected component of texts
    that share such rare k-mers.
    """

    def extract_kmers(packed_texts: pa.Array) -> pa.Array:
        return as_hash_lists(
            [
                distinct_kmers(unpack_words(packed), settings.k)
                for packed in packed_texts
            ]
        )

    members = words.join(memberships.select("node").distinct(), "node", "semi")
    kmer = explode_outer(sliced_udf(extract_kmers, "array<bigint>")(col("words")))
    node_kmers = materialize(members.select("node", kmer.alias("kmer")), "kmers")
    node_window = Window.partitionBy("node")
    min_overlap = ceil(count("*").over(node_window) * settings.overlap - EPSILON)
    frequency_rank = row_number().over(node_window.orderBy(desc("count"), "kmer"))
    with_counts = join_aggregate(node_kmers, node_kmers.groupBy("kmer").count(), "kmer")
    rare_kmers = with_counts.withColumn(
        "is_rare", frequency_rank >= min_overlap
    ).filter("is_rare AND count > 1")
    rare_kmers = materialize(rare_kmers.select("node", "kmer"), "rare-kmers")
    anchors = rare_kmers.groupBy("kmer").agg(F.min("node").alias("anchor"))
    components = connected_roots(
        join_aggregate(rare_kmers, anchors, "kmer").select("node", "anchor")
    )
    assigned = memberships.join(components.toDF("node", "family"), "node", "left")
    return assigned.withColumn("bucket", xxhash64("bucket", coalesce("family", "node")))
