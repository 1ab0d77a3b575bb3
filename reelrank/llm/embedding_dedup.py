"""Find near-duplicate embeddings with sorted random-projection LSH (based on Charikar, 2002).

Each pass hashes a vector to a *code* made of the signs of random projections. Sorting by code puts
similar vectors close together. The sorted rows are split into blocks, and each block is compared
with itself and the start of the next, which bounds the size of the comparison window.

Vectors whose codes share a prefix form a *bucket*. If a bucket extends beyond a window, its blocks
are compared in additional *tiles* (block pairs), so dense clusters lose no links. A pair is always
found if it shares a prefix in any pass, and the number of passes is chosen to make that highly
likely. Prefix length grows with the log of the row count, and passes with roughly its sixth root.

The passes shuffle only codes and short signatures, regardless of embedding dimension. A full vector
is shuffled only to the tiles where its signature has a candidate match.

Tiles emit link counts and a spanning forest instead of every pair. The cost is quadratic only in
the distinct vectors of a bucket, which exact counts require.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    arrow_udf,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from reelrank.llm.projections import LINKS_SCHEMA, PassPlan, ProjectionSettings, Tile
from reelrank.operators.graphs import connected_roots, with_root
from reelrank.operators.joins import join_aggregate
from reelrank.operators.matrix.arrays import (
    iter_groups,
    list_lengths,
    iter_slices,
    to_lists,
)
from reelrank.operators.ordering import with_global_row_number
from reelrank.sources.scratch import materialize, materialize_result

_CODE_BITS = 48
_TILE_COLUMNS = ["pass_no", "first", "second"]


def find_embedding_duplicates(
    embeddings: DataFrame, settings: ProjectionSettings = ProjectionSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    ``n_links`` counts the other rows it is directly linked to, including exact duplicates.
    ``component_id`` is the smallest ``vec_id`` in its connected component, and is null only if all
    of those ids are null. Rows with that id are kept. Null, empty and zero vectors, and those with
    null or non-finite entries, have no links. Vectors of different lengths are never linked.
    """
    vector = col("embedding")
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    hashed = embeddings.select(
        "vec_id", vector, when(_is_valid_vector(vector), digest).alias("digest")
    )
    valid = hashed.filter(col("digest").isNotNull())
    deduplicated = valid.groupBy("digest").agg(
        first(vector).alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    nodes = materialize(
        deduplicated.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    linked = valid.join(
        _assign_components(nodes, PassPlan.over(nodes.count(), settings)), "digest"
    )
    invalid = hashed.filter(col("digest").isNull()).selectExpr("vec_id", "0L", "vec_id")
    result = linked.select("vec_id", "n_links", "component_id").union(invalid)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    return (max_abs > 0) & (max_abs < math.inf) & ~exists(vector, isnull)


def _assign_components(nodes: DataFrame, passes: PassPlan) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for each distinct vector."""
    links = materialize_result(
        nodes.sparkSession, partial(_find_links, nodes, passes), "vector-links"
    )
    deduplicated = links.filter("NOT may_repeat").union(
        links.filter("may_repeat").distinct()
    )
    link_counts = deduplicated.groupBy("node").agg(F.sum("links").alias("links"))
    roots = with_root(
        nodes.drop("embedding"), connected_roots(links.select("node", "partner"))
    )
    components = roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return join_aggregate(
        roots.join(link_counts, "node", "left"), components, "root"
    ).selectExpr("digest", "copies - 1 + coalesce(links, 0) AS n_links", "component_id")


def _find_links(nodes: DataFrame, passes: PassPlan) -> DataFrame:
    """Return the verified links from all passes as ``LINKS_SCHEMA`` rows."""

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return passes.signatures(vectors)

    def verify_candidates(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tile, table = Tile(*(field.as_py() for field in key), passes), table.sort_by(
            "rank"
        )
        length_groups = iter_groups(list_lengths(table["embedding"]))
        return pa.concat_tables(
            tile.links(table.take(indices)) for _, indices in length_groups
        )

    def materialize_candidates(batch: slice) -> DataFrame:
        build = partial(
            _find_candidates, nodes, signatures, passes, range(passes.count)[batch]
        )
        return materialize_result(nodes.sparkSession, build, "vector-candidates")

    signature = arrow_udf(compute_signatures, "binary")("embedding").alias("signature")
    signatures = materialize(nodes.select("node", signature), "signatures")
    pass_batches = iter_slices(
        passes.count, passes.settings.passes_at_once or passes.count
    )
    candidates = reduce(DataFrame.union, map(materialize_candidates, pass_batches))
    tile_rows = candidates.join(nodes.select("node", "copies", "embedding"), "node")
    return tile_rows.groupBy(_TILE_COLUMNS).applyInArrow(
        verify_candidates, LINKS_SCHEMA
    )


def _find_candidates(
    nodes: DataFrame, signatures: DataFrame, passes: PassPlan, numbers: range
) -> DataFrame:
    """Return the tile rows with a candidate match in the given passes, with their ``signature``."""

    def filter_candidates(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return Tile(*(field.as_py() for field in key), passes).candidates(
            table.sort_by("rank")
        )

    tile_rows = _assign_tiles(nodes, passes, numbers).join(signatures, "node")
    return tile_rows.groupBy(_TILE_COLUMNS).applyInArrow(
        filter_candidates, tile_rows.schema
    )


def _assign_tiles(nodes: DataFrame, passes: PassPlan, numbers: range) -> DataFrame:
    """Return one row per node and tile it belongs to in the given passes, with its ``rank``.

    These passes are ranked in a single sort that excludes the embedding column.
    """
    block_size = passes.settings.block
    overlap = passes.settings.overlap

    def compute_codes(vectors: pa.Array) -> pa.Array:
        return to_lists(passes.codes(vectors, numbers, _CODE_BITS))

    codes = nodes.select(
        "node",
        size("embedding").alias("length"),
        col("digest.high").alias("tie"),
        posexplode_outer(arrow_udf(compute_codes, "array<bigint>")("embedding")),
    )
    ranked = with_global_row_number(codes, "pos", "length", "col", "tie").select(
        *("node", "length"),
        (col("pos") + numbers.start).alias("pass_no"),
        shiftright("col", _CODE_BITS - passes.prefix_bits).alias("prefix"),
        ((col("position") - 1) % passes.vectors).alias("rank"),
    )
    bucket_key = ["pass_no", "length", "prefix"]
    spans = ranked.groupBy(bucket_key).agg(
        F.min("rank").alias("head"), F.max("rank").alias("tail")
    )
    block = expr(f"rank div {block_size}")
    first_block = expr(f"greatest(least(head, rank - {overlap}), 0) div {block_size}")
    last_block = greatest(expr(f"tail div {block_size}"), block + 1)
    paired_block = explode(array_remove(sequence(first_block, last_block), block))
    return (
        join_aggregate(ranked, spans, bucket_key)
        .select("node", "pass_no", "rank", paired_block.alias("partner"))
        .withColumns(
            {"first": least(block, "partner"), "second": greatest(block, "partner")}
        )
        .drop("partner")
    )
