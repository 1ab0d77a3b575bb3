"""Block matrix multiplication of two vector tables, using tiles of bounded size.

Scoring is one large matrix product. A cross join of users and movies would produce one row per
cell. Instead, Spark routes the vectors to tiles, and each task multiplies its tile and emits only
the result that the job needs (such as the top ten, a sum or a list).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_set,
    expr,
    get,
    lit,
    sort_array,
    try_divide,
)

from reelrank.functions.shards import explode_shards, shard
from reelrank.functions.vectors import norm
from reelrank.limits import Limits, partitions_for, parts_needed
from reelrank.operators.matrix.arrays import (
    Vectors,
    flatten_lists,
    list_lengths,
    find_positions,
    iter_slices,
    to_matrix,
    to_vectors,
)

LEFT, RIGHT, EXCLUDED = range(3)

# Scores computed per chunk, sized to roughly fit a core's cache.
CHUNK_SCORES = 1 << 17
# Minimum number of scores that justifies the overhead of a separate task.
_MIN_TASK_SCORES = 1 << 19
# Quantiles are computed before the task count is known, so oversample to keep ranges balanced.
_QUANTILES_PER_TASK = 10


class Tile(NamedTuple):
    """The vectors of one tile, and its ``excluded`` cells as sorted row-major indices."""

    left: Vectors
    right: Vectors
    excluded: np.ndarray = np.empty(0, np.int64)

    def scores(
        self, exact_ties: bool = True
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield left ids and their scores in chunks of rows. Excluded cells are set to ``-inf``.

        Disabling ``exact_ties`` is much faster, but the scores of identical vectors may then differ
        in the last digit.
        """
        multiply = product if exact_ties else np.matmul
        width = len(self.right.ids)
        columns = np.ascontiguousarray(self.right.values.T)
        for rows in iter_slices(len(self.left.ids), CHUNK_SCORES // width):
            scores = multiply(self.left.values[rows], columns)
            start, stop = np.searchsorted(
                self.excluded, [rows.start * width, rows.stop * width]
            )
            scores.put(self.excluded[start:stop] - rows.start * width, -np.inf)
            yield self.left.ids[rows], scores

    def without_own_matches(self) -> Tile:
        """Return a copy of the tile with self-matches excluded."""
        self_idx = find_positions(self.right.ids, self.left.ids)
        cells = (
            np.flatnonzero(self_idx >= 0) * len(self.right.ids)
            + self_idx[self_idx >= 0]
        )
        return self._replace(excluded=np.union1d(self.excluded, cells))

    def transposed(self) -> Tile:
        """Return a copy of the tile with the left and right sides swapped."""
        rows, columns = np.divmod(self.excluded, len(self.right.ids))
        return Tile(self.right, self.left, np.sort(columns * len(self.left.ids) + rows))


TileFunction = Callable[[Tile], Iterator[pa.RecordBatch]]


def product(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Multiply two matrices, using the same summation order for every cell.

    BLAS does not guarantee this, and identical vectors need identical scores to break ties by id.
    """
    return np.einsum("ik,kj->ij", rows, columns)


def as_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Project a vector table to the standard ``id`` and ``features`` columns."""
    return df.select(col(id_column).cast("bigint").alias("id"), "features")


def collect_vector_stats(left: DataFrame, right: DataFrame, *extra_aggs: str) -> tuple:
    """Collect the row counts of two vector tables and the vector dimension in one job.

    Results of ``extra_aggs`` over the left table's columns are appended. They must ignore nulls.
    """
    combined = left.withColumns({"is_left": lit(True), "length": lit(0)}).unionByName(
        right.selectExpr("false AS is_left", "size(features) AS length"),
        allowMissingColumns=True,
    )
    size_aggs = [
        "count_if(is_left)",
        "count_if(NOT is_left)",
        "coalesce(max(length), 0)",
    ]
    return tuple(combined.selectExpr(*size_aggs, *extra_aggs).first())


def map_tiles(
    rows: DataFrame,
    max_tasks: int,
    func: TileFunction,
    schema: str,
    broadcast_right: Broadcast[tuple] | None = None,
) -> DataFrame:
    """Apply ``func`` to every tile that has vectors on both sides, in up to ``max_tasks`` tasks.

    ``rows`` must have ``tile``, ``role`` and ``id`` columns. Vector rows carry ``features``, and
    exclusion rows carry the right-side ``match_ids`` to exclude for that id.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        left_rows, right_rows, exclusions = (
            table.filter(pc.equal(table["role"], role))
            for role in (LEFT, RIGHT, EXCLUDED)
        )
        left = to_vectors(left_rows)
        right = (
            Vectors(*broadcast_right.value)
            if broadcast_right
            else to_vectors(right_rows)
        )
        if len(left.ids) and len(right.ids):
            yield from func(
                Tile(left, right, _excluded_cell_indices(exclusions, left, right))
            )

    num_partitions = partitions_for(rows.sparkSession, max_tasks)
    return (
        rows.repartitionById(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )


class ScoreGrid:
    """The pairwise score matrix of two tables with ``id`` and ``features`` columns.

    The right table is counted first. It is broadcast if it is within ``Limits.broadcast_values``;
    otherwise it is split into blocks, as the left table always is, and shuffled to the tiles.

    With ``by_direction``, the counting job also computes direction quantiles of the left vectors,
    which saves a scan in ``map_by_direction``.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame, by_direction: bool = False
    ) -> None:
        spark = left.sparkSession
        limits = Limits.of(spark)
        quantiles_expr = _direction_quantiles(spark) if by_direction else "NULL"
        stats_input = _with_direction(left) if by_direction else left
        left_count, right_count, dim, quantiles = collect_vector_stats(
            stats_input, right, quantiles_expr
        )
        self._right = right
        self._shared_right = None
        self.right_rows = right_count
        self.right_blocks = parts_needed(right_count, limits.tile_rows)
        if right_count * dim <= limits.broadcast_values:
            self._shared_right = spark.sparkContext.broadcast(
                tuple(to_vectors(right.toArrow()))
            )
            self.right_blocks = 1
        self._set_left(left, left_count, quantiles)

    def with_left(self, left: DataFrame) -> ScoreGrid:
        """Return a grid for a different left table, reusing any broadcast of the right table."""
        grid = copy(self)
        grid._set_left(left, left.count())
        return grid

    def _set_left(
        self, left: DataFrame, rows: int, quantiles: list[float] | None = None
    ) -> None:
        limits = Limits.of(left.sparkSession)
        self._left = left
        self._directions = quantiles
        self.left_blocks = parts_needed(rows, limits.tile_rows)
        if self._shared_right:
            num_scores = rows * self.right_rows
            parallelism = left.sparkSession.sparkContext.defaultParallelism
            self.left_blocks = max(
                self.left_blocks,
                parts_needed(num_scores, limits.task_scores),
                min(parallelism, parts_needed(num_scores, _MIN_TASK_SCORES)),
            )

    def map(
        self, func: TileFunction, schema: str, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``func`` to each tile, masking the ``excluded`` (``id``, ``match_id``) pairs.

        A task holds all of a tile's excluded pairs in memory, so they are counted first and the
        left side is split further if a tile would get more than about ``Limits.tile_exclusions``.
        """
        left_blocks = self.left_blocks
        if excluded is not None:
            max_per_block = (
                Limits.of(excluded.sparkSession).tile_exclusions * self.right_blocks
            )
            left_blocks = max(
                left_blocks, parts_needed(excluded.count(), max_per_block)
            )
        tile_offset = shard("id", left_blocks) * self.right_blocks
        rows = self._left.withColumn("block", explode_shards(self.right_blocks)).select(
            (tile_offset + col("block")).alias("tile"),
            lit(LEFT).alias("role"),
            "id",
            "features",
        )
        if not self._shared_right:
            tile = col("block") * self.right_blocks + shard("id", self.right_blocks)
            replicated_right = self._right.withColumn(
                "block", explode_shards(left_blocks)
            )
            rows = rows.union(
                replicated_right.select(tile, lit(RIGHT), "id", "features")
            )
        if excluded is not None:
            # Use empty lists, because Arrow takes quadratic time on consecutive null lists.
            rows = rows.selectExpr("*", "array() AS match_ids")
            rows = rows.unionByName(self._exclusions(excluded, tile_offset))
        num_tiles = left_blocks * self.right_blocks
        return map_tiles(rows, num_tiles, func, schema, self._shared_right)

    def map_by_direction(self, func: TileFunction, schema: str) -> DataFrame:
        """Like ``map``, for a function that does not require a tile's left ids to be sorted.

        When the right side is broadcast, left vectors are sorted by their angle to the first axis
        so that similar directions are adjacent. The id spreads identical vectors across tasks.
        """
        broadcast_right = self._shared_right
        if not broadcast_right:
            return self.map(func, schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            right = Vectors(*broadcast_right.value)
            for batch in batches:
                left = Vectors(batch["id"].to_numpy(), to_matrix(batch["features"]))
                if len(left.ids) and len(right.ids):
                    yield from func(Tile(left, right))

        return (
            self._direction_ranges()
            .sortWithinPartitions("cosine", "id")
            .mapInArrow(process_partition, schema)
        )

    def _direction_ranges(self) -> DataFrame:
        """Add ``cosine`` to the left vectors and range-partition them by it."""
        num_partitions = partitions_for(self._left.sparkSession, self.left_blocks)
        left = _with_direction(self._left)
        quantiles = self._directions
        if not quantiles or num_partitions == 1:
            return left.drop("direction").repartitionByRange(
                num_partitions, "cosine", "id"
            )
        bounds = lit(
            [
                quantiles[i * len(quantiles) // num_partitions]
                for i in range(1, num_partitions)
            ]
        )
        direction = col("direction")
        position = array_position(
            sort_array(array_append(bounds, direction)), direction
        )
        return (
            left.withColumn("range_no", position.cast("int") - 1)
            .drop("direction")
            .repartitionById(num_partitions, "range_no")
            .drop("range_no")
        )

    def _exclusions(self, pairs: DataFrame, tile_offset: Column) -> DataFrame:
        """Aggregate the excluded pairs into one list per id and tile.

        Only match ids present in the right table are kept, so the tile's width bounds each list.
        """
        tile = tile_offset + shard("match_id", self.right_blocks)
        return (
            pairs.selectExpr("bigint(id) AS id", "bigint(match_id) AS match_id")
            .join(self._right.selectExpr("id AS match_id"), "match_id", "semi")
            .groupBy(tile.alias("tile"), "id")
            .agg(collect_set("match_id").alias("match_ids"))
            .selectExpr("*", f"{EXCLUDED} AS role", "array() AS features")
        )


def _with_direction(vectors: DataFrame) -> DataFrame:
    """Add the ``cosine`` with the first axis, and a finite ``direction`` sort key derived from it.

    A tiny id-based jitter breaks ties, so that identical vectors can be split across ranges.
    """
    cosine = try_divide(get("features", 0), norm(col("features")))
    direction = expr(
        "coalesce(nanvl(double(cosine), 2), -2) + xxhash64(id) / pow(2, 90)"
    )
    return vectors.withColumn("cosine", cosine.cast("float")).withColumn(
        "direction", direction
    )


def _direction_quantiles(spark: SparkSession) -> str:
    """Build the SQL for evenly spaced quantiles of ``direction``, enough for any task count."""
    num_quantiles = _QUANTILES_PER_TASK * partitions_for(spark, sys.maxsize)
    probabilities = ", ".join(f"{i / num_quantiles}D" for i in range(num_quantiles))
    return f"approx_percentile(direction, array({probabilities}), {num_quantiles})"


def _excluded_cell_indices(
    exclusions: pa.Table, left: Vectors, right: Vectors
) -> np.ndarray:
    if not exclusions.num_rows:
        return np.empty(0, np.int64)
    match_ids = exclusions["match_ids"]
    rows = np.repeat(
        find_positions(left.ids, exclusions["id"].to_numpy()), list_lengths(match_ids)
    )
    columns = find_positions(right.ids, flatten_lists(match_ids))
    return np.sort((rows * len(right.ids) + columns)[rows >= 0])
