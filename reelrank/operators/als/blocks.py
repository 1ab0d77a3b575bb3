"""Partition ratings into user blocks and distribute factor vectors to those blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from reelrank.functions.shards import shard
from reelrank.limits import Limits, partitions_for, parts_needed
from reelrank.operators.sizes import RatingSizes, estimate_num_blocks, with_user_salt
from reelrank.session import overridden
from reelrank.sources.scratch import materialize


class Block(NamedTuple):
    """Task-local arrays holding the ratings for a subset of users.

    Attributes:
        user_ids: Ids of the block's users, in ascending order.
        movie_ids: Ids of the movies they rated, in ascending order.
        user: Index into ``user_ids`` for each rating.
        movie: Index into ``movie_ids`` for each rating.
        rating: Rating values.
        is_train: Whether each rating is used for training rather than held out for evaluation.
        is_split: Whether each rating belongs to a heavy user who is salted across several blocks.
    """

    user_ids: np.ndarray
    movie_ids: np.ndarray
    user: np.ndarray
    movie: np.ndarray
    rating: np.ndarray
    is_train: np.ndarray
    is_split: np.ndarray


# Each block is serialized as one row with a binary column per array, so a task receives it whole.
_TYPES = dict(
    zip(Block._fields, (np.int64, np.int64, np.int32, np.int32, np.float64, bool, bool))
)
_PACKED_SCHEMA = "block int, " + ", ".join(f"{name} binary" for name in Block._fields)

# Below the size of a small block. Spark's default would put nearly twenty in one Arrow batch.
_ONE_BLOCK_PER_BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": 1024**2}

# With fewer ratings per movie in a block, per-movie overhead would outweigh the work on ratings.
_MIN_RATINGS_PER_MOVIE = 100

# Rows of ``side``, ``trial``, ``id`` and ``features``, either broadcast or keyed by ``block``.
SharedVectors = Broadcast | DataFrame
BlockFunction = Callable[[Block, list[pa.Table]], Iterator[pa.RecordBatch]]
TaskFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class RatingBlocks:
    """Current ratings, partitioned by user once and reused across iterations.

    Use as a context manager to cache the blocks on the executors; lost blocks are recomputed.
    Each task processes its blocks sequentially. Within the context, unless ``long_tasks`` is set,
    it also receives one block per batch, so memory use scales with block size, not input size.

    Args:
        ratings: A materialized table with one row per user and movie. If it has an ``is_train``
            column, rows where it is false are held out.
        cores: Number of cores to use even when the ratings would fit fewer tasks. Defaults to all.
        long_tasks: Whether to run only one task per core, regardless of the number of blocks.
            Useful with many trials, where every task shuffles large partial sums.
    """

    def __init__(
        self, ratings: DataFrame, cores: int | None = None, long_tasks: bool = False
    ) -> None:
        spark = ratings.sparkSession
        is_train = "is_train" if "is_train" in ratings.columns else "true AS is_train"
        casts = (
            "bigint(user_id) user_id",
            "bigint(movie_id) movie_id",
            "double(rating) rating",
        )
        ratings = ratings.selectExpr(*casts, is_train)
        self.spark = spark
        self.sizes = RatingSizes.of(ratings)
        num_blocks = estimate_num_blocks(spark, self.sizes.ratings, cores)
        self.tasks = partitions_for(spark, num_blocks)
        if long_tasks:
            self.tasks = min(
                self.tasks, max(2, cores or spark.sparkContext.defaultParallelism)
            )
        else:
            small_block_size = Limits.of(spark).small_block_ratings
            block_size = max(
                small_block_size, _MIN_RATINGS_PER_MOVIE * self.sizes.movies
            )
            num_blocks = max(num_blocks, parts_needed(self.sizes.ratings, block_size))
        self.count = self.tasks * parts_needed(num_blocks, self.tasks)
        self._settings = {} if long_tasks else _ONE_BLOCK_PER_BATCH
        self._cleanup = ExitStack()
        self._ratings = ratings
        self._routes: dict[str, DataFrame] = {}
        self._placed = with_user_salt(ratings, self.sizes).withColumn(
            "block", shard(struct("user_id", "part"), self.count)
        )
        self._packed = (
            self._placed.repartitionById(self.tasks, "block")
            .groupBy("block")
            .applyInArrow(_pack, _PACKED_SCHEMA)
        )

    def __enter__(self) -> Self:
        self._packed.persist()
        self._cleanup.callback(self._packed.unpersist)
        self._cleanup.enter_context(overridden(self.spark, self._settings))
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._cleanup.close()

    def movie_ids(self) -> DataFrame:
        """Return the distinct ``id`` values of the rated movies."""
        return self._ratings.selectExpr("movie_id AS id").distinct()

    def share(self, side: str, vectors: DataFrame, max_values: int) -> SharedVectors:
        """Eagerly compute rows of ``trial``, ``id`` and ``features`` for use in ``map``.

        ``max_values`` is an upper bound on the number of values in the vectors. If it is within
        ``Limits.broadcast_values``, they are broadcast. Otherwise they are materialized and joined
        to the blocks that need them.
        """
        rows = vectors.select(lit(side).alias("side"), "trial", "id", "features")
        if max_values <= Limits.of(self.spark).broadcast_values:
            return self.spark.sparkContext.broadcast(rows.toArrow())
        return self._blocks_by_id(side).join(materialize(rows, "vectors"), "id")

    def map(
        self,
        function: BlockFunction,
        schema: str,
        vectors: Sequence[SharedVectors],
        combine: TaskFunction = iter,
    ) -> DataFrame:
        """Apply ``function`` to each block and the shared vector tables, and return its rows.

        ``combine`` is applied to each task's output only when all vectors are broadcast.
        """
        broadcasts = [shared for shared in vectors if isinstance(shared, Broadcast)]
        joined = [shared for shared in vectors if isinstance(shared, DataFrame)]

        def run(
            batches: Iterator[pa.RecordBatch], *shuffled: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            tables = [*(shared.value for shared in broadcasts), *shuffled]
            for batch in batches:
                for row_index in range(batch.num_rows):
                    yield from function(_unpack(batch, row_index), tables)

        def run_cogrouped(packed: pa.Table, shuffled: pa.Table) -> pa.Table:
            return pa.Table.from_batches(run(packed.to_batches(), shuffled))

        if not joined:
            return self._packed.mapInArrow(
                lambda batches: combine(run(batches)), schema
            )
        by_block = reduce(DataFrame.unionByName, joined).groupBy("block")
        return (
            self._packed.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(run_cogrouped, schema)
        )

    def _blocks_by_id(self, side: str) -> DataFrame:
        if side not in self._routes:
            routes = self._placed.selectExpr(f"{side}_id AS id", "block").distinct()
            self._routes[side] = materialize(routes, "routes")
        return self._routes[side]


def _pack(rows: pa.Table) -> pa.Table:
    user_ids, user_idx = np.unique(rows["user_id"].to_numpy(), return_inverse=True)
    movie_ids, movie_idx = np.unique(rows["movie_id"].to_numpy(), return_inverse=True)
    values = (rows["rating"], rows["is_train"], rows["part"].is_valid())
    # Sort so that floating-point sums, and therefore the fit, do not depend on shuffle order.
    order = np.argsort(user_idx * len(movie_ids) + movie_idx)
    sorted_columns = (
        np.asarray(column)[order] for column in (user_idx, movie_idx, *values)
    )
    arrays = Block(user_ids, movie_ids, *sorted_columns)._asdict()
    packed = {
        name: [array.astype(_TYPES[name]).tobytes()] for name, array in arrays.items()
    }
    return pa.table({"block": rows["block"][:1], **packed})


def _unpack(batch: pa.RecordBatch, row_index: int) -> Block:
    buffers = (batch[name][row_index].as_buffer() for name in _TYPES)
    return Block(*map(np.frombuffer, buffers, _TYPES.values()))
