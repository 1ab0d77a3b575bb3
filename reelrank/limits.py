"""Size limits that control broadcasting and partitioning."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.reelrank."

_MAX_TASKS_PER_CORE = 8


@dataclass(frozen=True)
class Limits:
    """Size limits, each configurable on the session as ``spark.reelrank.<name>``.

    They affect only the physical plan: no limit ever drops a row.

    Attributes:
        broadcast_values: Maximum vector elements (rows times length) that may be broadcast.
        tile_rows: Vectors on each side of a tile when neither side can be broadcast.
        tile_exclusions: Excluded pairs per tile, such as movies its users have already rated.
        task_scores: Scores computed per task against a broadcast side.
        block_ratings: Maximum ratings held in memory per training task.
        small_block_ratings: Ratings a training task holds at a time when there are few movies.
        aggregate_rows: Input rows per task in ``materialize_aggregate``.
        hot_ratings: Rating count above which a user is a hot key, never grouped into one task.
        tile_movies: Movies on each side of a tile of the co-rating matrix.
        tile_ratings: Ratings per tile of the co-rating matrix.
        pending_upserts: Number of upserts after which a table is compacted.
        batch_bytes: Input bytes per micro-batch. A batch always includes at least one file.
    """

    broadcast_values: int = 4_000_000
    tile_rows: int = 30_000
    tile_exclusions: int = 250_000
    task_scores: int = 200_000_000
    block_ratings: int = 1_000_000
    small_block_ratings: int = 200_000
    aggregate_rows: int = 500_000
    hot_ratings: int = 100_000
    tile_movies: int = 1_500
    tile_ratings: int = 4_000_000
    pending_upserts: int = 200
    batch_bytes: int = 4 * 1024**3

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session config, falling back to the defaults."""
        settings = {
            field.name: int(
                spark.conf.get(SETTING_PREFIX + field.name, str(field.default))
            )
            for field in fields(cls)
        }
        return cls(**settings)


def parts_needed(total: int, max_part_size: int) -> int:
    """Return ``ceil(total / max_part_size)``, with a minimum of one."""
    return max(1, -(-total // max_part_size))


def partitions_for(spark: SparkSession, num_work_units: int) -> int:
    """Return a partition count of one per work unit, capped to avoid overloading the scheduler."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        num_work_units,
        max(
            shuffle_partitions,
            _MAX_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        ),
    )
