"""Expressions for distributing rows evenly across shards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64


def shard(key: Column | str, num_shards: Column | int) -> Column:
    """Hash a key to a shard index in ``[0, num_shards)``."""
    return pmod(xxhash64(key), num_shards).cast("int")


def explode_shards(num_shards: Column | int) -> Column:
    """Replicate each row once per shard index."""
    return explode(sequence(lit(0), lit(num_shards) - 1))
