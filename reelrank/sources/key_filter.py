"""Approximate key filtering to reduce a scan before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, including null keys, plus some false positives.

    Rows are tested against a bitmap of the key hashes (a single-hash Bloom filter). It has at most
    2^22 words regardless of the number of keys, so it can always be broadcast.
    """
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = expr(f"shiftright({hash_sql}, 42)")
    bit_mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_bit_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return df.join(broadcast(bitmap_df), is_bit_set, "semi")
