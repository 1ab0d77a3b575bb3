"""Track current ratings in keyed state to distinguish updates from inserts.

The state is keyed by a hash bucket of the user-movie pair. One Python UDF call costs as much as
processing thousands of ratings, so call overhead would dominate with one key per user.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.functions.ratings import RATING_KEY_COLUMNS, RATING_FIELDS
from reelrank.functions.shards import shard
from reelrank.limits import parts_needed
from reelrank.sources.schemas import RATINGS

# Each group's state is a compressed array with one record per user-movie pair.
_RECORD_DTYPE = np.dtype(list(zip(RATING_FIELDS, ("<i8", "<i8", "<f8", "<i8"))))
_CODEC = "zstd"

_RATINGS_PER_GROUP = 4_096
_MIN_GROUPS = 2_048


def estimate_num_state_groups(ratings: int) -> int:
    """Return the number of state groups, rounded up to a power of two so that it rarely changes."""
    return max(
        _MIN_GROUPS, 1 << (parts_needed(ratings, _RATINGS_PER_GROUP) - 1).bit_length()
    )


def track_rating_changes(
    stored: DataFrame, incoming: DataFrame, groups: int = _MIN_GROUPS
) -> DataFrame:
    """Emit each batch's valid ``incoming`` ratings that become current, with ``previous_rating``.

    Both inputs are streams. ``stored`` must deliver all existing ratings in the first micro-batch,
    and the number of ``groups`` must not change for the lifetime of a checkpoint.
    """
    all_ratings = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    by_group = all_ratings.withColumn(
        "group", shard(struct(*RATING_KEY_COLUMNS), groups)
    ).groupBy("group")
    return by_group.applyInPandasWithState(
        _update_group_state,
        outputStructType=f"{RATINGS}, previous_rating double",
        stateStructType="pairs bigint, records binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def _update_group_state(
    _key: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    records = (
        _deserialize_state(*state.get) if state.exists else np.empty(0, _RECORD_DTYPE)
    )
    is_new = np.zeros(len(records), bool)
    for chunk in chunks:
        chunk_records = np.empty(len(chunk), _RECORD_DTYPE)
        for name in RATING_FIELDS:
            chunk_records[name] = chunk[name].to_numpy()
        records, is_new = _select_latest_candidates(
            np.concatenate([records, chunk_records]),
            np.append(is_new, chunk["is_new"].to_numpy(bool)),
        )

    is_latest = _is_last_in_pair(records)
    state.update(_serialize_state(records[is_latest]))
    changed_indices = np.flatnonzero(is_latest & is_new)
    if len(changed_indices):
        # The preceding row holds the replaced rating, unless it is another pair's latest record.
        previous_ratings = np.where(
            is_latest[changed_indices - 1],
            np.nan,
            records["rating"][changed_indices - 1],
        )
        columns = {name: records[name][changed_indices] for name in RATING_FIELDS}
        yield pd.DataFrame({**columns, "previous_rating": previous_ratings})


def _select_latest_candidates(
    records: np.ndarray, is_new: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair's latest stored and latest new rating, newest last. Ties favour the stored one."""
    order = np.lexsort(
        (
            ~is_new,
            records["rating"],
            records["rated_at"],
            records["movie_id"],
            records["user_id"],
        )
    )
    records = records.take(order)
    is_new = is_new[order]
    is_candidate = np.empty(len(records), bool)
    for source_mask in (is_new, ~is_new):
        is_candidate[source_mask] = _is_last_in_pair(records.compress(source_mask))
    return records.compress(is_candidate), is_new[is_candidate]


def _is_last_in_pair(sorted_records: np.ndarray) -> np.ndarray:
    user_ids = sorted_records["user_id"]
    movie_ids = sorted_records["movie_id"]
    is_last = np.ones(len(sorted_records), bool)
    is_last[:-1] = (user_ids[1:] != user_ids[:-1]) | (movie_ids[1:] != movie_ids[:-1])
    return is_last


def _serialize_state(records: np.ndarray) -> tuple[int, bytes]:
    """Compress the records, byte-shuffling first because bytes at the same offset are similar."""
    byte_planes = records.view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize).T
    return len(records), pa.compress(byte_planes.tobytes(), _CODEC, asbytes=True)


def _deserialize_state(pairs: int, compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, pairs * _RECORD_DTYPE.itemsize, _CODEC), np.uint8
    )
    return np.frombuffer(
        byte_planes.reshape(_RECORD_DTYPE.itemsize, pairs).T.tobytes(), _RECORD_DTYPE
    )
