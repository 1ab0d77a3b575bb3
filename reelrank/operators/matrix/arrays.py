"""Conversions between Arrow columns and NumPy arrays, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Vectors(NamedTuple):
    """Sorted ``ids`` and their vectors, stored as the rows of the float64 matrix ``values``."""

    ids: np.ndarray
    values: np.ndarray


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column."""
    return pc.list_value_length(lists).to_numpy()


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    values = flatten_lists(lists).astype(np.float64)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_vectors(table: pa.Table) -> Vectors:
    """Convert the ``id`` and ``features`` columns to ``Vectors``, sorted by id."""
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    return Vectors(ids[order], to_matrix(table["features"])[order])


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a non-empty sorted array, or -1 if it is absent."""
    positions = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[positions] == targets, positions, -1)


def iter_groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the sorted indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def iter_slices(length: int, step: int) -> Iterator[slice]:
    """Yield consecutive slices of size ``step`` (at least 1) that cover ``length`` items."""
    step = max(step, 1)
    return (slice(start, start + step) for start in range(0, length, step))
