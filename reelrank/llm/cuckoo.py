"""One shard of a cuckoo filter (Fan et al., 2014), for use inside a task."""

from __future__ import annotations

import numpy as np

from reelrank.llm.arrays import mix64

SLOTS_PER_BUCKET = 4

_MAX_KICKS = 500


class CuckooFilter:
    """An approximate set of 64-bit hashes from which members can be removed again.

    A member leaves a 16-bit mark in one of two buckets. It is always found; about one in 10,000
    others is found too. A mark that finds no slot goes to a stash, so a full filter loses nothing.
    """

    def __init__(self, buckets: int, saved: bytes | None = None) -> None:
        """An empty filter with a power of two of ``buckets``, or one that ``to_bytes`` saved."""
        size = buckets * SLOTS_PER_BUCKET
        saved = saved or bytes(2 * size)
        self._slots = np.frombuffer(saved, np.uint16, size).reshape(buckets, -1).copy()
        self._stash: list[int] = np.frombuffer(saved[2 * size :], np.int64).tolist()

    def to_bytes(self) -> bytes:
        """The slots, then the stash."""
        return self._slots.tobytes() + np.array(self._stash, np.int64).tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, whether it may be a member."""
        buckets, marks = self._locate(hashes)
        slots = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, marks)]]
        )
        stashed = np.isin(self._stash_entries(buckets, marks), self._stash)
        return (slots == marks[:, None]).any(axis=1) | stashed

    def add(self, hashes: np.ndarray) -> None:
        """Add members. In each round every bucket takes one mark, and evicts one if it is full."""
        buckets, marks = self._locate(np.sort(hashes))
        for kick in range(_MAX_KICKS):
            if not len(marks):
                return
            served, chosen = np.unique(buckets, return_index=True)
            is_free = self._slots[served] == 0
            victims = (
                mix64(served * _MAX_KICKS + kick).view(np.int64) % SLOTS_PER_BUCKET
            )
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victims)
            self._slots[served, slots], marks[chosen] = (
                marks[chosen],
                self._slots[served, slots],
            )
            buckets = self._other(buckets, marks)[marks > 0]
            marks = marks[marks > 0]
        self._stash += self._stash_entries(buckets, marks).tolist()

    def remove(self, hashes: np.ndarray) -> None:
        """Remove members. Each must have been added, or another member's mark could go."""
        buckets, marks = self._locate(hashes)
        pairs = np.column_stack([buckets, self._other(buckets, marks)])
        for pair, mark, entry in zip(pairs, marks, self._stash_entries(buckets, marks)):
            sides, slots = np.nonzero(self._slots[pair] == mark)
            if len(slots):
                self._slots[pair[sides[0]], slots[0]] = 0
            else:
                self._stash.remove(entry)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first bucket, and a mark other than 0, which stands for a free slot."""
        return hashes % len(self._slots), ((hashes >> 32) % 0xFFFF + 1).astype(
            np.uint16
        )

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Leads from either bucket of a mark to the other one."""
        return buckets ^ (mix64(marks).view(np.int64) % len(self._slots))

    def _stash_entries(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return np.minimum(buckets, self._other(buckets, marks)) << 16 | marks
