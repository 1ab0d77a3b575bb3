"""Exact tests of whether texts are near duplicates, for use inside a task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from reelrank.llm.arrays import lengths_to_offsets
from reelrank.llm.near_dedup.sketches import (
    NearSettings,
    distinct_kmers,
    labelled_kmers,
)

# Lets a pair that is exactly on a threshold pass, although 0.8 has no exact binary form.
EPSILON = 1e-9

_COMPARISONS_PER_BATCH = 1 << 20
# A band that could grow wider than this is worth trying a linear upper bound for first.
_WIDE_BAND = 10_000


def are_near_duplicates(
    one: np.ndarray, other: np.ndarray, settings: NearSettings
) -> bool:
    """Whether two word sequences reach both thresholds."""
    kmers = [distinct_kmers(words, settings.k) for words in (one, other)]
    differing = len(np.setxor1d(*kmers, assume_unique=True))
    overlaps = _meets_jaccard_threshold(differing, sum(map(len, kmers)), settings)
    return overlaps and _meets_edit_threshold(one, other, settings)


def spanning_links(
    texts: Sequence[np.ndarray],
    roots: np.ndarray,
    askers: int,
    start: int,
    settings: NearSettings,
) -> Iterator[tuple[int, int]]:
    """Pairs of ``roots`` that connect as much as all links between near duplicates would.

    Each of the first ``askers`` texts is held against the later ones from ``start`` on. Texts that
    are connected already are not aligned, so there are fewer pairs than texts.
    """
    kmers = [distinct_kmers(words, settings.k) for words in texts]
    sizes = np.array([len(own) for own in kmers])
    roots = roots.copy()
    for one, differing in zip(range(askers), _symmetric_difference_sizes(kmers)):
        is_open = _meets_jaccard_threshold(differing, sizes + sizes[one], settings) & (
            roots != roots[one]
        )
        is_open[: max(one + 1, start)] = False
        for other in np.flatnonzero(is_open):
            if roots[other] != roots[one] and _meets_edit_threshold(
                texts[one], texts[other], settings
            ):
                yield roots[one], roots[other]
                roots[roots == roots[one]] = roots[other]


def edit_distance(one: np.ndarray, other: np.ndarray, limit: int) -> int | None:
    """The insertions, deletions and replacements between two sequences; None if above ``limit``.

    Ukkonen's banded alignment (1985): with each further edit, every diagonal of the alignment
    matrix is followed as far as it goes. The band holds only the diagonals that can be reached so
    far and can still reach the end, so time goes with the square of the edits, not of the lengths.
    """
    rows, goal = len(one), len(other) - len(one)
    if abs(goal) > limit:
        return None
    # Two different end marks stop every diagonal.
    one = np.append(one.astype(np.int64), -1)
    other = np.append(other.astype(np.int64), -2)
    middle = limit + 1
    reach = np.full(2 * middle + 1, np.iinfo(np.int32).min, np.int64)
    reach[middle] = -1
    for edits in range(limit + 1):
        spare = limit - edits
        low = max(-edits, goal - spare, -rows)
        high = min(edits, goal + spare, rows + goal)
        band = np.arange(low, high + 1)
        around = reach[middle + low - 1 : middle + high + 2]
        stepped = np.maximum(around[:-2], np.maximum(around[1:-1], around[2:]) + 1)
        inside = np.minimum(stepped, np.minimum(rows, rows + goal - band))
        around[1:-1] = _extend_diagonals(one, other, inside, band)
        if reach[middle + goal] == rows:
            return edits
    return None


def _meets_jaccard_threshold(
    differing: np.ndarray | int, total: np.ndarray | int, settings: NearSettings
) -> np.ndarray | bool:
    """The Jaccard test for sets with ``total`` members, of which ``differing`` are in one only."""
    return total - differing + EPSILON >= settings.overlap * (total + differing)


def _meets_edit_threshold(
    one: np.ndarray, other: np.ndarray, settings: NearSettings
) -> bool:
    limit = int((1 - settings.similarity) * max(len(one), len(other)) + EPSILON)
    if (
        limit > _WIDE_BAND
        and _edit_distance_upper_bound(one, other, settings.k) <= limit
    ):
        return True
    return edit_distance(one, other, limit) is not None


def _edit_distance_upper_bound(one: np.ndarray, other: np.ndarray, k: int) -> int:
    """The cost of keeping one word for each shared k-mer in their longest common order."""
    kmers = [labelled_kmers(words, k) for words in (one, other)]
    _, here, there = np.intersect1d(*kmers, assume_unique=True, return_indices=True)
    chain_ends: list[int] = []
    for place in there[np.argsort(here)].tolist():
        length = bisect_left(chain_ends, place)
        chain_ends[length : length + 1] = [place]
    return len(one) + len(other) - 2 * len(chain_ends)


def _extend_diagonals(
    one: np.ndarray, other: np.ndarray, rows: np.ndarray, band: np.ndarray
) -> np.ndarray:
    """Move each diagonal's row on while the sequences agree, in strides that grow."""
    moving = np.flatnonzero(one[rows] == other[rows + band])
    stride = 16
    while len(moving):
        stride = max(min(8 * stride, _COMPARISONS_PER_BATCH // len(moving)), 1)
        ahead = rows[moving, None] + np.arange(stride)
        agrees = one.take(ahead, mode="clip") == other.take(
            ahead + band[moving, None], mode="clip"
        )
        goes_on = agrees.all(axis=1)
        rows[moving] += np.where(goes_on, stride, agrees.argmin(axis=1))
        moving = moving[goes_on]
    return rows


def _symmetric_difference_sizes(sets: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set in turn, the size of its symmetric difference with every set.

    Each set is replaced by where it departs from the majority, which changes no difference. What
    put them into one bucket is then gone, and an inverted index of the rest has short lists.
    """
    count = len(sets)
    owners = np.repeat(np.arange(count), [len(own) for own in sets])
    _, items, holders = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    majority = np.flatnonzero(2 * holders > count)
    is_usual = 2 * holders[items] > count
    lacks = np.ones((count, len(majority)), bool)
    lacks[owners[is_usual], np.searchsorted(majority, items[is_usual])] = False
    lacking, lacked = np.nonzero(lacks)
    owners = np.concatenate([owners[~is_usual], lacking])
    items = np.concatenate([items[~is_usual], majority[lacked]])

    sizes = np.bincount(owners, minlength=count)
    lengths = np.bincount(items)
    postings = owners[np.argsort(items)]
    starts = lengths_to_offsets(lengths)
    for own in np.split(
        items[np.argsort(owners, kind="stable")], lengths_to_offsets(sizes)[1:-1]
    ):
        ends = lengths_to_offsets(lengths[own])
        places = np.arange(ends[-1]) + np.repeat(starts[own] - ends[:-1], lengths[own])
        yield len(own) + sizes - 2 * np.bincount(postings[places], minlength=count)
