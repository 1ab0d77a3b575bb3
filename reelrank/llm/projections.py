"""Random projection LSH for embeddings, and the per-tile comparisons within a sorted pass.

A vector's *signature* is the concatenation of its hash prefixes from all passes. Each bit differs
between two vectors with probability ``angle / pi``. Signatures alone are therefore enough to prune
the pairs in a tile that are too far apart to match, and to assign each remaining pair to a pass.
Within a pass, vectors with the same prefix form a *bucket*, a contiguous run in the sort order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.operators.matrix.arrays import iter_groups, list_lengths, to_matrix

LINKS_SCHEMA = "node bigint, partner bigint, links bigint, may_repeat boolean"

_RUNS_PER_BLOCK = 4
# Fraction of the false negative budget reserved for the signature prefilter.
_SCREEN_SHARE = 0.01


@dataclass(frozen=True)
class ProjectionSettings:
    """Similarity threshold and LSH parameters for matching vectors.

    Attributes:
        threshold: Minimum cosine similarity for a match, in double precision. Must be positive.
        miss: Maximum false negative probability for a pair exactly at the threshold. More similar
            pairs are much less likely to be missed.
        block: Number of vectors per block in the sort order.
        overlap: Number of vectors from the next block that a window always includes.
        seed: Random seed for the projections.
        passes_at_once: Number of passes sorted together, or 0 for all. Lower values reduce peak
            disk usage but need more scans of the vectors. Does not affect the result.
    """

    threshold: float = 0.95
    miss: float = 1e-4
    block: int = 512
    overlap: int = 32
    seed: int = 0
    passes_at_once: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss < 1
            and 0 <= self.overlap < self.block
        ):
            raise ValueError(
                f"Need 0 < threshold <= 1, 0 < miss < 1 and overlap < block: {self}"
            )


@dataclass(frozen=True)
class PassPlan:
    """Parameters of the LSH passes over a table of vectors.

    Attributes:
        count: Number of passes.
        vectors: Number of vectors in the table.
        prefix_bits: Number of leading hash bits shared by the vectors in a bucket.
        max_distance: Maximum Hamming distance between the signatures of a candidate pair.
        settings: The settings that the plan was derived from.
    """

    count: int
    vectors: int
    prefix_bits: int
    max_distance: int
    settings: ProjectionSettings

    @classmethod
    def over(cls, num_vectors: int, settings: ProjectionSettings) -> PassPlan:
        """Build a plan for ``num_vectors`` that keeps buckets small and false negatives rare."""
        prefix_bits = max(
            (num_vectors * _RUNS_PER_BLOCK // settings.block).bit_length(), 1
        )
        flip_prob = math.acos(settings.threshold) / math.pi
        pass_miss_prob = 1 - (1 - flip_prob) ** prefix_bits
        miss_budget = settings.miss * (1 - _SCREEN_SHARE)
        num_passes = math.ceil(
            math.log(miss_budget) / math.log(max(pass_miss_prob, miss_budget))
        )
        max_distance = _max_hamming_distance(
            num_passes * prefix_bits, flip_prob, settings.miss * _SCREEN_SHARE
        )
        return cls(num_passes, num_vectors, prefix_bits, max_distance, settings)

    def codes(self, vectors: pa.Array, pass_ids: range, num_bits: int) -> np.ndarray:
        """Return the first ``num_bits`` of each vector's hash code, with one column per pass."""
        return _bits_to_integers(self._signs(vectors, pass_ids, num_bits))

    def signatures(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's signature as packed bytes."""
        signs = self._signs(vectors, range(self.count), self.prefix_bits)
        packed = np.packbits(signs.reshape(-1, self.count * self.prefix_bits), axis=1)
        return pa.array([row.tobytes() for row in packed], pa.binary())

    def unpacked(self, signatures: pa.ChunkedArray) -> np.ndarray:
        """Unpack signatures into a bit array indexed by vector, pass and bit position."""
        packed = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8)
        bits = np.unpackbits(
            packed.reshape(len(signatures), -1), 1, self.count * self.prefix_bits
        )
        return bits.reshape(-1, self.count, self.prefix_bits)

    def _signs(self, vectors: pa.Array, pass_ids: range, num_bits: int) -> np.ndarray:
        """Compute the sign bits of the random projections.

        Vectors and hyperplanes are rounded to integers so the dot products are exact in every task.
        """
        signs = np.empty((len(vectors), len(pass_ids), num_bits), bool)
        for dimension, indices in iter_groups(list_lengths(vectors)):
            quantized = np.rint(_rescale_vectors(vectors.take(indices)) * 2**20)
            for column, pass_id in enumerate(pass_ids):
                rng = np.random.default_rng([self.settings.seed, pass_id])
                hyperplanes = np.rint(
                    rng.standard_normal((num_bits, dimension)) * 2**10
                )
                signs[indices, column] = quantized @ hyperplanes.T > 0
        return signs


@dataclass(frozen=True)
class Tile:
    """Pairs between blocks ``first`` and ``second``, and within ``first`` if they are adjacent.

    A pair is counted only in the first pass in which it shares a bucket. The rare pair that never
    shares a bucket is emitted individually, because other windows may also find it.

    Input rows must have ``node``, ``rank`` and ``signature`` columns and be sorted by rank.
    """

    pass_no: int
    first: int
    second: int
    passes: PassPlan

    def candidates(self, rows: pa.Table) -> pa.Table:
        """Return the rows in pairs that this tile handles and that pass the signature prefilter."""
        bits = self.passes.unpacked(rows["signature"])
        signs = bits.reshape(len(rows), -1).astype(np.float32) * 2 - 1
        dot_products = signs[: self._own_rows(rows)] @ signs.T
        is_close = dot_products >= signs.shape[1] - 2 * self.passes.max_distance
        return rows.take(
            np.flatnonzero(np.bincount(np.hstack(self._due(is_close, bits)).ravel()))
        )

    def links(self, rows: pa.Table) -> pa.Table:
        """Find the matches that meet the cosine threshold and return them as ``LINKS_SCHEMA`` rows.

        ``rows`` must also have ``embedding`` and ``copies``, with all embeddings of equal dimension.
        """
        vectors = _rescale_vectors(rows["embedding"])
        num_queries = self._own_rows(rows)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (
            vectors[:num_queries] @ vectors.T / (norms[:num_queries, None] * norms)
        )
        is_match = cosines >= self.passes.settings.threshold
        edge_groups = self._due(is_match, self.passes.unpacked(rows["signature"]))
        assigned, unassigned = (
            np.hstack([edges, edges[::-1]]) for edges in edge_groups
        )
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        match_counts = np.bincount(assigned[0], copies[assigned[1]], len(rows)).astype(
            np.int64
        )
        matched = np.flatnonzero(match_counts)
        return pa.table(
            {
                "node": nodes[np.append(matched, unassigned[0])],
                "partner": nodes[
                    np.append(_local_roots(assigned, len(rows))[matched], unassigned[1])
                ],
                "links": np.append(match_counts[matched], copies[unassigned[1]]),
                "may_repeat": np.repeat(
                    [False, True], [len(matched), unassigned.shape[1]]
                ),
            }
        )

    def _own_rows(self, rows: pa.Table) -> int:
        return np.count_nonzero(
            rows["rank"].to_numpy() // self.passes.settings.block == self.first
        )

    def _due(
        self, pair_mask: np.ndarray, bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs assigned to this pass, and those not assigned to any pass."""
        edges = np.array(np.nonzero(pair_mask))
        candidate_start = (
            edges[0] + 1 if self.second == self.first + 1 else len(pair_mask)
        )
        unassigned = edges[:, edges[1] >= candidate_start]
        assigned = edges[:, :0]
        for pass_id, prefixes in enumerate(_bits_to_integers(bits).T):
            same_bucket = prefixes[unassigned[0]] == prefixes[unassigned[1]]
            if pass_id == self.pass_no:
                assigned = unassigned[:, same_bucket]
            unassigned = unassigned[:, ~same_bucket]
        return assigned, unassigned


def _max_hamming_distance(num_bits: int, flip_prob: float, miss_budget: float) -> int:
    """Return the smallest Hamming distance exceeded with probability below ``miss_budget``."""
    pmf = np.ones(1)
    for _ in range(num_bits):
        pmf = np.convolve(pmf, [1 - flip_prob, flip_prob])
    tail_probs = np.cumsum(pmf[::-1])
    return int(np.count_nonzero(tail_probs >= miss_budget)) - 1


def _bits_to_integers(bits: np.ndarray) -> np.ndarray:
    """Convert the bits along the last axis to integers, most significant bit first."""
    values = np.zeros(bits.shape[:-1], np.int64)
    for position in range(bits.shape[-1]):
        values = values << 1 | bits[..., position]
    return values


def _rescale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector so its largest magnitude is near 1, by a power of two to avoid rounding."""
    vectors = to_matrix(embeddings)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _local_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's connected component, given bidirectional edges."""
    roots = np.arange(num_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges[0]], roots[edges[1]])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
