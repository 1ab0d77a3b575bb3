"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

A k-mer (shingle) is a sequence of ``k`` consecutive words. Each is labelled with its occurrence
index, so repeated k-mers stay distinct. A sketch selects the first few k-mers under a random
permutation and lists them in text order. Two sketches match only if the texts share those k-mers
*in the same order*, so they approximate edit similarity, whereas plain MinHash ignores order.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from reelrank.llm.arrays import (
    GOLDEN_GAMMA,
    as_hash_lists,
    as_struct,
    mix64,
    count_occurrences,
    split_words,
    hash_strings,
)
from reelrank.operators.matrix.arrays import iter_slices

SKETCH_SCHEMA = "digest binary, size bigint, buckets array<bigint>"

_RANKS_PER_BATCH = 1 << 21

# A sketch covers so much of a short text that almost any edit changes it. Short texts therefore
# get a second set of smaller sketches.
_SHORT_KMERS_PER_PICK, _SHORT_PICKS = 8, 2


@dataclass(frozen=True)
class NearSettings:
    """Similarity thresholds and LSH parameters for near-duplicate detection.

    Attributes:
        similarity: Minimum edit similarity, defined as one minus the ratio of the word-level edit
            distance to the word count of the longer text.
        overlap: Minimum Jaccard similarity of the k-mer sets. Must be positive.
        k: Number of words per k-mer. A shorter text is treated as a single k-mer.
        picks: Number of k-mers per sketch.
        sketches: Number of sketches per text. A pair that shares a fraction ``j`` of its labelled
            k-mers, in the same order, has a false negative probability of about
            ``(1 - j ** picks) ** sketches``: by default 1 in 10,000 at 0.8, 1 in 10^9 at 0.9.
        block_words: Target number of words per block when tiling a bucket. Affects only the
            execution plan, not the result.
    """

    similarity: float = 0.8
    overlap: float = 0.8
    k: int = 5
    picks: int = 5
    sketches: int = 24
    block_words: int = 250_000

    def __post_init__(self) -> None:
        if not (0 <= self.similarity <= 1 and 0 < self.overlap <= 1):
            raise ValueError(f"Need 0 <= similarity <= 1 and 0 < overlap <= 1: {self}")


def sketch_texts(texts: pa.Array, settings: NearSettings) -> pa.StructArray:
    """Compute each text's ``digest``, word count (``size``) and sketch hashes (``buckets``)."""
    sequences = hash_words(texts)
    multipliers = mix64(np.arange(settings.sketches))[:, None] | 1
    buckets = []
    for words in sequences:
        kmers = labelled_kmers(words, settings.k)
        is_short = len(kmers) <= _SHORT_KMERS_PER_PICK * settings.picks
        sketch_sizes = {settings.picks, _SHORT_PICKS} if is_short else {settings.picks}
        buckets.append(
            np.unique(
                [_compute_sketches(kmers, multipliers, size) for size in sketch_sizes]
            )
        )
    return as_struct(
        digest=pa.array([xxh3_128_digest(words) for words in sequences]),
        size=np.array([len(words) for words in sequences]),
        buckets=as_hash_lists(buckets),
    )


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Hash the words of each text, ignoring case and surrounding punctuation."""
    words = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation)
    hashes = hash_strings(
        pc.if_else(pc.equal(normalized, ""), words.distinct, normalized)
    )
    return np.split(hashes[words.ids], words.offsets[1:-1])


def pack_words(texts: pa.Array) -> pa.Array:
    """Serialize each text as 32-bit word hashes, which is all that verification needs."""
    return pa.array([words.astype(np.uint32).tobytes() for words in hash_words(texts)])


def unpack_words(packed: pa.Scalar) -> np.ndarray:
    """Deserialize one ``pack_words`` value into an array of word hashes."""
    return np.frombuffer(packed.as_py(), np.uint32)


def labelled_kmers(words: np.ndarray, k: int) -> np.ndarray:
    """Return the k-mer hashes in text order, each made unique by its occurrence index."""
    kmers = _hash_kmers(words, k)
    occurrence_indices, _ = count_occurrences(kmers)
    return mix64(kmers + occurrence_indices.view(np.uint64))


def distinct_kmers(words: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted, distinct k-mer hashes, without occurrence labels."""
    sorted_kmers = np.sort(_hash_kmers(words, k))
    return sorted_kmers[np.append(True, sorted_kmers[1:] != sorted_kmers[:-1])]


def _hash_kmers(words: np.ndarray, k: int) -> np.ndarray:
    num_kmers = max(len(words) - k + 1, 1)
    kmers = np.zeros(num_kmers, np.uint64)
    for offset in range(min(k, len(words))):
        kmers = (kmers + words[offset : offset + num_kmers]) * GOLDEN_GAMMA
    return kmers


def _compute_sketches(
    kmers: np.ndarray, multipliers: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Compute one sketch hash per odd multiplier, each of which defines a k-mer permutation."""
    sketch_size = min(sketch_size, len(kmers))
    hashes = np.empty(len(multipliers), np.uint64)
    position_weights = GOLDEN_GAMMA ** np.arange(sketch_size, dtype=np.uint64)
    for batch in iter_slices(len(multipliers), _RANKS_PER_BATCH // len(kmers)):
        min_indices = np.argpartition(
            multipliers[batch] * kmers, sketch_size - 1, axis=1
        )[:, :sketch_size]
        hashes[batch] = kmers[np.sort(min_indices, axis=1)] @ position_weights
    return hashes
