"""Words and hashes as NumPy and Arrow arrays, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Texts cut into words or lines: text ``i`` is ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> TokenizedTexts:
        """Number the distinct strings of some lists."""
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lists.offsets.to_numpy()
        )

    def owners(self) -> np.ndarray:
        """For each piece, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of one value per piece."""
        kind = np.promote_types(values.dtype, np.int64)
        totals = np.zeros(len(self.offsets) - 1, kind)
        filled = np.flatnonzero(np.diff(self.offsets))
        totals[filled] = np.add.reduceat(values, self.offsets[filled], dtype=kind)
        return totals


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of anything but ASCII white space."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return TokenizedTexts.of(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """What lies between line feeds; an empty text is one empty line."""
    return TokenizedTexts.of(pc.split_pattern(texts, "\n"))


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, none longer than ``size`` bytes and one more text."""
    lengths = pc.binary_length(texts).to_numpy()
    _, starts = np.unique(lengths_to_offsets(lengths)[:-1] // size, return_index=True)
    return (texts[start:end] for start, end in zip(starts, [*starts[1:], len(texts)]))


def sliced_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column], Column]:
    """A column function of non-null texts or bytes whose working memory is that of one slice."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(part) for part in slice_by_bytes(texts)])

    return arrow_udf(apply, returns)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of one length as a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_hash_lists(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Arrays of unsigned hashes as a column of type ``array<bigint>``."""
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string, the same in every process."""
    lengths = pc.binary_length(strings).to_numpy()
    offsets = lengths_to_offsets(lengths)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast("string")), ""
    )
    data = np.frombuffer(joined[0].as_buffer(), np.uint8)
    places = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    running = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(places << 8 | data))]
    )
    return np.diff(running[offsets])


def count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, how often it occurred before, and whether it occurs more than once."""
    order = np.argsort(values)
    ascending = values[order]
    pairs = np.flatnonzero(ascending[1:] == ascending[:-1])
    repeated = np.zeros(len(values), bool)
    repeated[order[pairs]] = repeated[order[pairs + 1]] = True
    earlier = np.zeros(len(values), np.int64)
    if len(pairs):
        # Only the repeated values, which are usually few, need the slower stable sort.
        places = np.flatnonzero(repeated)
        places = places[np.argsort(values[places], kind="stable")]
        earlier[places] = np.arange(len(places)) - np.searchsorted(
            values[places], values[places]
        )
    return earlier, repeated
