"""Compute exact token counts and map tokens to the symbols that the network predicts.

Each text is tokenized into words, with A-Z lower-cased, followed by an end token. The end token and
the most frequent words each have a dedicated symbol. All other words, including unseen ones, are
hashed into a *group* by their first two characters. Words in a group share one symbol and split its
probability in proportion to their counts. This keeps the network size fixed while letting the model
distinguish every word in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from reelrank.llm.arrays import (
    TokenizedTexts,
    slice_by_bytes,
    sliced_udf,
    split_words,
    hash_strings,
)
from reelrank.llm.columns import sanitized_text

# Additive smoothing pseudocount, which is also the effective count of an unseen word.
SMOOTHING = 0.5

# Larger than other slice sizes to amortise the per-slice cost of processing distinct words.
TOKEN_SLICE_BYTES = 4 << 20

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_MAX_COMMON_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """A summary of the token counts that is small enough to send to every task.

    Attributes:
        common: The end token, followed by the most frequent words in descending count order.
        counts: Counts of the tokens in ``common``. Looking up any other count requires a join.
        shortlist: Number of leading tokens in ``common`` whose index is their dedicated symbol.
        masses: Smoothed count of each symbol, with shortlist symbols before group symbols.
        tokens: Total number of training tokens.
        distinct: Number of distinct training tokens.
    """

    common: pa.Array
    counts: np.ndarray
    shortlist: int
    masses: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(
        cls, counts: DataFrame, shortlist_size: int, groups: int, max_common_words: int
    ) -> Vocabulary:
        """Build a vocabulary from the output of ``count_tokens``."""
        word, count = col("token"), col("count")
        top_tokens = _most_frequent_tokens(
            counts, shortlist_size, max(max_common_words, shortlist_size)
        )
        common = top_tokens["token"].combine_chunks()
        common_counts = top_tokens["count"].to_numpy()
        shortlist_masses = common_counts[:shortlist_size] + SMOOTHING

        group = sliced_udf(partial(_assign_token_groups, groups=groups), "bigint")(word)
        group_stats = counts.groupBy(group).agg(F.sum(count), F.count("*")).collect()
        group_ids, token_counts, distinct_counts = (
            np.array(group_stats, np.int64).reshape(-1, 3).T
        )
        group_masses = np.bincount(
            group_ids, token_counts + SMOOTHING * distinct_counts, groups
        )
        group_masses = group_masses - np.bincount(
            _assign_token_groups(common[:shortlist_size], groups),
            shortlist_masses,
            groups,
        )
        masses = np.concatenate(
            [shortlist_masses, group_masses.clip(min=0) + SMOOTHING]
        )
        return cls(
            common,
            common_counts,
            len(shortlist_masses),
            masses,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
        )

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its index in ``common`` (-1 if absent)."""
        indices = pc.index_in(tokens, self.common).fill_null(-1).to_numpy()
        group_ids = _assign_token_groups(
            tokens, len(self.masses) - self.shortlist
        ).to_numpy()
        in_shortlist = (indices >= 0) & (indices < self.shortlist)
        return (
            np.where(in_shortlist, indices, self.shortlist + group_ids).astype(
                np.uint16
            ),
            indices,
        )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each ``token`` and its ``count``, pre-aggregating each slice before the shuffle."""
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        _count_slices, "token string, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ASCII-lower-cased words and append the end token."""
    words = split_words(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    ids = np.insert(words.ids, words.offsets[1:], len(words.distinct))
    return TokenizedTexts(
        distinct, ids, words.offsets + np.arange(len(words.offsets), dtype=np.int32)
    )


def _most_frequent_tokens(
    counts: DataFrame, min_tokens: int, max_tokens: int
) -> pa.Table:
    """Return the end token followed by the most frequent words in descending count order.

    A plain top-k would send ``max_tokens`` rows from every partition to one task. Instead, cut off
    at the lowest count whose words all fit within the limit, and filter out rarer words at the scan.
    """
    word, count = col("token"), col("count")
    short_tokens = counts.filter(octet_length(word) <= _MAX_COMMON_BYTES)
    histogram = (
        short_tokens.filter(word != _END_TOKEN)
        .groupBy(count)
        .agg(F.count("*").alias("words"))
    )
    histogram = histogram.orderBy(count.desc()).limit(max_tokens).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        histogram["words"].to_numpy().cumsum() >= max_tokens
    ]
    candidates = short_tokens.filter(
        (count > int(excluded_counts.max(initial=0))) | (word == _END_TOKEN)
    )
    sort_keys = [word != _END_TOKEN, count.desc(), word]
    top_tokens = candidates.orderBy(sort_keys).limit(max_tokens).toArrow()
    if len(top_tokens) < min_tokens:
        top_tokens = short_tokens.orderBy(sort_keys).limit(min_tokens).toArrow()
    return (
        top_tokens
        if len(top_tokens)
        else pa.table({"token": [_END_TOKEN], "count": [0]})
    )


def _count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slice_by_bytes(batch[0], TOKEN_SLICE_BYTES):
            tokens = split_tokens(texts)
            yield pa.record_batch(
                {"token": tokens.distinct, "count": np.bincount(tokens.ids)}
            )


def _assign_token_groups(tokens: pa.Array, groups: int) -> pa.Array:
    hashes = hash_strings(pc.utf8_slice_codeunits(tokens, 0, 2))
    return pa.array((hashes % groups).astype(np.int64))
