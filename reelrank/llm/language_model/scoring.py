"""Compute document log probabilities under a trained language model."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
)

from reelrank.llm.arrays import as_struct, slice_by_bytes, lengths_to_offsets
from reelrank.llm.columns import sanitized_text
from reelrank.llm.language_model.network import END, Network
from reelrank.llm.language_model.training import LanguageModel
from reelrank.llm.language_model.vocabulary import (
    SMOOTHING,
    TOKEN_SLICE_BYTES,
    Vocabulary,
    split_tokens,
)
from reelrank.sources.scratch import materialize

_MAX_LANES = 512
_WINDOW_TOKENS = 8192

_TOKEN_STATS_SCHEMA = """n_tokens bigint, n_known bigint, log_counts double, log_shares double,
    uncommon array<string>"""


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``doc_id`` and language model scores for each input row.

    ``score`` is the log10 probability of the full text, and ``perplexity`` is the per-token
    perplexity. ``base_score`` is the log10 probability under a smoothed unigram baseline.
    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training.
    Null or empty text is scored as a single end token. Duplicate rows and null IDs are scored
    normally.

    Document text is never shuffled. Only uncommon words, which cannot be hot keys in the training
    corpus, are joined to the token counts.
    """
    vocabulary = model.vocabulary
    network = model.network

    def score_batch(texts: pa.Array) -> pa.Array:
        return _score_texts(texts, vocabulary, network)

    partial_scores = arrow_udf(
        score_batch, f"counted struct<{_TOKEN_STATS_SCHEMA}>, log_symbols double"
    )(sanitized_text())
    rows = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        partial_scores.alias("found"),
    )
    rows = materialize(
        rows.select("row", "doc_id", "found.counted.*", "found.log_symbols"), "read"
    )
    uncommon_stats = (
        rows.select("row", explode("uncommon").alias("token"))
        .join(model.counts, "token", "left")
        .groupBy("row")
        .agg(
            count("count").alias("more_known"),
            F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias("more_logs"),
        )
    )
    joined = (
        rows.drop("uncommon")
        .join(uncommon_stats, "row", "left")
        .fillna(0, uncommon_stats.columns)
    )
    log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    score = expr("log_symbols + log_shares + more_logs")
    return joined.select(
        "doc_id",
        "n_tokens",
        expr("n_known + more_known").alias("n_known"),
        (expr("log_counts + more_logs") - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _score_texts(
    texts: pa.Array, vocabulary: Vocabulary, network: Network
) -> pa.StructArray:
    """Compute the score components that do not depend on uncommon word counts."""
    results = [
        _compute_token_stats(chunk, vocabulary)
        for chunk in slice_by_bytes(texts, TOKEN_SLICE_BYTES)
    ]
    token_stats = pa.concat_arrays([token_stats for token_stats, _ in results])
    sequences = [sequence for _, sequences in results for sequence in sequences]
    return as_struct(
        counted=token_stats, log_symbols=_log10_likelihoods(sequences, network)
    )


def _compute_token_stats(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.StructArray, list[np.ndarray]]:
    """Return the ``_TOKEN_STATS_SCHEMA`` fields and the symbol sequence for each text.

    ``log_shares`` sums the log10 probability of each token given its symbol. Both it and
    ``log_counts`` exclude the log counts of uncommon words, which are joined in later.
    """
    tokens = split_tokens(texts)
    symbols, vocab_indices = vocabulary.look_up(tokens.distinct)
    counts = np.where(vocab_indices >= 0, vocabulary.counts[vocab_indices], 0)
    log_counts = np.where(vocab_indices >= 0, np.log10(counts + SMOOTHING), 0)
    is_uncommon = (vocab_indices < 0)[tokens.ids]
    token_stats = as_struct(
        n_tokens=np.diff(tokens.offsets).astype(np.int64),
        n_known=tokens.totals((counts > 0)[tokens.ids]),
        log_counts=tokens.totals(log_counts[tokens.ids]),
        log_shares=tokens.totals(
            (log_counts - np.log10(vocabulary.masses)[symbols])[tokens.ids]
        ),
        uncommon=pa.ListArray.from_arrays(
            lengths_to_offsets(tokens.totals(is_uncommon)).astype(np.int32),
            tokens.distinct.take(tokens.ids[is_uncommon]),
        ),
    )
    return token_stats, np.split(symbols[tokens.ids], tokens.offsets[1:-1])


def _log10_likelihoods(sequences: list[np.ndarray], network: Network) -> np.ndarray:
    """Return the log10 likelihood of each sequence.

    Sequences are packed longest first into the least-loaded batch lane and are never split.
    """
    lengths = np.array([len(sequence) for sequence in sequences])
    lane_heap = [
        (0, lane) for lane in range(min(lengths.sum() // lengths.max(), _MAX_LANES))
    ]
    positions = {}
    for row in np.argsort(-lengths, kind="stable").tolist():
        start, lane = lane_heap[0]
        end = start + len(sequences[row])
        positions[row] = slice(start, end), lane
        heapq.heapreplace(lane_heap, (end, lane))
    lanes = np.full((max(lane_heap)[0], len(lane_heap)), END, np.uint16)
    for row, position in positions.items():
        lanes[position] = sequences[row]
    log_probs = network.log_likelihoods(lanes, _WINDOW_TOKENS // len(lane_heap))
    totals = [
        log_probs[positions[row]].sum(dtype=np.float64) for row in range(len(sequences))
    ]
    return np.array(totals) / math.log(10)
