"""Quality filters based on document repetition metrics.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. Each is computed
per document, so no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from reelrank.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    as_struct,
    mix64,
    count_occurrences,
    sliced_udf,
    split_lines,
    split_words,
)
from reelrank.llm.columns import sanitized_text

# Characters that are common in menus, tables and leftover markup, but rare in prose.
SYMBOLS = "[#*$%&|<>]"

_WINDOW_WORDS = 3
_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "line_chars",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. All thresholds are inclusive.

    Attributes:
        min_words: Minimum word count.
        max_repeat_words: Maximum fraction of words covered by a trigram that occurs more than once.
        max_dup_line_chars: Maximum fraction of characters in lines that duplicate an earlier line.
        max_dup_ngram_chars: Maximum fraction of word characters in n-grams that duplicate an
            earlier n-gram, keyed by n (n >= 2).
        max_symbols_per_word: Maximum ratio of ``SYMBOLS`` matches to words.
    """

    min_words: int = 50
    max_repeat_words: float = 0.5
    max_dup_line_chars: float = 0.25
    max_dup_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.6, 3: 0.4, 5: 0.3, 10: 0.25}
    )
    max_symbols_per_word: float = 0.1


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, metrics, first failed rule (``reason``) and ``kept`` flag.

    The word metrics are ``n_words``, ``word_chars``, ``n_symbols`` and ``n_repeat_words``. The line
    metrics, which exclude blank lines, are ``n_lines``, ``n_dup_lines``, ``line_chars`` and
    ``dup_line_chars``. There is also one ``dup_<n>gram_chars`` per n-gram length in the rules.

    Characters are counted as code points. Null or empty text gets 0 for every metric and is
    rejected as too short. Duplicate rows and null ids are evaluated like any other row.
    """
    with_metrics = docs.select("doc_id", _metrics_column(rules).alias("measures"))
    reason = _rejection_reason(col("measures"), rules)
    return with_metrics.select(
        "doc_id", "measures.*", reason.alias("reason"), reason.isNull().alias("kept")
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass ``assess_quality``, unchanged."""
    return docs.filter(_rejection_reason(_metrics_column(rules), rules).isNull())


def _metrics_column(rules: QualityRules) -> Column:
    lengths = sorted(rules.max_dup_ngram_chars)
    fields = ", ".join(
        f"{name} bigint" for name in [*_COUNTS, *map(_ngram_metric_name, lengths)]
    )
    return sliced_udf(partial(_compute_metrics, lengths=lengths), fields)(
        sanitized_text()
    )


def _ngram_metric_name(length: int) -> str:
    return f"dup_{length}gram_chars"


def _rejection_reason(metrics: Column, rules: QualityRules) -> Column:
    ratio_checks = [
        ("repeated_words", "n_repeat_words", "n_words", rules.max_repeat_words),
        ("repeated_lines", "dup_line_chars", "line_chars", rules.max_dup_line_chars),
        *(
            (f"repeated_{length}grams", _ngram_metric_name(length), "word_chars", limit)
            for length, limit in sorted(rules.max_dup_ngram_chars.items())
        ),
        ("symbols", "n_symbols", "n_words", rules.max_symbols_per_word),
    ]
    reason = when(metrics["n_words"] < rules.min_words, "too_short")
    for name, numerator, denominator, limit in ratio_checks:
        reason = reason.when(
            try_divide(metrics[numerator], metrics[denominator]) > limit, name
        )
    return reason


def _compute_metrics(texts: pa.Array, lengths: Sequence[int]) -> pa.StructArray:
    words = split_words(texts)
    chars = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    symbols = pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy()[words.ids]
    metrics = {
        "n_words": np.diff(words.offsets).astype(np.int64),
        "word_chars": words.totals(chars),
        "n_symbols": words.totals(symbols),
        **_compute_line_metrics(split_lines(texts)),
    }
    for length, starts, is_duplicate in _repeated_ngrams(
        words, max([_WINDOW_WORDS, *lengths])
    ):
        if length == _WINDOW_WORDS:
            metrics["n_repeat_words"] = words.totals(
                _coverage_mask(starts, length, len(chars))
            )
        if length in lengths:
            covered = _coverage_mask(starts[is_duplicate], length, len(chars))
            metrics[_ngram_metric_name(length)] = words.totals(chars * covered)
    return as_struct(
        **{
            name: metrics[name]
            for name in [*_COUNTS, *map(_ngram_metric_name, lengths)]
        }
    )


def _compute_line_metrics(lines: TokenizedTexts) -> dict[str, np.ndarray]:
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    chars = (pc.utf8_length(lines.distinct).to_numpy() * has_word)[lines.ids]
    prior_counts, _ = count_occurrences(lines.owners() << 32 | lines.ids)
    is_duplicate = (prior_counts > 0) & (chars > 0)
    return {
        "n_lines": lines.totals(chars > 0),
        "n_dup_lines": lines.totals(is_duplicate),
        "line_chars": lines.totals(chars),
        "dup_line_chars": lines.totals(chars * is_duplicate),
    }


def _repeated_ngrams(
    words: TokenizedTexts, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, starts, is_duplicate)`` for the n-grams repeated within a document.

    ``is_duplicate`` marks every occurrence after the first. Each n-gram's rolling hash extends the
    hash of its first n - 1 words. An n-gram can only repeat if that prefix does, so each length
    checks only the candidates left by the previous one.
    """
    doc_indices = words.owners()
    word_hashes = mix64(doc_indices << 32 | words.ids)
    doc_ends = words.offsets[1:][doc_indices]
    starts = np.arange(len(doc_indices))
    hashes = word_hashes
    for length in range(2, max_length + 1):
        in_bounds = starts + length <= doc_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + length - 1]
        prior_counts, is_repeated = count_occurrences(hashes)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield length, starts, prior_counts[is_repeated] > 0


def _coverage_mask(starts: np.ndarray, length: int, num_words: int) -> np.ndarray:
    covered = np.zeros(num_words, bool)
    for offset in range(length):
        covered[starts + offset] = True
    return covered
