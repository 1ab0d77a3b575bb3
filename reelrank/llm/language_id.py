"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a random vector of +1 and -1. A trigram vector is the elementwise product of its letter vectors,
each permuted by position (*binding*). A text vector is the sum of its trigram vectors (*bundling*),
and a language prototype is the sum of its text vectors. A text is assigned the language whose
prototype has the highest cosine similarity.

Letter vectors are hashed from the code point, so any script works without a shared lookup table.
They are stored as bits, which reduces binding to XOR. All sums are integers, so the result does not
depend on partitioning.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.llm.arrays import (
    as_struct,
    slice_by_bytes,
    mix64,
    lengths_to_offsets,
    sliced_udf,
)
from reelrank.llm.columns import sanitized_text
from reelrank.operators.matrix.arrays import iter_groups, iter_slices

UNDETERMINED = "und"

_GRAM_LETTERS = 3
_TEXTS_AT_ONCE, _TRIGRAMS_AT_ONCE = 512, 512


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned ``languages`` in ascending order, with one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def learn_languages(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageProfiles:
    """Build one prototype per ``lang`` by summing the vectors of its ``text`` values.

    Rows with no language or no letters are ignored; duplicate rows count each time. Raises
    ``ValueError`` above ``max_languages`` languages, to bound the data collected and sent to tasks.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError(
            f"dimensions must be a positive multiple of 64, not {dimensions}"
        )
    labelled = docs.select("lang", sanitized_text().alias("text")).filter(
        col("lang").isNotNull()
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages")
    partial_sums = labelled.mapInArrow(
        partial(_sum_language_vectors, dimensions=dimensions),
        "lang string, entry int, total bigint",
    )
    sums = (
        partial_sums.groupBy("lang", "entry")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    sums = sums.sort_by([("lang", "ascending"), ("entry", "ascending")])
    languages = tuple(sums["lang"][::dimensions].to_pylist())
    return LanguageProfiles(languages, sums["total"].to_numpy().reshape(-1, dimensions))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, predicted from its text alone.

    The score is the cosine similarity to the best prototype, clipped at 0. Ties go to the first
    language in code point order. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if no language was learned.
    """
    predictions = docs.select(
        "doc_id", predicted_language(profiles).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def predicted_language(profiles: LanguageProfiles) -> Column:
    """Return a ``(lang_pred, score)`` struct column for ``text``, for filtering without a join."""
    predict = sliced_udf(
        partial(_predict, profiles=profiles), "lang_pred string, score double"
    )
    return predict(sanitized_text())


class _Trigrams:
    """Character trigrams of a batch of texts. Separators between words collapse to one space."""

    def __init__(self, texts: pa.Array, dimensions: int) -> None:
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        chars = np.flatnonzero(np.bincount(code_points))
        categories = np.array(
            [unicodedata.category(chr(code_point))[0] for code_point in chars]
        )
        # Combining marks are part of a word, but a text needs at least one letter to be classified.
        alphabet = np.concatenate(
            [[ord(" ")], chars[categories == "M"], chars[categories == "L"]]
        )
        char_ids = np.zeros(chars[-1] + 1, np.int32)
        char_ids[alphabet] = np.arange(len(alphabet))

        self.dimensions = dimensions
        self._first_letter = 1 + np.count_nonzero(categories == "M")
        self._shape = (len(alphabet),) * _GRAM_LETTERS
        self._texts = np.split(
            char_ids[code_points], lengths_to_offsets([*map(len, padded)])[1:-1]
        )
        vectors = mix64(alphabet[:, None] << 32 | np.arange(dimensions // 64)).view(
            np.uint8
        )
        self._permuted = [
            np.roll(vectors, position, axis=1) for position in range(_GRAM_LETTERS)
        ]

    def of_each_text(self) -> list[np.ndarray]:
        """Return the trigram ids of each text, or an empty array if it has no letters."""
        trigram_ids = []
        for letters in self._texts:
            if letters.max() < self._first_letter:
                letters = letters[:1]
            letters = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)].astype(
                np.int64
            )
            bigram_ids = letters[:-2] * self._shape[0] + letters[1:-1]
            trigram_ids.append(bigram_ids * self._shape[0] + letters[2:])
        return trigram_ids

    def bundles(self, id_lists: Sequence[np.ndarray]) -> np.ndarray:
        """Sum the trigram vectors for each list of trigram ids.

        This multiplies a count matrix by the vectors of the distinct trigrams. Trigrams are
        processed in blocks, each restricted to the lists that contain one of its trigrams.
        """
        distinct, counts = zip(
            *(np.unique(ids, return_counts=True) for ids in id_lists)
        )
        rows = np.repeat(np.arange(len(id_lists)), [*map(len, distinct)])
        encoded = pa.array(np.concatenate(distinct)).dictionary_encode()
        counts = np.hstack(counts)
        blocks, columns = np.divmod(encoded.indices.to_numpy(), _TRIGRAMS_AT_ONCE)
        sums = np.zeros((len(id_lists), self.dimensions), np.float32)
        for block, entries in iter_groups(blocks):
            trigrams = encoded.dictionary.slice(
                block * _TRIGRAMS_AT_ONCE, _TRIGRAMS_AT_ONCE
            )
            count_matrix = np.zeros((len(id_lists), len(trigrams)), np.float32)
            count_matrix[rows[entries], columns[entries]] = counts[entries]
            nonzero_rows = np.flatnonzero(np.bincount(rows[entries]))
            sums[nonzero_rows] += count_matrix[nonzero_rows] @ self._bound(
                trigrams.to_numpy()
            )
        return sums.astype(np.int64)

    def _bound(self, trigrams: np.ndarray) -> np.ndarray:
        letters = np.unravel_index(trigrams, self._shape)
        first, second, third = (
            table[row] for table, row in zip(self._permuted, letters)
        )
        bits = np.unpackbits(first ^ second ^ third).view(np.int8)
        return (1 - 2 * bits).astype(np.float32).reshape(-1, self.dimensions)


def _sum_language_vectors(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for label, rows in iter_groups(labels.indices.to_numpy()):
            language = labels.dictionary[label].as_py()
            for texts in slice_by_bytes(batch["text"].take(rows)):
                trigrams = _Trigrams(texts, dimensions)
                (vector,) = trigrams.bundles([np.concatenate(trigrams.of_each_text())])
                sums[language] = sums.get(language, 0) + vector
    indices = np.arange(dimensions, dtype=np.int32)
    for lang, total in sums.items():
        if total.any():
            yield pa.record_batch(
                {"lang": [lang] * dimensions, "entry": indices, "total": total}
            )


def _predict(texts: pa.Array, profiles: LanguageProfiles) -> pa.StructArray:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    label_ids = np.full(len(texts), len(labels) - 1)
    scores = np.zeros(len(texts))
    trigrams = _Trigrams(texts, profiles.prototypes.shape[1])
    trigram_ids = trigrams.of_each_text()
    valid = [
        row for row, ids in enumerate(trigram_ids) if len(ids) and profiles.languages
    ]
    for batch in iter_slices(len(valid), _TEXTS_AT_ONCE):
        vectors = trigrams.bundles([trigram_ids[row] for row in valid[batch]])
        cosines = _normalize_rows(vectors) @ _normalize_rows(profiles.prototypes).T
        label_ids[valid[batch]], scores[valid[batch]] = cosines.argmax(
            axis=1
        ), cosines.max(axis=1)
    return as_struct(lang_pred=labels.take(label_ids), score=scores.clip(0, 1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
