"""Test hyperdimensional language profiles against a per-character reference and held-out data."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelrank.llm import plans
from reelrank.llm.arrays import mix64
from reelrank.llm.language_id import identify_languages, learn_languages
from tests.support import collect_sorted_rows

DIMENSIONS = 1024

# Synthetic test sentences.
SENTENCES = [
    (1, "The weather was rather fine, and the others thought so too.", "en"),
    (2, "Das Wetter war schön, und die anderen fanden das auch.", "de"),
    (3, "Погода была хорошая, и другие тоже так думали.", "ru"),
    (4, "今天天气很好，其他人也这么想。", "zh"),
    (5, "12345 ... 678", "digits"),
    (6, "no language given", None),
]


def reference_vector(text):
    def encode_char(character, position):
        packed = mix64(ord(character) << 32 | np.arange(DIMENSIONS // 64)).view(
            np.uint8
        )
        return np.roll(1 - 2 * np.unpackbits(packed).astype(int), 8 * position)

    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    trigrams = zip(normalized, normalized[1:], normalized[2:])
    return sum(
        encode_char(a, 0) * encode_char(b, 1) * encode_char(c, 2)
        for a, b, c in trigrams
    )


def test_prototypes_and_scores_match_reference_binding_and_bundling(frame_of):
    profiles = learn_languages(
        frame_of([*SENTENCES, SENTENCES[0]]).repartition(3), DIMENSIONS
    )
    assert profiles.languages == ("de", "en", "ru", "zh")
    assert (profiles.prototypes[1] == 2 * reference_vector(SENTENCES[0][1])).all()

    texts = [
        "OTHER weather",
        "und das Wetter",
        "хорошая погода",
        "天气很好",
        "42 \u0301",
        "",
        None,
    ]
    predictions = collect_sorted_rows(
        identify_languages(frame_of(list(enumerate(texts))), profiles)
    )
    assert [row[1] for row in predictions] == [
        "en",
        "de",
        "ru",
        "zh",
        "und",
        "und",
        "und",
    ]
    vector = reference_vector(texts[0])
    prototype = profiles.prototypes[1]
    assert predictions[0][2] == pytest.approx(
        vector @ prototype / np.linalg.norm(vector) / np.linalg.norm(prototype)
    )
    assert [row[2] for row in predictions[4:]] == [0, 0, 0]


def test_every_row_gets_a_prediction(spark, corpus, folder_with):
    result = plans.language_id(spark, folder_with(documents=corpus)).collect()
    assert len(result) == len(corpus)
    non_alpha_rows = [
        row
        for row in corpus.to_pylist()
        if not any(map(str.isalpha, row["text"] or ""))
    ]
    assert sum(row.lang_pred == "und" for row in result) == len(non_alpha_rows)
    for row in result:
        is_held_out = row.doc_id is not None and zlib.crc32(b"%d" % row.doc_id) % 5 == 0
        assert row.held_out == is_held_out
        assert 0 <= row.score <= 1


def test_held_out_accuracy(spark, medium_dir):
    labels = pq.read_table(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "lang"]
    )
    predictions = plans.language_id(spark, medium_dir).filter("held_out").toArrow()
    joined_rows = predictions.join(labels, "doc_id").to_pylist()
    assert np.mean([row["lang"] == row["lang_pred"] for row in joined_rows]) >= 0.98


def test_predicts_undetermined_without_training_labels(frame_of):
    docs = frame_of(SENTENCES[-1:])
    assert collect_sorted_rows(identify_languages(docs, learn_languages(docs))) == [
        (6, "und", 0.0)
    ]


def test_rejects_too_many_languages(frame_of):
    with pytest.raises(ValueError, match="more than 3 languages"):
        learn_languages(frame_of(SENTENCES), max_languages=3)
