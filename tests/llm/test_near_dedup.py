"""Check near-duplicate clustering and banded edit distance against brute-force references."""

import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import plans
from reelrank.llm.near_dedup import (
    NearSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from reelrank.llm.near_dedup.sketches import sketch_texts
from reelrank.llm.near_dedup.verification import are_near_duplicates, edit_distance
from tests.llm.corpus import replace_words, generate_text, split_words
from tests.support import collect_sorted_rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def reference_edit_distance(left, right):
    row = np.arange(len(right) + 1)
    right = np.array(right)
    for token in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != token))
        )
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return row[-1]


def brute_force_clusters(docs):
    tokens = [
        [w.lower().strip(string.punctuation) or w for w in split_words(t)]
        for _, t in docs
    ]
    shingles = [
        {tuple(t[i : i + 5]) for i in range(max(len(t) - 4, 1))} for t in tokens
    ]
    labels = np.arange(len(docs))
    for a, b in combinations(range(len(docs)), 2):
        min_len, max_len = sorted([len(tokens[a]), len(tokens[b])])
        if labels[a] != labels[b] and 5 * min_len >= 4 * max_len:
            overlaps = 9 * len(shingles[a] & shingles[b]) >= 4 * (
                len(shingles[a]) + len(shingles[b])
            )
            if (
                overlaps
                and 5 * reference_edit_distance(tokens[a], tokens[b]) <= max_len
            ):
                labels[labels == labels[a]] = labels[b]
    members = [
        [docs[i][0] for i in np.flatnonzero(labels == label)] for label in labels
    ]
    min_ids = [min(set(doc_ids) - {None}, default=None) for doc_ids in members]
    return Counter(zip((doc_id for doc_id, _ in docs), min_ids, map(len, members)))


def test_clusters_match_brute_force(spark, corpus, folder_with):
    result = plans.near_dedup(spark, folder_with(documents=corpus))
    docs = [(row["doc_id"], row["text"]) for row in corpus.to_pylist()]
    assert Counter(collect_sorted_rows(result.drop("kept"))) == brute_force_clusters(
        docs
    )


@pytest.mark.parametrize("block_words", [250_000, 900])
def test_skewed_buckets_do_not_miss_duplicates(frame_of, block_words):
    """Cover borderline variants, transitive matches and distinct texts that share a passage."""
    original = generate_text("original", 150)
    passage = generate_text("passage", 100)
    chain = [generate_text("chain", 150)]
    for step in range(12):
        chain.append(replace_words(chain[-1], step, 3))
    overlapping_texts = [f"{passage} {generate_text(n, 25)}" for n in range(60)]
    texts = [
        *(replace_words(original, n, 1 + n % 4) for n in range(80)),
        *chain,
        *overlapping_texts,
    ]
    texts += [replace_words(text, 0, 1) for text in overlapping_texts[::6]]
    docs = list(enumerate(texts))
    result = near_duplicate_classes(
        frame_of(docs), NearSettings(block_words=block_words)
    )
    assert Counter(collect_sorted_rows(result.drop("kept"))) == brute_force_clusters(
        docs
    )


def test_keeps_one_row_per_cluster(frame_of):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    short = "a b c d e f g h"
    expected = [
        (1, f"{first} {second}"),
        (2, f"{second} {first}"),
        (3, short),
        (7, ""),
        (None, "x"),
    ]
    duplicates = [
        expected[0],
        (None, expected[1][1].upper()),
        (4, f"{short} i"),
        (8, None),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(frame_of(duplicates + expected))
    ) == collect_sorted_rows(frame_of(expected))


def test_sketches_are_order_sensitive():
    blocks = [generate_text(n, 200) for n in range(10)]
    texts = [
        " ".join(blocks),
        replace_words(" ".join(blocks), 0, 8),
        " ".join(reversed(blocks)),
    ]
    sketches = sketch_texts(pa.array(texts), NearSettings(sketches=200))
    original, edited, reordered = map(set, sketches.field("buckets").to_pylist())
    assert len(original & edited) > 140
    assert len(original & reordered) < 5


@settings(max_examples=400, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_edit_distance_matches_full_matrix(left, right, max_distance):
    distance = reference_edit_distance(left, right)
    actual = edit_distance(
        np.array(left, np.uint32), np.array(right, np.uint32), max_distance
    )
    assert actual == (distance if distance <= max_distance else None)


def test_edit_distance_handles_long_texts():
    words = np.arange(500_000, dtype=np.uint32)
    assert edit_distance(words, np.delete(words, np.s_[::1000]), 100_000) == 500
    assert are_near_duplicates(
        words, np.delete(words, np.s_[::1000])[:430_000], NearSettings()
    )
