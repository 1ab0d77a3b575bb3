"""Tests for language model counts, probability normalization, gradients and held-out scores."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import plans
from reelrank.llm.language_model import (
    LanguageModel,
    ModelSettings,
    score_documents,
    train_language_model,
)
from reelrank.llm.language_model.network import END, Network
from reelrank.llm.language_model.vocabulary import Vocabulary
from tests.llm.corpus import run_reference_sql, generate_text, split_words
from tests.support import assert_same_rows, collect_sorted_rows

TINY_SETTINGS = ModelSettings(
    width=4,
    shortlist=9,
    groups=5,
    classes=3,
    common_words=30,
    shard_tokens=300,
    shard_updates=8,
)


def reference_log_probs(network, symbols):
    """Compute each symbol's natural log probability with a reference GRU and class-based softmax."""

    def log_softmax(matrix, state):
        logits = matrix @ np.append(state, 1)
        return logits - np.log(np.exp(logits).sum())

    state, log_probs = np.zeros(network.width), []
    for previous, symbol in zip([END, *symbols], symbols):
        input_terms = np.split(
            network.inward @ network.embedding[previous] + network.bias[:, 0], 3
        )
        recurrent_terms = np.split(network.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_terms[gate] - recurrent_terms[gate]))
            for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_terms[2] + reset * recurrent_terms[2]
        )
        class_id = network.class_of[symbol]
        start, end = network.class_starts[class_id : class_id + 2]
        in_class_log_prob = log_softmax(network.members[start:end], state)[
            symbol - start
        ]
        log_probs.append(
            log_softmax(network.classes, state)[class_id] + in_class_log_prob
        )
    return np.array(log_probs)


@pytest.fixture
def network():
    untrained = Network.untrained(1 / np.arange(1, 9), classes=3, width=3, seed=0)
    return untrained.with_weights(
        np.random.default_rng(0).normal(size=len(untrained.weights))
    )


def test_counts_match_reference_sql(spark, corpus, folder_with):
    result = plans.lm_scoring(spark, folder_with(documents=corpus)).toArrow()
    doc_ids = corpus["doc_id"].to_pylist()
    held_out = [
        doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in doc_ids
    ]
    flagged_docs = corpus.append_column("held_out", pa.array(held_out, pa.bool_()))
    expected = run_reference_sql("token_count_scores", documents=flagged_docs)
    assert_same_rows(result.select(expected.column_names), expected)
    assert all(-np.inf < score < 0 for score in result["score"].to_pylist())


def test_outperforms_count_baseline_on_held_out_documents(spark, medium_dir):
    held_out = plans.lm_scoring(spark, medium_dir).filter("held_out")
    score, base_score, num_tokens = (
        held_out.groupBy().sum("score", "base_score", "n_tokens").first()
    )
    assert (score - base_score) / num_tokens > 0.2


def test_scores_match_reference_regardless_of_partitioning(spark, frame_of, tmp_path):
    training_docs = frame_of(
        [(doc_id, generate_text(doc_id, 60)) for doc_id in range(40)]
    )
    model = train_language_model(training_docs, TINY_SETTINGS)
    counts = dict(collect_sorted_rows(model.counts))
    vocabulary = model.vocabulary
    training_symbols = vocabulary.look_up(pa.array(list(counts)))[0]
    masses = np.bincount(
        training_symbols, np.array(list(counts.values())) + 0.5, len(vocabulary.masses)
    )
    masses[TINY_SETTINGS.shortlist :] += 0.5

    texts = [generate_text("long", 9000), generate_text(3, 60), "never seen", None]
    model.save(str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    scored_docs = score_documents(
        frame_of(list(enumerate(texts))), loaded_model
    ).select("doc_id", "score")
    for text, (_, score) in zip(texts, collect_sorted_rows(scored_docs), strict=True):
        tokens = [*split_words(text), ""]
        symbols = vocabulary.look_up(pa.array(tokens))[0]
        emission_probs = (
            np.array([counts.get(token, 0) + 0.5 for token in tokens]) / masses[symbols]
        )
        log_probs = reference_log_probs(model.network, symbols) + np.log(emission_probs)
        assert score == pytest.approx(log_probs.sum() / np.log(10), rel=1e-5)

    retrained_model = train_language_model(
        training_docs.repartition(3), replace(TINY_SETTINGS, common_words=1000)
    )
    assert (retrained_model.network.weights == model.network.weights).all()


@pytest.mark.parametrize(
    ("shortlist", "common_words", "listed"), [(1, 3, "z"), (3, 4, "za"), (1, 5, "zabc")]
)
def test_only_shortlist_cutoff_splits_frequency_ties(
    spark, shortlist, common_words, listed
):
    rows = [("", 1), ("c", 2), ("b", 2), ("a", 2), ("z", 9)]
    counts = spark.createDataFrame(rows, "token string, count long")
    vocabulary = Vocabulary.of(counts, shortlist, 2, common_words)
    assert vocabulary.common.to_pylist() == ["", *listed]
    assert (vocabulary.shortlist, vocabulary.tokens, vocabulary.distinct) == (
        shortlist,
        16,
        5,
    )


def test_model_trained_on_empty_corpus_scores_documents(frame_of):
    model = train_language_model(frame_of([]), TINY_SETTINGS)
    ((_, num_tokens, num_known, base_score, score, _),) = collect_sorted_rows(
        score_documents(frame_of([(1, "a b")]), model)
    )
    assert (num_tokens, num_known, base_score) == (3, 0, pytest.approx(0))
    assert score == pytest.approx(3 * np.log10(1 / 6), rel=1e-5)


@pytest.mark.parametrize("window", [1, 3, 100])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, window
):
    first = [3, 7, 1, 1, 5, 2, 6, END]
    second = [4, 4, 7, END]
    log_probs = network.log_likelihoods(
        np.array([first + second, second + first]).T, window
    )
    expected = [reference_log_probs(network, symbols) for symbols in (first, second)]
    np.testing.assert_allclose(
        log_probs.T, [np.hstack(expected), np.hstack(expected[::-1])]
    )


def test_next_symbol_probabilities_sum_to_one(network):
    sequences = np.array([[5, 2, symbol] for symbol in range(8)]).T
    assert np.exp(network.log_likelihoods(sequences, 2)[-1]).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    sequences = np.random.default_rng(1).integers(0, 8, (7, 4))
    (gradient,) = network.gradients(sequences, window=7)

    def loss(delta):
        return (
            -network.with_weights(network.weights + delta)
            .log_likelihoods(sequences, 7)
            .mean()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)
