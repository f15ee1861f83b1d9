"""Tests for the hashed maximum-entropy language model."""

import math

import numpy as np
import pytest

from orderlens.llm import language_model, maxent
from orderlens.llm.language_model import LanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    tokenize_words,
)


def test_slot_probabilities_sum_to_one_and_context_does_not_leak_across_texts():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(maxent.N_TABLES * 16, 4)).astype(np.float32)
    biases = maxent.unigram_biases(rng.integers(1, 9, (4, 4)))
    slots = np.array([[7, 2, slot] for slot in range(16)])
    log_probs = maxent.log_probabilities(
        weights, biases, slots.ravel(), np.arange(0, 49, 3)
    ).reshape(16, 3)
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :2], axis=0).max() < 1e-5


def test_skip_gram_features_learn_dependency_at_distance_three():
    rng = np.random.default_rng(0)
    slots = rng.integers(0, 16, (20_000, 4))
    offsets = np.arange(0, 80_001, 4)
    slots[:, 3] = slots[:, 0]
    weights = np.zeros((maxent.N_TABLES * 1024, 4), np.float32)
    biases = maxent.unigram_biases(np.ones((4, 4)))
    for _ in range(5):
        maxent.log_probabilities(
            weights, biases, slots.ravel(), offsets, learning_rate=0.1
        )
    assert (
        np.exp(
            maxent.log_probabilities(weights, biases, slots.ravel(), offsets)[3::4]
        ).mean()
        > 0.8
    )


def test_score_depends_on_word_order_and_looks_up_rare_words_by_join(documents):
    train_docs = documents([f"the cat sat on a mat {i % 50} " * 20 for i in range(200)])
    texts = [
        "The cat sat on a mat 7",
        "mat a on 7 sat cat the",
        "the unheard cat",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(texts).union(documents(texts[:1])))
    rows = LanguageModel.fit(train_docs, max_frequent=6).score(docs).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(set(rows)) == len(rows) - 1 == len(texts)

    expected = (
        6 * math.log10(4001) + math.log10(81) + math.log10(201)
    ) - 8 * math.log10(28_200 + 57 + 1)
    assert (
        rows_by_id[0].unigram_score
        == pytest.approx(expected)
        == rows_by_id[1].unigram_score
    )
    assert rows_by_id[0].score > rows_by_id[1].score + 3
    assert [rows_by_id[doc_id].n_known for doc_id in range(4)] == [8, 8, 3, 1]
    assert all(
        row.n_tokens == len(tokenize_words(texts[row.doc_id])) + 1
        and -math.inf < row.score < 0
        for row in rows
    )


def test_multi_stage_weight_averaging_matches_single_stage(documents, monkeypatch):
    docs = documents([f"a b {i % 7} c " * 30 for i in range(40)])
    single_stage_weights = LanguageModel.fit(docs, n_rounds=1, table_bits=8).weights
    monkeypatch.setattr(language_model, "_MAX_SUMMANDS", 3)
    assert single_stage_weights.any()
    np.testing.assert_allclose(
        LanguageModel.fit(docs, n_rounds=1, table_bits=8).weights,
        single_stage_weights,
        atol=2e-3,
    )


def test_empty_training_set_gives_uniform_distribution(documents):
    (row,) = collect_by_id(
        LanguageModel.fit(documents([])).score(documents(["a b"]))
    ).values()
    assert (row.n_known, row.unigram_score, row.perplexity) == (
        0,
        0.0,
        pytest.approx(256),
    )
