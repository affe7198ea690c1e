"""Test the language model's token counts, probability normalization and training."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cotalake.llm import queries
from cotalake.llm.arrays import lookup_indices
from cotalake.llm.language_model import (
    ModelConfig,
    score_documents,
    train_language_model,
)
from cotalake.llm.log_bilinear import LogBilinear, Trainer, build_trigrams
from tests.llm.corpus import collect_by_id, make_documents, generate_text, words_of

TINY_MODEL_SHAPE = ModelConfig(
    n_words=20, n_classes=8, dimensions=4, n_listed=50, rounds=2
)


def make_random_network(n_symbols=6):
    rng = np.random.default_rng(0)
    network = LogBilinear(rng.dirichlet(np.ones(n_symbols)), dimensions=3)
    return network.with_weights(rng.normal(0, 0.5, len(network.weights)))


def compute_logits(network, far, near):
    predicted = network.inputs[near] @ network.near + network.inputs[far] @ network.far
    return (network.outputs @ predicted + network.biases).astype(float)


def test_probabilities_match_reference_softmax():
    network = make_random_network()
    trigrams = np.indices((6, 6, 6)).reshape(3, -1)
    probs = np.exp(
        network.log_probabilities(trigrams, network.log_normalisers())
    ).reshape(6, 6, 6)
    assert probs.sum(axis=2) == pytest.approx(np.ones((6, 6)), abs=1e-5)
    weights = network.noise * np.exp(compute_logits(network, far=2, near=5))
    assert probs[2, 5] == pytest.approx(weights / weights.sum(), abs=1e-5)


def test_contrastive_loss_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    trigrams = rng.integers(0, 6, (3, 4))
    noise_samples = rng.integers(0, 6, (2, 5))

    def compute_loss(weights):
        total = 0
        for i, (far, near, symbol) in enumerate(trigrams.T):
            log_odds = compute_logits(
                network.with_weights(weights), far, near
            ) - math.log(5)
            total += (
                np.logaddexp(0, -log_odds[symbol])
                + np.logaddexp(0, log_odds[noise_samples[i // 2]]).sum()
            )
        return total

    perturbations = 0.01 * np.eye(len(network.weights))
    numerical_gradient = [
        (compute_loss(network.weights + d) - compute_loss(network.weights - d)) / 0.02
        for d in perturbations
    ]
    assert network.gradient(trigrams, noise_samples) == pytest.approx(
        numerical_gradient, abs=2e-3
    )


def test_training_learns_second_order_dependency():
    trigrams = build_trigrams(np.tile([1, 3, 2, 3], 100_000), end=0)
    trainer = Trainer(
        LogBilinear.untrained(np.array([0.1, 0.2, 0.2, 0.5]), 4, seed=0), 0.3, [0]
    )
    trainer.learn(trigrams[:, np.random.default_rng(0).permutation(400_000)])
    log_probs = trainer.model.log_probabilities(
        trigrams[:, 4:8], trainer.model.log_normalisers()
    )
    assert np.exp(log_probs).min() > 0.9


def test_scores_match_per_token_computation(spark):
    texts = {doc_id: generate_text(80, doc_id) for doc_id in range(30)}
    model = train_language_model(
        make_documents(spark, texts).where("doc_id < 20"), TINY_MODEL_SHAPE
    )
    counts = Counter(
        token for doc_id in range(20) for token in [*words_of(texts[doc_id]), ""]
    )
    lexicon, network = model.lexicon, model.network

    def encode_trigrams(tokens):
        return lexicon.trigrams(
            pa.array(tokens), lookup_indices(pa.array(tokens), lexicon.tokens)
        )

    masses = np.bincount(
        encode_trigrams(list(counts))[2], np.add(list(counts.values()), 1), 28
    )
    masses[TINY_MODEL_SHAPE.n_words :] += 1
    assert lexicon.masses.tolist() == masses.tolist()
    for doc_id, row in collect_by_id(
        score_documents(make_documents(spark, texts), model)
    ).items():
        tokens, expected = [*words_of(texts[doc_id]), ""], 0
        for token, (far, near, symbol) in zip(tokens, encode_trigrams(tokens).T):
            weights = network.noise * np.exp(compute_logits(network, far, near))
            expected += math.log10(
                weights[symbol] / weights.sum() * (counts[token] + 1) / masses[symbol]
            )
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, larger_dir):
    rows = queries.language_model_scores(spark, larger_dir).where("held_out").collect()
    gain = sum(row.score - row.base_score for row in rows) / sum(
        row.n_tokens for row in rows
    )
    assert len(rows) > 100 and gain > 0.2


def test_handles_edge_case_rows(odd_documents, odd_texts):
    scores = collect_by_id(
        score_documents(
            odd_documents, train_language_model(odd_documents, TINY_MODEL_SHAPE)
        )
    )
    tokens_by_id = {doc_id: [*words_of(text), ""] for doc_id, text in odd_texts.items()}
    counts = Counter(token for tokens in tokens_by_id.values() for token in tokens)
    smoothed_total = counts.total() + len(counts) + 1
    assert scores.keys() == tokens_by_id.keys()
    for doc_id, row in scores.items():
        unigram_score = sum(
            math.log10((counts[token] + 1) / smoothed_total)
            for token in tokens_by_id[doc_id]
        )
        assert row.n_tokens == row.n_known == len(tokens_by_id[doc_id])
        assert (
            row.base_score == pytest.approx(unigram_score) and -math.inf < row.score < 0
        )
    assert scores[-5].score == pytest.approx(scores[6].score)


def test_handles_empty_input(spark, no_documents):
    untrained_model = train_language_model(no_documents, TINY_MODEL_SHAPE)
    assert score_documents(no_documents, untrained_model).count() == 0
    row = score_documents(
        make_documents(spark, {1: "two words"}), untrained_model
    ).first()
    assert row[1:5] == (3, 0, 0.0, pytest.approx(3 * math.log10(1 / 9)))
