"""Weakly supervised document quality classifier.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
their accuracies from their agreement (Dawid and Skene, 1979). The resulting soft labels train a
linear scorer on hashed features, which generalises to texts where the labellers abstain or disagree.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.llm.arrays import splitmix64, sigmoid
from cotalake.llm.batches import map_texts, unpack
from cotalake.llm.descent import run_gradient_descent
from cotalake.llm.inputs import get_document_texts, sample_ids
from cotalake.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    VOTES,
    WordShapes,
    apply_labellers,
)

N_FEATURES = 2048
SLICE_BYTES = 2**19
EM_TOLERANCE = 1e-7

# Pseudo-counts of (bad, abstain, good) votes for the bad and good classes. Prevents label switching.
PRIOR_VOTES = np.array([[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]])

_PATTERN_PLACE_VALUES = len(VOTES) ** np.arange(len(LABELLERS))


class LabelModel(NamedTuple):
    """Class priors (``shares``) and vote likelihoods (``chances``) by labeller, class and vote."""

    shares: np.ndarray
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of votes. Skipped votes contribute no evidence."""
        log_ratios = np.pad(
            np.log(self.chances[:, 1] / self.chances[:, 0]), ((0, 0), (0, 1))
        )
        log_odds = log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        return sigmoid(log_odds + np.log(self.shares[1] / self.shares[0]))

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 0, GOOD] + joint[:, 1, BAD]
        return correct / (correct + incorrect)


class QualityModel(NamedTuple):
    """The fitted label model and the scorer's ``weights``, with the intercept last."""

    labels: LabelModel
    weights: np.ndarray


def train_quality_model(
    documents: DataFrame, sample_size: int = 10_000, seed: int = 0
) -> QualityModel:
    """Train a quality classifier on unlabelled documents with ``doc_id`` and ``text``.

    The label model is fitted on the votes of all documents. The scorer is then fitted on at most
    ``sample_size`` of them, sampled with ``seed``, using 4 kB each regardless of length. Nulls and
    duplicates are handled as in :func:`score_quality`. If the input is empty, the model scores any
    non-blank text as 0.5.
    """
    texts = get_document_texts(documents)
    pattern_counts = (
        map_texts(texts, _encode_vote_patterns, "pattern long")
        .groupBy("pattern")
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by("pattern")
    patterns = (
        pattern_counts["pattern"].to_numpy()[:, None]
        // _PATTERN_PLACE_VALUES
        % len(VOTES)
    )
    label_model = fit_label_model(patterns, pattern_counts["count"].to_numpy())

    sample = texts.join(
        F.broadcast(sample_ids(texts, sample_size, seed)), "doc_id", "semi"
    )
    schema = "doc_id long, label double, features binary"
    examples = map_texts(
        sample,
        partial(_build_training_examples, labels=label_model),
        schema,
        SLICE_BYTES,
    ).toArrow()
    examples = examples.sort_by("doc_id")
    features = unpack(examples["features"], np.float16).reshape(-1, N_FEATURES + 1)
    return QualityModel(
        label_model,
        _fit_scorer(features.astype(np.float32), examples["label"].to_numpy()),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return a ``score`` in [0, 1], a ``keep`` flag and the posterior ``weak_label`` per ``doc_id``.

    Texts are scored without truncation, and ``min_score`` is inclusive. Null or blank texts score
    0. Rows with a null id are dropped, the rest are deduplicated by id, and empty input returns no
    rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    schema = "doc_id long, score double, weak_label double"
    scores = map_texts(
        get_document_texts(documents),
        partial(_score_batch, model=model),
        schema,
        SLICE_BYTES,
    )
    return scores.select(
        "doc_id", "score", (F.col("score") >= min_score).alias("keep"), "weak_label"
    )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and their counts."""
    one_hot_votes = patterns[:, :, None] == [BAD, ABSTAIN, GOOD]
    p_good = sigmoid(
        (patterns == GOOD).sum(axis=1) - 2.0 * (patterns == BAD).sum(axis=1)
    )
    while True:
        expected_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
        vote_counts = (
            np.einsum("pc,plv->lcv", expected_counts, one_hot_votes) + PRIOR_VOTES
        )
        class_counts = expected_counts.sum(axis=0) + 1
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.abs(p_good - prev_p_good).max(initial=0) < EM_TOLERANCE:
            return model


def _encode_vote_patterns(batch: pa.RecordBatch) -> dict:
    return {
        "pattern": apply_labellers(WordShapes(batch["text"])) @ _PATTERN_PLACE_VALUES
    }


def _compute_hashed_features(shapes: WordShapes) -> np.ndarray:
    """Return square-root frequencies of hashed words, shapes and shape bigrams, plus a bias column."""
    shape = np.minimum(shapes.lengths // 16, 2).astype(np.uint64)
    is_repeated = shapes.hashes == shapes.previous(shapes.hashes)
    for part in (
        is_repeated,
        shapes.first,
        shapes.second,
        shapes.before_last,
        shapes.last,
    ):
        shape = shape << 8 | part
    n_words = np.diff(shapes.bounds)
    n_columns = N_FEATURES + 1
    keys = (shapes.hashes, shape, splitmix64(shapes.previous(shape) + 1) + shape)
    flat_indices = [
        shapes.texts * n_columns + (splitmix64(key) % N_FEATURES).view(np.int64)
        for key in keys
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(n_words) * n_columns
    ).reshape(-1, n_columns)
    features = np.sqrt(
        np.divide(counts, np.maximum(len(keys) * n_words, 1)[:, None], dtype=np.float32)
    )
    features[:, -1] = 1
    return features


def _build_training_examples(batch: pa.RecordBatch, labels: LabelModel) -> dict:
    shapes = WordShapes(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "label": labels.posterior(apply_labellers(shapes)),
        "features": [
            row.tobytes() for row in _compute_hashed_features(shapes).astype(np.float16)
        ],
    }


def _fit_scorer(features: np.ndarray, soft_labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression. The learning rate is stable because rows have squared norm 2."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = sigmoid(features @ weights.astype(np.float32)) - soft_labels
        return errors.astype(np.float32) @ features / max(1, len(features))

    return run_gradient_descent(
        compute_gradient, np.zeros(N_FEATURES + 1), rate=2.0, steps=300
    )


def _score_batch(batch: pa.RecordBatch, model: QualityModel) -> dict:
    shapes = WordShapes(batch["text"])
    scores = sigmoid((_compute_hashed_features(shapes) * model.weights).sum(axis=1))
    return {
        "doc_id": batch["doc_id"],
        "score": np.where(np.diff(shapes.bounds) > 0, scores, 0.0),
        "weak_label": model.labels.posterior(apply_labellers(shapes)),
    }
