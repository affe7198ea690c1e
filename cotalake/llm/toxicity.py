"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms only some toxic texts, so the unlabelled remainder cannot be treated as
negative. The classifier minimises the non-negative, class-prior-corrected risk of Kiryo, Niu, du
Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017.

The model is linear in its features (``cues``): words and stems strongly overrepresented in confirmed
toxic texts. Weights are non-negative, so adding benign text cannot mask a toxic passage.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize_to_parquet
from cotalake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    sigmoid,
)
from cotalake.llm.batches import map_texts
from cotalake.llm.descent import run_gradient_descent
from cotalake.llm.inputs import get_document_texts, sample_ids
from cotalake.llm.sparse import SparseMatrix
from cotalake.llm.words import split_alphanumeric_words

STEM_BYTES = (4, 5, 6, 7, 8)

# Feature selection thresholds: estimated precision for the toxic class, and log-likelihood ratio.
MIN_FEATURE_PRECISION = 0.5
MIN_FEATURE_LOG_LIKELIHOOD_RATIO = 6.0

# Cost of a false negative relative to a false positive.
FALSE_NEGATIVE_COST = 2.5


class ToxicityModel(NamedTuple):
    """A linear model: feature hashes (``cues``), their ``weights`` and a log-odds ``intercept``."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 5_000,
    max_unlabelled: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on toxic and unlabelled DataFrames with ``doc_id`` and ``text``.

    Nulls and duplicates are handled as in :func:`score_toxicity`. If either input is empty, the
    model scores every text as 0.

    Args:
        toxic: Texts that are confirmed to be toxic.
        unlabelled: The full corpus, including toxic texts.
        prior: The fraction of toxic texts in ``unlabelled``.
        max_toxic: The maximum number of toxic texts to sample for training.
        max_unlabelled: The maximum number of unlabelled texts to sample. Only the selected
            features present in a sampled text use memory.
        seed: The random seed for sampling.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    sample = materialize_to_parquet(
        _sample_documents(toxic, max_toxic, seed)
        .withColumn("confirmed", F.lit(True))
        .union(
            _sample_documents(unlabelled, max_unlabelled, seed).withColumn(
                "confirmed", F.lit(False)
            )
        )
    )
    n_toxic, n_texts = sample.agg(F.count_if("confirmed"), F.count("*")).first()
    if not 0 < n_toxic < n_texts:
        return ToxicityModel(np.empty(0, dtype=np.uint64), np.empty(0), -math.inf)

    feature_hashes = _select_features(sample, n_toxic, n_texts - n_toxic, prior)
    schema = "confirmed boolean, doc_id long, cues array<int>, strengths array<float>"
    examples = map_texts(
        sample, partial(_build_training_examples, cues=feature_hashes), schema
    ).toArrow()
    examples = examples.sort_by([("confirmed", "descending"), ("doc_id", "ascending")])
    matrices = (
        _stack_examples(subset, len(feature_hashes))
        for subset in (examples[:n_toxic], examples[n_toxic:])
    )
    weights = fit_positive_unlabelled(*matrices, prior)
    return ToxicityModel(feature_hashes, weights[:-1], float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a toxicity ``score`` in [0, 1] per ``doc_id``, based only on its full ``text``.

    Null or empty texts get the intercept-only score, and identical texts get identical scores. Rows
    with a null id are dropped, the rest are deduplicated by id, and empty input returns no rows.
    Other columns are ignored.
    """
    score_batch = partial(_score_batch, model=model)
    return map_texts(
        get_document_texts(documents), score_batch, "doc_id long, score double"
    )


def fit_positive_unlabelled(
    positive: np.ndarray | SparseMatrix,
    unlabelled: np.ndarray | SparseMatrix,
    prior: float,
) -> np.ndarray:
    """Fit with the sigmoid loss and return non-negative feature weights, then the intercept.

    The negative-class risk is estimated as the risk on unlabelled rows minus ``prior`` times that on
    positive rows. An estimate below zero indicates overfitting and triggers a gradient ascent step.
    """

    def compute_mean_score_and_grad(
        features: np.ndarray | SparseMatrix, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        weights = weights.astype(features.dtype)
        scores = sigmoid(features @ weights[:-1] + weights[-1])
        logit_grads = scores * (1 - scores) / len(features)
        return scores.mean(), np.append(logit_grads @ features, logit_grads.sum())

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_score, positive_grad = compute_mean_score_and_grad(positive, weights)
        unlabelled_score, unlabelled_grad = compute_mean_score_and_grad(
            unlabelled, weights
        )
        negative_risk_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_score - prior * positive_score < 0:
            return -negative_risk_grad
        return negative_risk_grad - FALSE_NEGATIVE_COST * prior * positive_grad

    n_features = positive.shape[1]
    base_rate = np.clip(prior, 1e-3, 0.5)
    initial_weights = np.append(
        np.full(n_features, 0.5), np.log(base_rate / (1 - base_rate))
    )
    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    return run_gradient_descent(
        compute_gradient,
        initial_weights,
        rate=0.2 / base_rate,
        steps=200,
        floor=lower_bounds,
    )


def _sample_documents(documents: DataFrame, sample_size: int, seed: int) -> DataFrame:
    texts = get_document_texts(documents)
    return texts.join(
        F.broadcast(sample_ids(texts, sample_size, seed)), "doc_id", "semi"
    )


def _extract_candidate_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word and stem occurrence."""
    words = split_alphanumeric_words(texts)
    text_indices = offsets_to_segment_ids(words.bounds)
    stems = [(words.heads(n), words.lengths >= n) for n in STEM_BYTES]
    return (
        np.concatenate([words.hashes(), *(prefixes[mask] for prefixes, mask in stems)]),
        np.concatenate([text_indices, *(text_indices[mask] for _, mask in stems)]),
    )


def _count_features(batch: pa.RecordBatch) -> dict:
    """Count toxic and unlabelled texts per feature. Repeats raise a text's weight from 1 towards 2."""
    feature_hashes, text_indices = _extract_candidate_features(batch["text"])
    feature_hashes = pa.array(feature_hashes.view(np.int64)).dictionary_encode()
    n_features = len(feature_hashes.dictionary)
    flat_indices, counts = np.unique(
        text_indices * n_features + feature_hashes.indices.to_numpy(),
        return_counts=True,
    )
    text_indices, feature_indices = np.divmod(flat_indices, n_features)
    is_confirmed = batch["confirmed"].to_numpy(zero_copy_only=False)[text_indices]
    toxic_counts, unlabelled_counts = (
        np.bincount(feature_indices, 2 * _scale_term_frequencies(counts) * mask).astype(
            np.float64
        )
        for mask in (is_confirmed, ~is_confirmed)
    )
    return {
        "cue": feature_hashes.dictionary,
        "toxic": toxic_counts,
        "unlabelled": unlabelled_counts,
    }


def _select_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, prior: float
) -> np.ndarray:
    """Select features significantly overrepresented in toxic texts, by a likelihood-ratio test."""
    toxic_count = F.col("toxic")
    unlabelled_count = F.col("unlabelled")

    def compute_log_ratio_term(observed: Column, n_texts: int) -> Column:
        expected = (toxic_count + unlabelled_count) * n_texts / (n_toxic + n_unlabelled)
        return F.zeroifnull(observed * F.log(observed / expected))

    log_likelihood_ratio = compute_log_ratio_term(
        toxic_count, n_toxic
    ) + compute_log_ratio_term(unlabelled_count, n_unlabelled)
    selected_features = (
        map_texts(sample, _count_features, "cue long, toxic double, unlabelled double")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
        .where(
            prior * toxic_count / n_toxic
            >= MIN_FEATURE_PRECISION * unlabelled_count / n_unlabelled
        )
        .withColumn("evidence", F.round(log_likelihood_ratio, 6))
        .where(F.col("evidence") >= MIN_FEATURE_LOG_LIKELIHOOD_RATIO)
        .select("cue")
    )
    return np.sort(selected_features.toArrow()["cue"].to_numpy().view(np.uint64))


def _build_feature_matrix(texts: pa.Array, cues: np.ndarray) -> SparseMatrix:
    """Build a sparse document-term matrix of scaled term frequencies for the features in ``cues``."""
    candidate_hashes, text_indices = _extract_candidate_features(texts)
    feature_indices = lookup_indices(candidate_hashes, cues)
    flat_indices, counts = np.unique(
        (text_indices * len(cues) + feature_indices)[feature_indices < len(cues)],
        return_counts=True,
    )
    return SparseMatrix(
        *np.divmod(flat_indices, len(cues)),
        _scale_term_frequencies(counts),
        (len(texts), len(cues)),
    )


def _scale_term_frequencies(counts: np.ndarray) -> np.ndarray:
    """Apply term frequency saturation, so repeated occurrences have diminishing weight."""
    counts = counts.astype(np.float32)
    return counts / (counts + 1)


def _build_training_examples(batch: pa.RecordBatch, cues: np.ndarray) -> dict:
    features = _build_feature_matrix(batch["text"], cues)
    row_offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1)).astype(
        np.int32
    )
    return {
        "confirmed": batch["confirmed"],
        "doc_id": batch["doc_id"],
        "cues": pa.ListArray.from_arrays(
            row_offsets, features.columns.astype(np.int32)
        ),
        "strengths": pa.ListArray.from_arrays(row_offsets, features.values),
    }


def _stack_examples(examples: pa.Table, n_features: int) -> SparseMatrix:
    """Stack the examples into a sparse matrix with one row per example."""
    rows = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(examples["cues"]).to_numpy())
    )
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "strengths")
    )
    return SparseMatrix(rows, columns, values, (len(examples), n_features))


def _score_batch(batch: pa.RecordBatch, model: ToxicityModel) -> dict:
    weighted_sums = _build_feature_matrix(batch["text"], model.cues) @ model.weights
    return {
        "doc_id": batch["doc_id"],
        "score": sigmoid(model.intercept + weighted_sums),
    }
