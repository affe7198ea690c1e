"""Test that the quality classifier predicts ground-truth labels without training on them."""

import numpy as np
import pytest

from cotalake.llm import queries
from cotalake.llm.labellers import ABSTAIN, BAD, GOOD, SKIP
from cotalake.llm.quality import fit_label_model, score_quality, train_quality_model
from tests.llm.corpus import collect_by_id, make_documents, generate_text


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    corpus_df = queries.read_table(spark, larger_dir, "documents")
    return train_quality_model(corpus_df.where("doc_id % 2 = 0"), sample_size=300)


def recall_per_class(scores_df, labels):
    rows = scores_df.join(labels, "doc_id").collect()
    return [
        np.mean([row.keep == label for row in rows if row.quality == label])
        for label in (0, 1)
    ]


def test_estimates_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.random(50_000) < 0.7
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    votes = np.where(is_correct == true_labels[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    votes[rng.random(votes.shape) < 0.1] = SKIP
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert label_model.shares[1] == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == true_labels)
        > np.mean(majority_vote == true_labels) + 0.03
    )


def test_query_matches_ground_truth_labels(spark, larger_dir):
    scores_df = queries.quality_scores(spark, larger_dir).cache()
    assert (
        scores_df.count() == queries.read_table(spark, larger_dir, "documents").count()
    )
    assert (
        min(
            recall_per_class(scores_df, queries.read_table(spark, larger_dir, "labels"))
        )
        > 0.97
    )


def test_generalizes_to_held_out_documents(spark, larger_dir, model):
    held_out_df = queries.read_table(spark, larger_dir, "documents").where(
        "doc_id % 2 = 1"
    )
    labels_df = queries.read_table(spark, larger_dir, "labels")
    assert min(recall_per_class(score_quality(held_out_df, model), labels_df)) > 0.95


def test_rejects_document_with_spam_after_clean_prefix(spark, model):
    texts = {
        1: generate_text(3000, seed=0),
        2: generate_text(3000, seed=0) + " BUY!! NOW!!" * 50_000,
    }
    scores = collect_by_id(score_quality(make_documents(spark, texts), model))
    assert scores[1].keep and not scores[2].keep


def test_handles_edge_case_rows(odd_documents, odd_texts, model):
    for trained_model in (train_quality_model(odd_documents), model):
        scores = collect_by_id(score_quality(odd_documents, trained_model))
        assert scores.keys() == odd_texts.keys()
        assert all(0 <= row.score <= 1 for row in scores.values())
        assert [scores[doc_id].score for doc_id in (1, 2, 3)] == [0, 0, 0]
        assert scores[-5].score == scores[6].score and scores[7].keep


def test_handles_empty_input(spark, no_documents):
    untrained_model = train_quality_model(no_documents)
    assert score_quality(no_documents, untrained_model).count() == 0
    assert score_quality(make_documents(spark, {1: "word"}), untrained_model).first()[
        1:3
    ] == (0.5, True)
