"""Test that the prefix-filtered similarity join exactly matches a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from cotalake.llm import jaccard, queries
from cotalake.operators import joins
from tests.llm.corpus import collect_by_id, make_documents, generate_words, words_of


def build_shingle_sets(texts, width):
    return {
        doc_id: {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for doc_id, words in zip(texts, map(words_of, texts.values()))
    }


def brute_force_similar_pairs(shingles, threshold):
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    similarities = {
        (a, b): Fraction(n, len(shingles[a]) + len(shingles[b]) - n)
        for a, b, n in overlaps
        if n
    }
    return {
        pair: score
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


def brute_force_duplicate_groups(texts, width, threshold):
    shingles = build_shingle_sets(texts, width)
    pairs = brute_force_similar_pairs(shingles, threshold)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in pairs:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return {
        n: (n, len(shingles[n]), min(groups[n]), sum(n in pair for pair in pairs))
        for n in texts
    }


@pytest.fixture(scope="module")
def tangle():
    """Return near-duplicates, a chain of edits, exact duplicates and texts that share a passage."""
    rng, base, chain_words = (
        random.Random(0),
        generate_words(60, 0),
        generate_words(50, 1),
    )

    def mutate(words):
        i = rng.randrange(len(words))
        return [
            *words[:i],
            *rng.choices("xyz", k=rng.randrange(3)),
            *words[i + rng.randrange(3) :],
        ]

    texts = (
        [mutate(mutate(base)) for _ in range(120)]
        + [mutate(base) for _ in range(40)]
        + [base] * 20
    )
    texts += [chain_words := mutate(chain_words) for _ in range(60)]
    texts += [base[:30] + generate_words(n, n) for n in range(30)]
    texts += [rng.choices("ab", k=rng.randrange(12)) for _ in range(60)]
    return dict(zip(rng.sample(range(-100, 900), len(texts)), map(" ".join, texts)))


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 25)
    monkeypatch.setattr(jaccard, "CLAIM_SLICE_BYTES", 5000)


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.5)])
def test_finds_each_similar_pair_once(spark, tangle, small_tasks, width, threshold):
    pairs_df, members_df = jaccard.find_similar_pairs(
        make_documents(spark, tangle), width, threshold
    )
    shingles = build_shingle_sets(tangle, width)
    canonical_ids = dict(members_df.collect())
    assert all(
        shingles[doc_id] == shingles[canonical_id]
        for doc_id, canonical_id in canonical_ids.items()
    )
    expected = brute_force_similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()}, threshold
    )
    assert len(expected) > 200
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, float(score)) for pair, score in expected.items()
    )


def test_groups_are_transitive_with_broadcast_disabled(
    spark, tangle, small_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    assert collect_by_id(
        jaccard.find_similar_groups(make_documents(spark, tangle))
    ) == brute_force_duplicate_groups(tangle, 5, 0.8)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(23)]
    texts = {
        1: " ".join(words),
        2: "\n".join(words[:20]).upper(),
        3: " ".join(words[4:]),
    }
    assert jaccard.find_similar_pairs(
        make_documents(spark, texts), 4, 0.85
    ).pairs.collect() == [(1, 2, 0.85)]


def test_query_matches_brute_force(spark, larger_dir):
    documents_df = queries.read_table(spark, larger_dir, "documents")
    expected = brute_force_duplicate_groups(
        dict(documents_df.select("doc_id", "text").collect()), 4, 0.85
    )
    assert collect_by_id(queries.near_duplicate_groups(spark, larger_dir)) == expected


def test_handles_edge_case_rows(spark, odd_documents, odd_texts):
    extra_texts = {
        20: odd_texts[7] + " and more",
        21: "ONE",
        22: odd_texts[7][:100_000],
    }
    documents_df = odd_documents.unionByName(
        make_documents(spark, extra_texts), allowMissingColumns=True
    )
    assert collect_by_id(
        jaccard.find_similar_groups(documents_df)
    ) == brute_force_duplicate_groups(odd_texts | extra_texts, 5, 0.8)


def test_handles_empty_input(no_documents):
    assert jaccard.find_similar_groups(no_documents).count() == 0
