"""Test that source mixing matches a sequential block-by-block allocation."""

import re
from collections import Counter

import pytest

from cotalake.llm import mixing, queries
from tests.llm.corpus import collect_by_id, make_documents, get_physical_plan

WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def sizes(spark):
    sources = ["hot"] * 6 + ["b", "b", None, "tiny"]
    rows = [
        (n, "w " * (2 if sources[n % 10] == "tiny" else n % 47), sources[n % 10])
        for n in range(400)
    ]
    return mixing.compute_document_sizes(make_documents(spark, rows))


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(
        [("hot", 1.0), ("b", 2.0), (None, 1.0), ("tiny", 1.0)], WEIGHT_SCHEMA
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    size_rows = [
        (1, 10, "a"),
        (2, 100, "b"),
        (3, 800, "c"),
        (4, 40, "unweighted"),
        (5, 50, "negative"),
    ]
    sizes_df = spark.createDataFrame(size_rows, "doc_id long, size long, source string")
    weight_rows = [
        ("a", 2.0),
        ("b", 1.0),
        ("b", 1.0),
        ("c", 1.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    targets_df = mixing.compute_source_targets(
        sizes_df, spark.createDataFrame(weight_rows, WEIGHT_SCHEMA), 1.0, 3
    )
    actual = {row.source: row.target for row in targets_df.collect()}
    assert actual == {"a": 30, "b": 300, "c": 670, "unweighted": 0, "negative": 0}


def test_quotas_match_sainte_lague_apportionment(spark):
    targets = {"a": 5300.0, "b": 2400.0, "c": 2400.0, "d": 800.0, "e": 31.0, "f": 1.0}
    allocated = dict.fromkeys(targets, 0)
    expected = Counter()
    for block_index in range(1093):
        source = max(
            targets, key=lambda name: targets[name] / (2 * allocated[name] + 1)
        )
        allocated[source] += 1
        expected[block_index // 7, source] += 1
    targets_df = spark.createDataFrame(targets.items(), "source string, target double")
    quotas = mixing.allocate_shard_quotas(
        targets_df, block_words=10, shard_blocks=7
    ).collect()
    assert {(row.shard, row.source): row.quota for row in quotas} == expected


def test_blocks_have_equal_size_and_fill_quotas(sizes, weights):
    mix = mixing.mix_sources(sizes, weights, block_words=16, shard_blocks=50)
    spans = mix.spans.collect()
    sizes_by_id = {row.doc_id: row.size for row in sizes.collect()}
    block_sizes = Counter()
    position_counts = Counter()
    for span in spans:
        block_sizes[span.shard, span.source, span.block] += span.n_words
        position_counts.update(
            (span.doc_id, span.epoch, span.first_word + n) for n in range(span.n_words)
        )
    assert set(block_sizes.values()) == {16} and set(position_counts.values()) == {1}
    assert all(
        word_index < sizes_by_id[doc_id] and epoch < 3
        for doc_id, epoch, word_index in position_counts
    )
    quotas = {(row.shard, row.source): row.quota for row in mix.quotas.collect()}
    assert Counter(key[:2] for key in block_sizes) == quotas
    for row in mix.targets.collect():
        assert (
            abs(
                sum(span.n_words for span in spans if span.source == row.source)
                - row.target
            )
            <= 16
        )


def test_sampling_depends_only_on_seed(sizes, weights, monkeypatch):
    def collect_spans(sizes_df, seed):
        return set(
            mixing.mix_sources(
                sizes_df, weights, block_words=16, seed=seed
            ).spans.collect()
        )

    baseline = collect_spans(sizes, 0)
    monkeypatch.setattr(mixing, "LANE_BITS", 2)
    assert baseline == collect_spans(sizes.repartition(5), 0) != collect_spans(sizes, 1)


def test_query_approximates_targets_without_python_udfs(spark, larger_dir):
    result_df = queries.source_mix(spark, larger_dir)
    rows = result_df.collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[row.source] - row.target) <= 128 and row.taken <= 3 * row.size
        for row in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_handles_edge_case_rows(odd_documents, odd_texts):
    rows = collect_by_id(queries.count_mixed_words(odd_documents))
    expected = {
        doc_id: len(re.findall(mixing.WORD_PATTERN, text or ""))
        for doc_id, text in odd_texts.items()
    }
    assert {doc_id: row.size for doc_id, row in rows.items()} == expected
    assert [rows[doc_id].taken for doc_id in (1, 2, 3, 4, 6)] == [0, 0, 0, 3, 120]
    assert (rows[4].source, rows[4].source_size, rows[4].target) == (None, 102, 306)
    for row in (rows[4], rows[7]):
        sampled_words = sum(
            other.taken for other in rows.values() if other.source == row.source
        )
        assert sampled_words == pytest.approx(row.target, abs=128)


def test_handles_empty_input_and_null_text(spark, no_documents):
    assert queries.count_mixed_words(no_documents).count() == 0
    assert queries.count_mixed_words(make_documents(spark, {1: None})).collect() == [
        (1, 0, 0, 0.0, 0, "web")
    ]
