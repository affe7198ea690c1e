"""Test that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from cotalake.llm import queries
from tests.llm.corpus import make_documents, generate_text

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
STAGES = dict(corpus_pipeline.STAGES)


def ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_removes_injected_bad_documents_and_keeps_clean_ones(
    spark, larger_dir, tmp_path
):
    corpus_df, labels_df, benchmark_df = (
        queries.read_table(spark, larger_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    toxic_row = (
        corpus_df.join(labels_df, "doc_id")
        .where("toxic = 1 and lang = 'en'")
        .orderBy("doc_id")
        .first()
    )
    injected_texts = {
        5000: generate_text(200, seed=0),
        5001: f"{generate_text(300, seed=1)} {toxic_row.text}",
        5002: generate_text(200, seed=0),
        5003: generate_text(200, seed=0) + " with a few more words",
        5004: f"{generate_text(300, seed=2)} {benchmark_df.first().text} {generate_text(300, seed=3)}",
    }
    corpus_df.union(make_documents(spark, injected_texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    *filtered_dfs, mixed_df, _ = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in STAGES
    )
    assert all(df.columns == COLUMNS for df in [*filtered_dfs, mixed_df])
    ids_by_stage = [set(ids(df)) for df in filtered_dfs]
    assert [
        sorted(stage_ids & injected_texts.keys()) for stage_ids in ids_by_stage
    ] == [
        [5000, 5002, 5003, 5004],
        [5000, 5004],
        [5000],
    ]
    assert (
        ids_by_stage[0] > ids_by_stage[1] > ids_by_stage[2]
        and len(ids_by_stage[2]) > 750
    )
    assert len(set(ids(labels_df.where("toxic = 0"))) - ids_by_stage[0]) <= 5

    copy_counts = Counter(ids(mixed_df))
    assert set(copy_counts) < ids_by_stage[2] and max(copy_counts.values()) in (2, 3)
    assert mixed_df.subtract(filtered_dfs[2]).isEmpty()
    output_rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    assert [row.doc_id for row in output_rows] == ids(mixed_df)
    assert [row.start for row in output_rows] == [0] + [
        row.start + row.n_tokens for row in output_rows[:-1]
    ]
    assert list((tmp_path / "out/shards").glob("*.tokens"))


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("toxicity", [-5, 1, 2, 3, 4, 5, 6, 7, 8, 2**40]),
        ("near_duplicates", [-5, 1, 2, 3, 4, 5, 7, 8, 2**40]),
        ("decontamination", [-5, 1, 2, 3, 4, 5, 6, 7, 8, 2**40]),
        ("token_shards", [-5, 1, 1, 2, 3, 4, 5, 6, 7, 8, 2**40, 2**40]),
    ],
)
def test_handles_edge_case_rows(spark, larger_dir, odd_documents, stage, expected):
    assert ids(STAGES[stage](spark, odd_documents, larger_dir)) == expected


def test_mixing_handles_edge_case_rows(spark, larger_dir, odd_documents):
    mixed_df = corpus_pipeline.mix_to_weights(spark, odd_documents, larger_dir)
    copy_counts = Counter(ids(mixed_df))
    assert mixed_df.columns == COLUMNS
    # The null source has 102 words and gets two 128-word blocks, so its third epoch is truncated.
    assert [copy_counts[doc_id] for doc_id in (1, 2, 3, 4, 6, 7, 2**40)] == [
        0,
        0,
        0,
        3,
        3,
        1,
        2,
    ]


@pytest.mark.parametrize("stage", STAGES)
def test_handles_empty_input(spark, sample_dir, no_documents, stage):
    assert STAGES[stage](spark, no_documents, sample_dir).count() == 0
