"""Test the recall of collision-counting LSH against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from cotalake.llm import neighbours, queries
from cotalake.llm.neighbours import (
    CollisionIndex,
    LshConfig,
    find_nearest_neighbours,
    plan_tiling,
)
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def recall(result_df, vectors, query_ids):
    """Validate the score and rank of every row, then return recall@5."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows, hits = sorted(result_df.collect()), 0
    for query_id in query_ids:
        similarities = dict(
            zip(ids, (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1))
        )
        expected_ids = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-similarities[vec_id], vec_id)
        )[:5]
        retrieved = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in retrieved] == [1, 2, 3, 4, 5]
        assert retrieved == sorted(retrieved, key=lambda row: (-row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(similarities[row.vec_id], abs=1e-12)
            for row in retrieved
        )
        hits += len({row.vec_id for row in retrieved} & set(expected_ids))
    assert len(rows) == 5 * len(query_ids)
    return hits / len(rows)


@pytest.mark.parametrize("folder", ["larger_dir", "largest_dir"])
def test_query_meets_recall_target(spark, request, folder):
    folder = request.getfixturevalue(folder)
    vectors_df = queries.read_table(spark, folder, "embeddings")
    vectors = dict(vectors_df.select("vec_id", "embedding").collect())
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert recall(queries.nearest_embeddings(spark, folder), vectors, query_ids) >= 0.95


def test_tiled_search_handles_clusters_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(12, 24)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (1200, 24)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA).cache()
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 4 = 0"), values_per_task=64 * 250
    )
    assert recall(result_df, vectors, range(0, 1200, 4)) >= 0.97


def test_merges_neighbours_across_parts_with_multiple_shards_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "FEW_SHARDS", 3)
    monkeypatch.setattr(neighbours, "MAX_TASKS", 2)
    matrix = np.random.default_rng(1).normal(size=(1500, 32))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA).cache()
    result_df, repartitioned_result_df = (
        find_nearest_neighbours(
            df, df.where("vec_id % 10 = 0"), hashing=LshConfig(part_vectors=64)
        )
        for df in (vectors_df, vectors_df.orderBy("embedding").repartition(5))
    )
    assert recall(result_df, vectors, range(0, 1500, 10)) >= 0.97
    assert sorted(result_df.collect()) == sorted(repartitioned_result_df.collect())


@pytest.mark.parametrize("n_vectors", [1, 255, 256, 3000])
def test_wide_and_narrow_window_paths_give_same_collision_counts(
    monkeypatch, n_vectors
):
    rng = np.random.default_rng(2)
    lsh_config = LshConfig(projections=300)
    index = CollisionIndex(
        np.arange(n_vectors), rng.normal(size=(n_vectors, 8)), lsh_config
    )
    random_bounds = np.sort(rng.integers(0, n_vectors + 1, (2, 300)), axis=0)
    for lows, highs in (random_bounds, np.repeat([[0], [n_vectors]], 300, axis=1)):
        counts = []
        for narrow_threshold in (0, 2):
            monkeypatch.setattr(neighbours, "NARROW_SHARE", narrow_threshold)
            counts.append(index.collisions(lows, highs).tolist())
        assert counts[0] == counts[1] and sum(counts[0]) == (highs - lows).sum()


def test_tiling_grows_shards_to_size_limit_before_adding_more():
    sizes = [1, 2**21, 2**25, 2**32]
    tilings = [
        plan_tiling(n_values, n_values // 64 or 1, 2**22, LshConfig())
        for n_values in sizes
    ]
    assert tilings == [(1, 1), (4, 1), (32, 1), (1024, 16)]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (4, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        valid_rows[1],
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).cache()
    actual = sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id not in (2, 3, 4)")
        ).collect()
    )
    diagonal_score = pytest.approx(math.sqrt(0.5))
    assert actual == [
        (0, 1, 2, diagonal_score),
        (0, 2, 3, diagonal_score),
        (0, 3, 4, -1.0),
    ]


def test_handles_empty_and_single_vector_input(spark):
    single_row_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    for vectors_df, queries_df in (
        (single_row_df, single_row_df),
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df).count() == 0
