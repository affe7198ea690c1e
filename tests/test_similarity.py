"""Test nearest-neighbour and correlation search against brute-force pairwise results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cotalake.operators.correlation import (
    LinkCriteria,
    PairSearch,
    collect_series,
    choose_lsh_params,
    sketch_periods,
)
from cotalake.operators.neighbours import nearest_neighbours
from cotalake.plans.market import (
    comoving_fund_groups,
    correlated_fund_pairs,
    nearest_fund_peers,
)
from tests import frames
from tests.builders import day
from tests.comparing import assert_same_rows
from tests.metrics import get_shuffle_write_bytes

RULE = LinkCriteria(min_days=60, threshold=0.9)


def assert_exact_neighbours(actual: pd.DataFrame, points: pd.DataFrame, k: int) -> None:
    actual.columns = ["id", "place", "peer", "distance"]
    distances = np.linalg.norm(points.values[:, None] - points.values[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    query_idx, peer_idx = (
        points.index.get_indexer(actual[name]) for name in ("id", "peer")
    )
    assert len(actual) == len(points) * min(k, len(points) - 1)
    assert not actual.duplicated(["id", "peer"]).any()
    assert not actual.duplicated(["id", "place"]).any()
    np.testing.assert_allclose(
        actual.distance, distances[query_idx, peer_idx], atol=1e-9
    )
    np.testing.assert_allclose(
        actual.distance, np.sort(distances)[query_idx, actual.place - 1], atol=1e-9
    )


def brute_force_correlated_pairs(
    returns: pd.DataFrame,
) -> dict[tuple[str, str], tuple[int, float]]:
    correlation = returns.corr(min_periods=RULE.min_days).values
    present = returns.notna().values
    names = returns.columns
    return {
        (names[a], names[b]): (
            int((present[:, a] & present[:, b]).sum()),
            correlation[a, b],
        )
        for a, b in np.argwhere(correlation >= RULE.threshold)
        if names[a] < names[b]
    }


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a not in component_by_node or b not in component_by_node[a]:
            merged = frozenset(
                component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def assert_full_precision_and_high_recall(actual_df, expected) -> None:
    rows = actual_df.collect()
    assert_same_rows(
        rows, [(a, b, *expected[a, b]) for a, b in {row[:2] for row in rows}]
    )
    assert len(rows) >= 0.95 * len(expected)


def search(
    spark, returns: pd.DataFrame, bucket_size: int, min_days: int = 60
) -> PairSearch:
    rows = (
        returns.rename_axis(index="dt", columns="name")
        .stack()
        .rename("value")
        .reset_index()
    )
    series = collect_series(spark.createDataFrame(rows), "name", "value", min_days)
    return PairSearch(series, bucket_size)


def make_returns_frame(values: np.ndarray) -> pd.DataFrame:
    names = [f"S{n:04}" for n in range(values.shape[1])]
    return pd.DataFrame(values, map(day, range(len(values))), names)


@pytest.mark.parametrize("size", [1, 3, 1500])
def test_neighbours_are_exact_with_duplicates_ties_and_outliers(spark, size):
    rng = np.random.default_rng(1)
    values = rng.standard_cauchy((size, 3))
    values[: size // 3] = 0.25
    values[size // 3 : size // 2, 1:] = 0
    points = pd.DataFrame(values, [f"P{n}" for n in range(size)])
    df = spark.createDataFrame(
        pd.DataFrame({"id": points.index, "point": values.tolist()})
    )
    actual_df = nearest_neighbours(df, dimensions=3, k=5, cell_size=20)
    assert_exact_neighbours(actual_df.toPandas(), points, 5)


def test_nearest_fund_peers_match_brute_force(spark, data_dir):
    actual = nearest_fund_peers(spark, data_dir).toPandas()
    assert_exact_neighbours(actual, frames.load_standardized_profiles(data_dir), 5)


def test_pairs_near_the_threshold_are_found_despite_gaps_and_partial_overlap(spark):
    rng = np.random.default_rng(2)
    first = rng.normal(size=(150, 600))
    second = 0.91 * first + np.sqrt(1 - 0.91**2) * rng.normal(size=first.shape)
    for pair_idx, start in enumerate(rng.integers(0, 80, 600)):
        first[start + 72 :, pair_idx] = second[:start, pair_idx] = np.nan
    values = np.hstack([first, second]) / 100
    values[rng.random(values.shape) < 0.04] = np.nan
    returns = make_returns_frame(values)
    expected = brute_force_correlated_pairs(returns)
    assert len(expected) > 300
    assert_full_precision_and_high_recall(
        search(spark, returns, 16).linked_pairs(RULE), expected
    )


@pytest.mark.parametrize("n_funds", [2_000, 200_000, 20_000_000])
@pytest.mark.parametrize("gaps", ["blocks on one side", "scattered on both"])
def test_pairs_with_gaps_share_an_lsh_bucket_regardless_of_fund_count(n_funds, gaps):
    rng = np.random.default_rng(5)
    days = np.arange(140, dtype=np.int32)
    first = rng.normal(size=(200, 140))
    second = 0.9 * first + np.sqrt(1 - 0.9**2) * rng.normal(size=first.shape)
    block_masks = (days >= 0, days // 10 % 2 == 0)
    scattered_masks = (days % 7 < 5, days % 7 >= 2)
    present = block_masks if gaps.startswith("blocks") else scattered_masks
    lsh_params = choose_lsh_params(
        RULE, n_funds, len(days), most_gaps=(~present[1]).sum()
    )

    def compute_buckets(values, mask):
        points = [list(zip(days[mask], row[mask])) for row in values]
        series = {
            "id": range(200),
            "points": pa.array(points, pa.map_(pa.int32(), pa.float64())),
        }
        periods = list(sketch_periods(pa.record_batch(series), days, lsh_params))
        assert {len(period["sketch"][0].as_py()) for period in periods} == {2 * 70}
        return np.hstack(
            [period["buckets"].values.to_numpy().reshape(200, -1) for period in periods]
        )

    shares_bucket = (
        compute_buckets(first, present[0]) == compute_buckets(second, present[1])
    ).any(axis=1)
    assert shares_bucket.mean() >= 0.92


def test_near_duplicate_cluster_has_high_recall_and_sparse_connecting_links(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(70, 600))
    values[:, :200] = values[:, [0]] + 0.02 * values[:, :200]
    values[:, 200:220] = values[:, [0]] + 0.45 * values[:, 200:220]
    values[:, 220:240] = values[:, 240:260] + 0.2 * values[:, 220:240]
    values[:, 260:270] = 0.5
    returns = make_returns_frame(values / 100)
    expected = brute_force_correlated_pairs(
        returns.drop(columns=returns.columns[260:270])
    )
    pair_search = search(spark, returns, 24)
    assert_full_precision_and_high_recall(pair_search.linked_pairs(RULE), expected)
    edges = {tuple(row) for row in pair_search.connecting_links(RULE).collect()}
    assert edges <= expected.keys()
    assert find_connected_components(edges) == find_connected_components(expected)
    assert len(edges) < len(expected) / 3


def test_tiled_correlation_matrix_contains_each_pair_once(spark):
    rng = np.random.default_rng(4)
    values = np.where(rng.random((30, 25)) < 0.2, np.nan, rng.normal(size=(30, 25)))
    values[:, 0] = 0.1
    returns = make_returns_frame(values)
    overlap_days = returns.notna().T.astype(int) @ returns.notna()
    correlation = returns.corr()
    expected = [
        (a, b, int(overlap_days[a][b]), None if a == "S0000" else correlation[a][b])
        for a in returns
        for b in returns
        if a < b and overlap_days[a][b] >= 20
    ]
    assert_same_rows(
        search(spark, returns, 4, min_days=20).overlapping_pairs(20), expected
    )


def test_correlated_fund_pairs_and_groups_match_brute_force(spark, largest_dir):
    expected = brute_force_correlated_pairs(frames.load_plausible_returns(largest_dir))
    assert_full_precision_and_high_recall(
        correlated_fund_pairs(spark, largest_dir), expected
    )

    funds = comoving_fund_groups(spark, largest_dir).toPandas()
    members = funds.groupby("group_id").papel
    assert set(funds.papel) == set(
        frames.load_usable_rows(largest_dir).query("cotacao > 0").papel
    )
    assert (members.transform("min") == funds.group_id).all()
    assert (members.transform("size") == funds.group_size).all()
    assert {
        frozenset(group) for _, group in members if len(group) > 1
    } == find_connected_components(expected)


def make_correlated_returns(n_series: int) -> pd.DataFrame:
    values = np.random.default_rng(6).normal(size=(125, n_series))
    values[:, :20] = values[:, 20:40] + 0.1 * values[:, :20]
    return make_returns_frame(values / 100)


def measure_shuffle_bytes(spark, search_method, bucket_size: int) -> int:
    pair_search = search(spark, make_correlated_returns(400), bucket_size)
    bytes_before = get_shuffle_write_bytes(spark)
    assert len(search_method(pair_search, RULE).collect()) == 20
    return get_shuffle_write_bytes(spark) - bytes_before


def test_more_hash_tables_do_not_increase_shuffle_for_linked_pairs(spark):
    few_tables_bytes, many_tables_bytes = (
        measure_shuffle_bytes(spark, PairSearch.linked_pairs, size) for size in (200, 4)
    )
    assert 0 < many_tables_bytes < 1.2 * few_tables_bytes


def test_pairs_are_found_within_and_across_blocks(spark):
    returns = make_correlated_returns(60)
    rows = (
        returns.rename_axis(index="dt", columns="name")
        .stack()
        .rename("value")
        .reset_index()
    )
    series = collect_series(spark.createDataFrame(rows), "name", "value", RULE.min_days)
    pair_search = PairSearch(series, 8, block_values=20 * 125)
    expected = brute_force_correlated_pairs(returns)
    assert_same_rows(
        pair_search.linked_pairs(RULE),
        [(*pair, *stats) for pair, stats in expected.items()],
    )
    assert_same_rows(pair_search.connecting_links(RULE), list(expected))
    matrix_pairs = [
        row[:2] for row in pair_search.overlapping_pairs(RULE.min_days).collect()
    ]
    assert sorted(matrix_pairs) == [(a, b) for a in returns for b in returns if a < b]


def test_more_hash_tables_do_not_increase_shuffle_for_connecting_links(spark):
    few_tables_bytes, many_tables_bytes = (
        measure_shuffle_bytes(spark, PairSearch.connecting_links, size)
        for size in (200, 4)
    )
    assert 0 < many_tables_bytes < 1.2 * few_tables_bytes
