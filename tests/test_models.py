"""Test models against NumPy where the solution is unique, else on held-out data or injected faults."""

import logging

import numpy as np
import pandas as pd
import pytest

from cotalake.analytics.similarity import build_fund_profiles
from cotalake.analytics.splits import adjust_for_splits
from cotalake.models.anomalies import score_anomalies
from cotalake.models.clusters import cluster_funds
from cotalake.models.components import RATIOS, compute_ratio_pca
from cotalake.models.fair_value import PREDICTORS, estimate_fair_price_to_book
from cotalake.models.forecasts import backtest_liquidity
from cotalake.models.sector_classifier import predict_sectors
from cotalake.operators.snapshots import filter_valid_snapshots
from cotalake.plans import models
from cotalake.plans.funds import split_adjusted_prices
from cotalake.schemas import FUNDS, STOCKS
from tests import brute_force, frames
from tests.builders import (
    day,
    make_dataframe,
    read_rows,
    make_record,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_same_rows


def make_snapshot_history(spark, rows):
    return filter_valid_snapshots(make_dataframe(spark, "fund_snapshots", rows))


def best_k_means_cost(points: np.ndarray, n_runs: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = rng.choice(points, 8, replace=False)
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .values
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("trial_passes", [1, 50])
def test_clustering_converges_with_low_cost(
    spark, larger_dir, monkeypatch, trial_passes
):
    monkeypatch.setattr("cotalake.models.clusters.TRIAL_PASSES", trial_passes)
    points = frames.load_standardized_profiles(larger_dir)
    funds = (
        models.fund_clusters(spark, larger_dir)
        .toPandas()
        .set_index("papel")
        .loc[points.index]
    )
    centroids = points.groupby(funds.cluster_id).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assigned_distances = np.linalg.norm(
        points.values - centroids.loc[funds.cluster_id].values, axis=1
    )
    assert set(funds.cluster_id) <= set(range(8))
    np.testing.assert_allclose(funds.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 1.15 * best_k_means_cost(points.values)


def test_identical_funds_form_one_cluster(spark):
    measures = {
        "dividend_yield": 0.1,
        "pvp": 0.1,
        "cap_rate": 0.1,
        "vacancia_media": 0.0,
    }
    rows = [make_snapshot(0, ticker, **measures) for ticker in "AAABBC"]
    clusters_df = cluster_funds(build_fund_profiles(make_snapshot_history(spark, rows)))
    assert_same_rows(clusters_df, [(ticker, 0, 0.0) for ticker in "ABC"])


def test_sector_classifier_beats_majority_baseline_on_holdout(
    spark, larger_dir, caplog
):
    with caplog.at_level(logging.INFO, "cotalake"):
        funds = (
            models.predict_fund_sector(spark, larger_dir).toPandas().set_index("papel")
        )
    rows = frames.load_usable_rows(larger_dir)
    known_sectors = (
        rows[rows.segmento != ""].groupby("papel").segmento.agg(lambda s: min(s.mode()))
    )
    assert sorted(funds.index) == sorted(set(rows.papel))
    assert funds.known_sector.dropna().to_dict() == known_sectors.to_dict()
    holdout = funds[funds.held_out]
    assert 0.1 <= len(holdout) / len(known_sectors) <= 0.3
    assert set(funds.predicted_sector) <= set(
        funds[~funds.held_out].known_sector.dropna()
    )
    accuracy = (holdout.predicted_sector == holdout.known_sector).mean()
    assert accuracy >= holdout.known_sector.value_counts(normalize=True).max() + 0.2
    assert f"{len(holdout)} held-out funds" in caplog.text


@pytest.mark.parametrize(("sector", "predicted"), [("S", "S"), ("", None)])
def test_sector_prediction_with_one_label_or_none(spark, sector, predicted):
    rows = [make_snapshot(0, ticker, None, sector) for ticker in "ABCD"]
    rows.append(make_snapshot(0, "E", segmento=""))
    predictions_df = predict_sectors(make_snapshot_history(spark, rows))
    assert [row.predicted_sector for row in predictions_df.collect()] == [predicted] * 5


def test_sector_classifier_supports_high_cardinality_labels(spark):
    sectors = [f"S{n}" for n in range(121)]
    rows = [
        make_snapshot(0, f"F{n}-{fund}", segmento=sector)
        | {name: float(divmod(n, 11)[i % 2]) for i, name in enumerate(FUNDS.measures)}
        for n, sector in enumerate(sectors)
        for fund in range(12)
    ]
    predictions = predict_sectors(make_snapshot_history(spark, rows)).collect()
    assert len({row.predicted_sector for row in predictions}) == len(sectors)
    assert (
        np.mean([row.predicted_sector == row.known_sector for row in predictions])
        > 0.95
    )


def assert_least_squares_fit(fitted_df, snapshots: pd.DataFrame) -> None:
    means = (
        snapshots.groupby(["papel", "segmento"])[["pvp", *PREDICTORS]]
        .mean()
        .dropna()
        .reset_index()
    )
    predictors = means[list(PREDICTORS)]
    design_matrix = np.hstack(
        [predictors / predictors.abs().max(), pd.get_dummies(means.segmento)]
    )
    expected_fair_pvp = (
        design_matrix @ np.linalg.lstsq(design_matrix, means.pvp, rcond=1e-12)[0]
    )
    result = means.merge(
        fitted_df.toPandas(), "outer", ["papel", "segmento"], sort=True
    )
    tolerance = 1e-9 * means.pvp.abs().max()
    np.testing.assert_allclose(result.mean_pvp, means.pvp)
    np.testing.assert_allclose(result.fair_pvp, expected_fair_pvp, atol=tolerance)
    np.testing.assert_allclose(
        result.premium, means.pvp - expected_fair_pvp, atol=tolerance
    )


def test_fair_price_to_book_matches_least_squares_fit(spark, data_dir):
    assert_least_squares_fit(
        models.fair_pvp_model(spark, data_dir), frames.load_usable_rows(data_dir)
    )


def test_fair_price_to_book_with_collinear_and_constant_predictors(spark):
    rng = np.random.default_rng(5)
    rows = [
        make_snapshot(
            0,
            f"F{n}",
            segmento=f"S{n % 3}",
            pvp=pvp,
            dividend_yield=dividend_yield,
            ffo_yield=2 * dividend_yield,
        )
        | {"vacancia_media": 0.1 * (n % 3 + 1)}
        for n, (pvp, dividend_yield) in enumerate(rng.random((20, 2)))
        for _ in range(n % 7 + 1)
    ]
    assert_least_squares_fit(
        estimate_fair_price_to_book(make_snapshot_history(spark, rows)),
        pd.DataFrame(rows),
    )


def test_liquidity_forecast_beats_naive_baseline(spark, larger_dir, caplog):
    with caplog.at_level(logging.INFO, "cotalake"):
        backtest_df = models.liquidity_forecast(spark, larger_dir)
    valid_rows = frames.load_usable_rows(larger_dir).query("liquidez >= 0")
    log_liquidity = np.log1p(
        valid_rows.groupby(["papel", "dt"]).liquidez.mean()
    ).reset_index()
    log_liquidity["previous"] = log_liquidity.groupby("papel").liquidez.shift()
    test_days = sorted(set(log_liquidity.dt))[-20:]
    test_mask = (
        log_liquidity.groupby("papel").cumcount() >= 7
    ) & log_liquidity.dt.isin(test_days)
    assert_same_rows(
        backtest_df.drop("forecast"), log_liquidity[test_mask].itertuples(index=False)
    )
    results = backtest_df.toPandas()
    rmse = np.sqrt(
        (results[["forecast", "previous"]].sub(results.actual, axis=0) ** 2).mean()
    )
    assert rmse.forecast <= 0.95 * rmse.previous
    assert "RMSE" in caplog.text


def test_liquidity_forecast_has_no_target_leakage(spark):
    liquidity = np.random.default_rng(6).lognormal(10, 1, (3, 40))

    def run_backtest(last_liquidity):
        liquidity[0, -1] = last_liquidity
        rows = [
            make_snapshot(n, f"F{fund}", liquidez=value)
            for (fund, n), value in np.ndenumerate(liquidity)
        ]
        return backtest_liquidity(make_snapshot_history(spark, rows)).drop("actual")

    assert_same_rows(run_backtest(0.0), run_backtest(1e12).collect())


def test_pca_components_match_correlation_matrix_eigenvectors(spark, data_dir):
    records = pd.DataFrame(read_rows(data_dir, "stock_listings"))[list(RATIOS)]
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.arcsinh(records.map(brute_force.number).dropna()).corr()
    )
    expected = [
        (
            n,
            ratio,
            loading * np.sign(max(eigenvectors[:, -n], key=abs)),
            eigenvalues[-n] / 8,
        )
        for n in (1, 2, 3)
        for ratio, loading in zip(RATIOS, eigenvectors[:, -n])
    ]
    assert_same_rows(models.stock_ratio_components(spark, data_dir), expected)


def test_pca_is_empty_when_a_ratio_is_constant(spark):
    rows = [
        make_record(STOCKS, 1, n, **dict.fromkeys(RATIOS[1:], str(n))) for n in range(5)
    ]
    assert compute_ratio_pca(make_dataframe(spark, "stock_listings", rows)).isEmpty()


def test_anomaly_scores_flag_injected_faults(spark):
    rng, rows = np.random.default_rng(7), {}
    for fund in range(30):
        prices = rng.uniform(10, 900) * np.exp(rng.normal(0, 0.01, 40).cumsum())
        for n, price in enumerate(prices):
            correlated_measures = {
                "valor_de_mercado": price * 1e5,
                "preco_m2": price * 50,
            }
            rows[f"F{fund}", n] = make_snapshot(
                n, f"F{fund}", price, liquidez=rng.lognormal(12), **correlated_measures
            )
    # Inject scraping errors: a dropped decimal separator, and a jump in one correlated measure only.
    rows["F1", 10]["cotacao"] *= 100
    rows["F2", 20]["valor_de_mercado"] *= 1.25
    for name in ("cotacao", "valor_de_mercado", "preco_m2"):
        rows["F3", 30][name] *= 1.25
    scores = score_anomalies(make_snapshot_history(spark, rows.values())).toPandas()
    top_scores = scores.nlargest(3, "score")
    assert len(scores) == len(rows)
    assert list(zip(top_scores.papel, top_scores.dt)) == [
        ("F1", day(10)),
        ("F2", day(20)),
        ("F3", day(30)),
    ]
    assert list(top_scores.worst_measure[:2]) == ["cotacao", "valor_de_mercado"]
    assert top_scores.observed.iloc[0] / top_scores.expected.iloc[0] == pytest.approx(
        100, rel=0.05
    )
    assert sorted(scores[scores.is_anomaly].papel) == ["F1", "F2"]


def test_distinguishes_splits_from_spikes_and_crashes(spark):
    market_cap = 1e8 * np.exp(np.random.default_rng(8).normal(0, 0.01, 30).cumsum())
    is_post_event = np.arange(30) >= 10
    shares_outstanding = {
        "TWICE": 1e6
        * np.where(is_post_event, 10, 1)
        * np.where(np.arange(30) >= 20, 2, 1),
        "REVERSE": 1e6 / np.where(is_post_event, 5, 1),
        "SPIKES": 1e6 / np.where(np.isin(np.arange(30), [0, 15, 29]), 100, 1),
    }
    rows = [
        make_snapshot(
            n, ticker, market_cap[n] / share_counts[n], valor_de_mercado=market_cap[n]
        )
        for ticker, share_counts in shares_outstanding.items()
        for n in range(30)
    ]
    crash_market_cap = market_cap / np.where(is_post_event, 2, 1)
    rows += [
        make_snapshot(n, "CRASH", value / 1e6, valor_de_mercado=value)
        for n, value in enumerate(crash_market_cap)
    ]
    rows += [
        make_snapshot(n, "NO_WORTH", 25.0 if is_post_event[n] else 100.0)
        for n in range(30)
    ]
    rows.append(make_snapshot(0, "ONE_DAY"))
    adjusted = (
        adjust_for_splits(make_snapshot_history(spark, rows))
        .toPandas()
        .sort_values("dt")
    )
    assert len(adjusted) == len(rows)
    assert_same_rows(
        adjusted[["papel", "dt", "split_ratio"]].dropna().itertuples(index=False),
        [
            ("TWICE", day(10), 10.0),
            ("TWICE", day(20), 2.0),
            ("REVERSE", day(10), 0.2),
            ("NO_WORTH", day(10), 4.0),
        ],
    )
    split_twice = adjusted[adjusted.papel == "TWICE"]
    np.testing.assert_allclose(split_twice.adjusted_price, market_cap / 2e7)
    np.testing.assert_allclose(split_twice.adjusted_high, market_cap.max() / 2e7)


def test_spikes_do_not_cause_false_or_missed_splits(spark):
    stable_prices = [10.0] * 10
    prices_by_ticker = {
        "ZIGZAG": [10.0, 1000.0, 10.0, 1000.0, 10.0],
        "ZIGZAG_INSIDE": [*stable_prices, 1000.0, 10.0, 1000.0, *stable_prices],
        "TWO_DAYS": [*stable_prices, 1000.0, 1000.0, *stable_prices],
        "FOUR_DAYS": [*stable_prices, *[1000.0] * 4, *stable_prices],
        "AT_THE_END": [*stable_prices, 1000.0, 1000.0],
        "BEFORE_SPLIT": [*[100.0] * 5, 10_000.0, *[10.0] * 5],
    }
    rows = [
        make_snapshot(n, ticker, price)
        for ticker in prices_by_ticker
        for n, price in enumerate(prices_by_ticker[ticker])
    ]
    adjusted_df = adjust_for_splits(make_snapshot_history(spark, rows)).cache()
    splits_df = adjusted_df.select("papel", "dt", "split_ratio").dropna()
    assert_same_rows(splits_df, [("BEFORE_SPLIT", day(6), 10.0)])
    assert adjusted_df.where(
        "price < 1000 and abs(adjusted_price - 10) > 1e-9"
    ).isEmpty()
    assert adjusted_df.where(
        "steady = (price >= 1000) and papel not in ('ZIGZAG', 'AT_THE_END')"
    ).isEmpty()


def test_queries_detect_split_and_anomalies_injected_into_history(
    spark, larger_dir, tmp_path
):
    price_stats = (
        frames.load_usable_rows(larger_dir)
        .groupby("papel")
        .cotacao.agg(["count", "min", "max"])
    )
    stable_tickers = price_stats.query("count > 100 and max < 1.4 * min").index
    rows = read_rows(larger_dir, "fund_snapshots")
    expected_anomalies = set()
    # Inject a synthetic 4-for-1 split, and inflate prices 100x on a few days.
    for n_spike_days, ticker in enumerate(stable_tickers[:5]):
        ticker_rows = [
            r
            for r in rows
            if r["papel"] == ticker and r["cotacao"] and r["segmento"] is not None
        ]
        days = sorted(
            {r["dt"] for r in ticker_rows if (r["dt"] or "").startswith("2024-01-")}
        )
        for row in ticker_rows:
            if n_spike_days == 0 and (row["dt"] or "") >= days[0]:
                row["cotacao"] /= 4
            elif row["dt"] in days[:n_spike_days]:
                row["cotacao"] *= 100
                expected_anomalies.add((ticker, row["dt"]))
    modified_dir = write_tables(tmp_path, fund_snapshots=rows)

    splits = (
        split_adjusted_prices(spark, modified_dir)
        .toPandas()
        .dropna(subset="split_ratio")
    )
    detected_splits = splits[splits.papel.isin(stable_tickers)]
    assert list(zip(detected_splits.papel, detected_splits.split_ratio)) == [
        (stable_tickers[0], 4.0)
    ]
    scores = models.snapshot_anomaly_scores(spark, modified_dir).toPandas()
    alerts = scores[
        scores.is_anomaly
        & (scores.worst_measure == "cotacao")
        & scores.papel.isin(stable_tickers)
    ]
    assert (
        len(expected_anomalies) == 10
        and set(zip(alerts.papel, alerts.dt.astype(str))) == expected_anomalies
    )
    assert scores.is_anomaly.mean() < 0.01
