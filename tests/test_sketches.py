"""Test that sketch estimates stay within their documented error bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from cotalake.analytics.sketches import (
    estimate_active_tickers,
    build_daily_ticker_sketches,
    find_frequent_tickers,
)
from cotalake.plans import market
from tests.builders import day
from tests.comparing import assert_same_rows
from tests.frames import load_usable_rows


def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, largest_dir
):
    keys = ["month_start", "segmento"]
    values = (
        load_usable_rows(largest_dir)
        .melt(keys, ["dividend_yield", "pvp", "liquidez"])
        .dropna()
    )
    groups = {
        key: np.sort(group.value) for key, group in values.groupby([*keys, "variable"])
    }
    rows = market.approx_sector_quantiles(spark, largest_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        sorted_values, n = groups[row[:3]], row.n_values
        assert n == len(sorted_values)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_small_ticker_counts_are_exact_in_every_scope(spark, data_dir):
    rows = load_usable_rows(data_dir)
    scopes = {
        "sector_month": rows,
        "sector": rows.assign(month_start=None),
        "month": rows.assign(segmento=None),
        "all": rows.assign(month_start=None, segmento=None),
    }
    expected = [
        (
            scope,
            *group[["segmento", "month_start"]].iloc[0],
            len(group),
            group.papel.nunique(),
        )
        for scope, scope_rows in scopes.items()
        for _, group in scope_rows.groupby(["segmento", "month_start"], dropna=False)
    ]
    assert_same_rows(market.approx_active_tickers(spark, data_dir), expected)


def make_distinct_tickers(spark, n):
    return spark.range(n).select(
        F.date_add(F.lit(day(0)), (F.col("id") % 5).cast("int")).alias("dt"),
        F.lit("S").alias("segmento"),
        F.col("id").cast("string").alias("papel"),
    )


def test_large_ticker_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate_cardinality(df):
        return (
            estimate_active_tickers(build_daily_ticker_sketches(df))
            .where("scope = 'all'")
            .first()
            .n_tickers
        )

    df = make_distinct_tickers(spark, 300_000)
    assert abs(estimate_cardinality(df) / 300_000 - 1) < 0.03
    assert estimate_cardinality(df.union(df.repartition(3))) == estimate_cardinality(df)


def test_finds_frequent_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"FLOOD": 70_000, "": 2_100, "UNDER": 1_000}
    df = make_distinct_tickers(spark, 210_000 - sum(counts.values()))
    for ticker, count in counts.items():
        df = df.union(
            make_distinct_tickers(spark, count).withColumn("papel", F.lit(ticker))
        )
    actual = find_frequent_tickers(df.repartition(5)).collect()
    assert {row.papel for row in actual} == {"FLOOD", ""}
    for row in actual:
        assert row.month_rows == 210_000
        assert abs(row.n_rows - counts[row.papel]) <= 210


def test_frequent_tickers_in_history_match_exact_counts(spark, larger_dir):
    counts = load_usable_rows(larger_dir).groupby(["month_start", "papel"]).size()
    shares = counts / counts.groupby("month_start").transform("sum")
    actual = {
        row[:2]: row.n_rows
        for row in market.approx_frequent_tickers(spark, larger_dir).collect()
    }
    assert (
        set(shares[shares >= 0.01].index)
        <= actual.keys()
        <= set(shares[shares >= 0.005].index)
    )
    assert actual == counts[list(actual)].to_dict()
