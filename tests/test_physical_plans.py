"""Tests for the physical plan properties that determine job cost at scale."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from cotalake.functions import html_tables
from cotalake.jobs.refined_queries import read_latest_rows
from cotalake.operators.refined import build_daily_summary, build_fund_detail
from cotalake.operators.snapshots import filter_valid_snapshots
from cotalake.plans import (
    funds,
    listing_steps,
    listings,
    market,
    snapshot_steps,
    stocks,
)
from cotalake.sources.catalog import Table, publish_table
from tests.builders import day, make_dataframe, make_snapshot
from tests.comparing import get_physical_plan

# One shuffle aggregates to one row per ticker and day, and all window functions share a second.
EXPECTED_SHUFFLE_COUNTS = {
    snapshot_steps.detail_rows: 0,
    snapshot_steps.summary_rows: 1,
    snapshot_steps.indicator_rows: 2,
    listing_steps.lenient_fund_numbers: 0,
    funds.stale_price_runs: 2,
    funds.price_spikes: 2,
    funds.split_adjusted_prices: 2,
    funds.calendar_moving_average: 2,
    funds.running_extremes_drawdown: 2,
    funds.fund_risk_return: 2,
    funds.fund_monthly_bars: 2,
    funds.moving_average_crossings: 2,
    market.approx_sector_quantiles: 1,
    market.approx_frequent_tickers: 1,
}


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS, ids=name_of)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, odd_dir, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("Exchange")
        == EXPECTED_SHUFFLE_COUNTS[query]
    )
    assert "Python" not in plan


def test_indicators_prune_columns_and_aggregate_before_first_shuffle(spark, odd_dir):
    plan = get_physical_plan(snapshot_steps.indicator_rows(spark, odd_dir))
    scanned_columns = re.sub(
        r"#\d+", "", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert (
        scanned_columns == "papel,segmento,cotacao,dividend_yield,valor_de_mercado,dt"
    )
    assert "IsNotNull(papel)" in plan
    assert "partial_avg" in plan.rpartition("Exchange")[2]
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize(
    "query",
    [
        market.daily_top_movers,
        listings.preview_listing_rows,
        listing_steps.ingested_rows,
        stocks.bars_with_fundamentals,
    ],
    ids=name_of,
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, odd_dir))
    )


def test_fund_listing_parses_pages_once_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(listing_steps.fund_listing(spark, odd_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_read_latest_rows_prunes_older_partitions(spark, database, tmp_path):
    snapshots_df = make_dataframe(
        spark, "fund_snapshots", [make_snapshot(n, t) for n in range(6) for t in "AB"]
    )
    table = Table(database, "summary", str(tmp_path), ("dt",))
    publish_table(build_daily_summary(filter_valid_snapshots(snapshots_df)), table)
    (tmp_path / "dt=2024-01-01" / "damaged.parquet").write_text("not Parquet")
    latest_rows = [
        (row.dt, row.papel) for row in read_latest_rows(spark, table, n=3).collect()
    ]
    assert latest_rows == [(day(5), "A"), (day(5), "B"), (day(4), "A")]


def test_worker_code_runs_without_package_installed(tmp_path):
    worker_script = "import pickle, sys; print(len(pickle.load(sys.stdin.buffer)('<table><table>')))"
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(html_tables._scan),
        cwd=tmp_path,
    )
    assert output.strip() == b"2"
