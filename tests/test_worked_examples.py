"""Test ties, nulls, thresholds and gaps on small inputs with hand-computed results."""

import math

import pytest

from cotalake.plans import funds, history, market, models, stocks
from cotalake.schemas import STOCKS
from tests.builders import day, make_record, make_snapshot, parse_utc, write_tables
from tests.comparing import assert_same_rows

EARLY = parse_utc("2024-02-01 10:00:00")
LATE = parse_utc("2024-02-02 10:00:00")


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(query(spark, write_tables(tmp_path, **tables)), expected)

    return assert_query_result


def make_price_bar(day_offset, close, processed_at=EARLY, papel="A", **overrides):
    trade_date = None if day_offset is None else day(day_offset)
    return {
        "papel": papel,
        "trade_date": trade_date,
        "close_price": close,
        "data_processamento": processed_at,
    } | overrides


def make_price_snapshots(ticker, prices):
    return [
        make_snapshot(day_offset, ticker, price)
        for day_offset, price in enumerate(prices)
    ]


def prices_from_returns(returns):
    return [
        100 * math.prod(1 + daily_return for daily_return in returns[:n])
        for n in range(len(returns) + 1)
    ]


def test_price_bar_corrections_replace_whole_row_and_null_closes_count_toward_window(
    check,
):
    feed = [
        make_price_bar(0, 99.0, volume=5),
        make_price_bar(0, 10.0, LATE),
        make_price_bar(0, 500.0, None),
        make_price_bar(1, 19.0, high_price=50.0),
        make_price_bar(1, 20.0),
        make_price_bar(1, 20.0),
        make_price_bar(7, None),
        make_price_bar(8, None),
        make_price_bar(9, None),
        make_price_bar(None, 1.0),
        make_price_bar(0, 1.0, papel=None),
    ]
    deduplicated_bars = [
        (0, 10.0, 10.0, LATE),
        (1, 20.0, 15.0, EARLY),
        (7, None, 15.0, EARLY),
        (8, None, 20.0, EARLY),
        (9, None, None, EARLY),
    ]
    expected = [
        ("A", day(n), close, None, None, None, None, moving_avg, processed_at)
        for n, close, moving_avg, processed_at in deduplicated_bars
    ]
    check(stocks.publish_price_bars, expected, price_bars=feed)


def test_bars_join_last_record_of_latest_listing_as_of_trade_date(check):
    listings = [
        make_record(STOCKS, 1, 9, on=1, papel="A", pl="1,00"),
        make_record(STOCKS, 2, 1, on=1, papel="A", pl="2,00"),
        make_record(STOCKS, 2, 2, on=1, papel="A", pl="1.003,50"),
        make_record(STOCKS, 3, 1, on=50, papel="A", pl="n/d"),
        make_record(STOCKS, 4, 1, on=0, papel="a"),
    ]
    expected = [
        ("A", day(0), 5.0, None, None, None, None, None),
        ("A", day(1), 5.0, day(1), 1003.5, 2.5, 7.5, 7.5),
        ("A", day(49), 5.0, day(1), 1003.5, 2.5, 7.5, 7.5),
        ("A", day(50), 5.0, day(50), None, 2.5, 7.5, 7.5),
    ]
    feed = [make_price_bar(day_offset, 5.0) for day_offset in (0, 1, 49, 50)]
    check(
        stocks.bars_with_fundamentals,
        expected,
        price_bars=feed,
        stock_listings=listings,
    )


def test_feed_quality_validates_only_deduplicated_bars(check):
    feed = [
        make_price_bar(0, 5.0),
        make_price_bar(0, 5.0),
        make_price_bar(0, -1.0, papel="B"),
        make_price_bar(0, None, LATE, papel="B"),
        make_price_bar(0, 9.0, papel="C", low_price=1.0, high_price=8.0),
        make_price_bar(0, 8.0, papel="D", low_price=8.0, high_price=8.0),
    ]
    check(stocks.price_feed_quality, [(day(0), 6, 4, 1, 1, 1)], price_bars=feed)


def test_beta_uses_median_benchmark_and_requires_twenty_returns(check):
    market_returns = [0.01, -0.02] * 10
    rows = [
        *make_price_snapshots("MARKET", prices_from_returns(market_returns)),
        *make_price_snapshots(
            "STEEP",
            prices_from_returns(
                [2 * daily_return + 0.001 for daily_return in market_returns]
            ),
        ),
        *make_price_snapshots("FLAT", [7.0] * 21),
        *make_price_snapshots("SHORT", prices_from_returns(market_returns[:19])),
    ]
    expected = [
        ("MARKET", 20, 1.0, 0.0),
        ("STEEP", 20, 2.0, 0.001),
        ("FLAT", 20, 0.0, 0.0),
    ]
    check(market.fund_market_beta, expected, fund_snapshots=rows)


def test_risk_metrics_skip_days_without_positive_price(check):
    rows = [
        *make_price_snapshots("A", [100.0, 0.0, 150.0, None, 75.0]),
        *make_price_snapshots("B", [4.0, 5.0]),
        *make_price_snapshots("C", [4.0]),
    ]
    expected = [
        ("A", 3, -0.25, math.sqrt(0.5 * 252), 0.5, -0.45),
        ("B", 2, 0.25, None, 0.0, 0.25),
        ("C", 1, 0.0, None, 0.0, None),
    ]
    check(funds.fund_risk_return, expected, fund_snapshots=rows)


def test_forecast_uses_linear_fit_or_last_price_for_constant_history(check):
    rows = [
        *make_price_snapshots("SEESAW", [10.0, 20.0] * 10 + [10.0]),
        *make_price_snapshots("STILL", [5.0] * 20 + [8.0]),
        *make_price_snapshots("SHORT", [10.0, 20.0] * 10),
    ]
    expected = [
        ("SEESAW", 20, day(20), 10.0, -1.0, 30.0, 20.0),
        ("STILL", 20, day(20), 8.0, 1.0, 0.0, 8.0),
    ]
    check(models.fund_price_forecast, expected, fund_snapshots=rows)


def test_rollup_averages_snapshots_per_fund_before_summing(check):
    rows = [
        make_snapshot(0, "A", valor_de_mercado=50.0, dividend_yield=10.0, liquidez=4.0),
        make_snapshot(0, "A", valor_de_mercado=150.0),
        make_snapshot(0, "B", valor_de_mercado=300.0, dividend_yield=2.0),
        make_snapshot(0, "C", valor_de_mercado=600.0),
        make_snapshot(0, "A", segmento="", valor_de_mercado=-10.0, dividend_yield=99.0),
    ]
    expected = [
        (day(0), "sector", "S", 3, 1000.0, 4.0, 4.0),
        (day(0), "sector", "", 1, -10.0, None, None),
        (day(0), "market", None, 3, 990.0, 4.0, 4.0),
    ]
    check(market.sector_daily_rollup, expected, fund_snapshots=rows)


def test_yield_ranking_breaks_rounded_ties_by_ticker_and_excludes_untraded_funds(check):
    yields = {
        "a": 8.0 + 1e-11,
        "B": 8.0,
        "C": 9.0,
        "D": 3.0,
        "E": 2.0,
        "F": 1.0,
        "NONE": None,
    }
    rows = [
        make_snapshot(0, ticker, dividend_yield=value, liquidez=1.0)
        for ticker, value in yields.items()
    ]
    rows.append(make_snapshot(0, "UNTRADED", dividend_yield=50.0, liquidez=0.0))
    expected = [
        (day(0), "S", rank, ticker, yields[ticker], None, 1.0, 6)
        for rank, ticker in enumerate("CBaDE", 1)
    ]
    check(market.sector_yield_ranking, expected, fund_snapshots=rows)


def test_daily_quality_reports_missing_weekdays_but_not_weekends(check):
    thursday_rows = [
        make_snapshot(3, None, None),
        make_snapshot(3, None, None),
        make_snapshot(3, "", 0.0),
        make_snapshot(3, "A", data_ingestao="2024-01-09"),
        make_snapshot(3, "A", data_ingestao="31/01/2024"),
    ]
    expected = [
        (day(3), 5, 2, 1, 2, 3, 1, 5),
        (day(4), 0, 0, 0, 0, 0, 0, None),
        (day(7), 1, 1, 0, 0, 0, 0, None),
    ]
    rows = [*thursday_rows, make_snapshot(7), make_snapshot("2024-02-30")]
    check(history.snapshot_daily_quality, expected, fund_snapshots=rows)


def test_coverage_gaps_count_only_days_with_data_for_any_fund(check):
    rows = [
        make_snapshot(day_offset, "DAILY") for day_offset in (0, 1, 2, 9, 10, 20, 21)
    ]
    rows += [make_snapshot(day_offset, "A", None) for day_offset in (1, 1, 10, 20)]
    rows.append(make_snapshot(2, "A", segmento=None))
    check(funds.ticker_coverage_gaps, [("A", day(2), day(9), 2)], fund_snapshots=rows)


def test_listing_changes_track_stock_exit_and_reentry(check):
    tickers_by_day = {0: ["A", "B", "NA"], 5: ["A", "A", "b", ""], 6: ["A", "B", None]}
    records = [
        make_record(STOCKS, day_offset, line, on=day_offset, papel=ticker)
        for day_offset, tickers in tickers_by_day.items()
        for line, ticker in enumerate(tickers)
    ]
    expected = [
        (day(5), day(0), "B", "left"),
        (day(5), day(0), "b", "entered"),
        (day(6), day(5), "B", "entered"),
        (day(6), day(5), "b", "left"),
    ]
    check(stocks.stock_listing_changes, expected, stock_listings=records)


def test_moving_average_crossings_skip_days_equal_to_average(check):
    # The price first exceeds its moving average on day 7, equals it on day 8,
    # and is below it on days 9 and 10.
    rows = make_price_snapshots("A", [*[10.0] * 7, 16.0, 11.0, 3.0, 3.0, 17.0])
    expected = [("A", day(9), "down", 3.0, 10.0), ("A", day(11), "up", 17.0, 10.0)]
    check(funds.moving_average_crossings, expected, fund_snapshots=rows)
