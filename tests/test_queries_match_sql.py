"""Every query expressible in SQL returns the same rows as its reference SQL run in DuckDB."""

import pytest

from cotalake.plans import (
    funds,
    history,
    listing_steps,
    listings,
    market,
    models,
    refined,
    snapshot_steps,
    stocks,
    streams,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    history.quarantine_snapshot_rows: history.QUARANTINED_ROWS_SQL,
    history.compact_raw_history: history.DISTINCT_SNAPSHOTS_SQL,
    history.upsert_current_funds: history.CURRENT_FUNDS_SQL,
    history.snapshot_daily_quality: history.DAILY_QUALITY_SQL,
    history.reconcile_listing_with_raw: history.LISTED_AGAINST_RAW_PRICES_SQL,
    refined.refine_fund_tables: refined.CONTROL_TOTALS_SQL,
    refined.publish_daily_summary: refined.DAILY_SUMMARY_SQL,
    refined.publish_fund_detail: refined.FUND_DETAIL_SQL,
    refined.publish_temporal_indicators: refined.TEMPORAL_INDICATORS_SQL,
    refined.merge_late_snapshots: refined.MERGED_INDICATORS_SQL,
    refined.latest_summary_rows: refined.LATEST_SUMMARY_SQL,
    refined.latest_indicator_rows: refined.LATEST_INDICATORS_SQL,
    listings.clean_fund_listing: listings.CLEAN_FUNDS_SQL,
    listings.clean_stock_listing: listings.CLEAN_STOCKS_SQL,
    listings.malformed_listing_cells: listings.MALFORMED_CELLS_SQL,
    listings.profile_listing_columns: listings.LISTING_PROFILES_SQL,
    listings.preview_listing_rows: listings.FIRST_RECORDS_SQL,
    listings.compare_number_rules: listings.NUMBER_SPELLINGS_SQL,
    streams.refresh_on_arrival: refined.TEMPORAL_INDICATORS_SQL,
    streams.stream_daily_summary: refined.DAILY_SUMMARY_SQL,
    streams.stream_price_alerts: streams.PRICE_ALERTS_SQL,
    funds.stale_price_runs: funds.STALE_PRICE_RUNS_SQL,
    funds.price_spikes: funds.PRICE_SPIKES_SQL,
    funds.calendar_moving_average: funds.CALENDAR_AVERAGE_SQL,
    funds.running_extremes_drawdown: funds.RUNNING_EXTREMES_SQL,
    funds.fund_risk_return: funds.RISK_AND_RETURN_SQL,
    funds.fund_monthly_bars: funds.MONTHLY_BARS_SQL,
    funds.moving_average_crossings: funds.AVERAGE_CROSSINGS_SQL,
    funds.fund_sector_history: funds.SECTOR_PERIODS_SQL,
    funds.ticker_coverage_gaps: funds.COVERAGE_GAPS_SQL,
    funds.ticker_lineage: funds.TICKER_LINEAGE_SQL,
    funds.stitched_fund_prices: funds.STITCHED_PRICES_SQL,
    market.daily_top_movers: market.TOP_MOVERS_SQL,
    market.fund_market_beta: market.MARKET_BETA_SQL,
    market.sector_daily_rollup: market.SECTOR_ROLLUP_SQL,
    market.sector_yield_ranking: market.YIELD_RANKING_SQL,
    market.sector_price_index: market.SECTOR_INDEX_SQL,
    market.sector_return_correlation: market.SECTOR_CORRELATIONS_SQL,
    stocks.publish_price_bars: stocks.PRICE_BARS_SQL,
    stocks.bars_with_fundamentals: stocks.BARS_WITH_RATIOS_SQL,
    stocks.price_feed_quality: stocks.FEED_QUALITY_SQL,
    stocks.exponential_price_averages: stocks.MOVING_AVERAGES_SQL,
    stocks.stock_listing_changes: stocks.LISTING_CHANGES_SQL,
    stocks.stock_value_ranking: stocks.VALUE_RANKING_SQL,
    stocks.fund_stock_yield_comparison: stocks.YIELD_COMPARISON_SQL,
    models.fund_price_forecast: models.PRICE_FORECAST_SQL,
    listing_steps.fund_records_from_csv: listings.FUND_TEXT_SQL,
    snapshot_steps.catalogued_snapshots: snapshot_steps.STORED_SNAPSHOTS_SQL,
    snapshot_steps.catalogued_feed: snapshot_steps.CATALOGUED_FEED_SQL,
    snapshot_steps.stored_snapshots: snapshot_steps.STORED_SNAPSHOTS_SQL,
    listing_steps.stock_records_through_csv: listing_steps.STOCK_RECORDS_THROUGH_CSV_SQL,
    listing_steps.fund_spreadsheet: listing_steps.FUND_SPREADSHEET_SQL,
    snapshot_steps.published_series: refined.DAILY_SERIES_SQL,
    listing_steps.capture_stamps: listing_steps.CAPTURE_STAMPS_SQL,
    snapshot_steps.snapshots_with_dates: snapshot_steps.SNAPSHOTS_WITH_DATES_SQL,
    snapshot_steps.keyed_snapshots: snapshot_steps.KEYED_SNAPSHOTS_SQL,
    snapshot_steps.detail_rows: refined.FUND_DETAIL_SQL,
    snapshot_steps.summary_rows: refined.DAILY_SUMMARY_SQL,
    snapshot_steps.series_rows: refined.DAILY_SERIES_SQL,
    snapshot_steps.price_averages: snapshot_steps.PRICE_AVERAGES_SQL,
    snapshot_steps.price_changes: snapshot_steps.PRICE_CHANGES_SQL,
    snapshot_steps.price_extremes: snapshot_steps.PRICE_EXTREMES_SQL,
    snapshot_steps.ticker_ages: snapshot_steps.TICKER_AGES_SQL,
    snapshot_steps.newest_indicators: refined.LATEST_INDICATORS_SQL,
    listing_steps.lenient_fund_numbers: listing_steps.LENIENT_FUND_NUMBERS_SQL,
    listing_steps.stock_amounts: listing_steps.STOCK_AMOUNTS_SQL,
    listing_steps.stock_fractions: listing_steps.STOCK_FRACTIONS_SQL,
    listing_steps.fund_fractions: listing_steps.FUND_FRACTIONS_SQL,
    listing_steps.clean_stocks: listings.CLEAN_STOCKS_SQL,
    listing_steps.clean_funds: listings.CLEAN_FUNDS_SQL,
    snapshot_steps.indicator_rows: refined.TEMPORAL_INDICATORS_SQL,
    snapshot_steps.refined_indicators: refined.TEMPORAL_INDICATORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(request, result_of, query, folder):
    assert_matches_sql(
        result_of(query, folder), SQL_BY_QUERY[query], request.getfixturevalue(folder)
    )
