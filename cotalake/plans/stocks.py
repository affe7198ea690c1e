"""Stock queries: daily price bars, rankings and comparisons with funds."""

from pyspark.sql import DataFrame, SparkSession

from cotalake.analytics import quality, stocks
from cotalake.jobs.price_bars import run_price_bars
from cotalake.plans.inputs import load, table_path
from cotalake.plans.sql_parts import (
    latest_records_sql,
    parse_number_sql,
    nullify_missing_sql,
)
from cotalake.plans.workspace import Workspace

_LATEST_BARS_CTE = """bars AS (
    SELECT * FROM price_bars WHERE papel IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY papel, trade_date
        ORDER BY data_processamento DESC, close_price DESC, high_price DESC, low_price DESC,
                 open_price DESC, volume DESC) = 1)"""


def publish_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the external price bar table, then query it with SQL."""
    workspace = Workspace(spark)
    feed_path = table_path(data_dir, "price_bars")
    table = run_price_bars(
        spark, feed_path, workspace.database, workspace.folder("bars")
    )
    return spark.sql(f"SELECT * FROM {table.sql_name}")


PRICE_BARS_SQL = f"""
WITH {_LATEST_BARS_CTE}
SELECT papel, trade_date AS date, close_price AS close, high_price AS high, low_price AS low,
       open_price AS open, volume,
       avg(close_price) OVER (
           PARTITION BY papel ORDER BY trade_date ROWS 2 PRECEDING) AS media_movel_3_dias,
       make_timestamp(epoch_us(data_processamento)) AS data_processamento
FROM bars
"""


def price_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrected bars, missing closing prices and implausible bars per trading day."""
    return quality.compute_feed_quality_metrics(load(spark, data_dir, "price_bars"))


FEED_QUALITY_SQL = f"""
WITH {_LATEST_BARS_CTE},
deliveries AS (
    SELECT papel, trade_date, sum(copies) AS delivered, count(*) AS versions
    FROM (SELECT *, count(*) AS copies FROM price_bars GROUP BY ALL) GROUP BY papel, trade_date)
SELECT trade_date, sum(delivered)::BIGINT AS n_rows, count(*) AS n_bars,
       count(*) FILTER (versions > 1) AS n_corrected,
       count(*) FILTER (close_price IS NULL) AS n_without_close,
       count(*) FILTER (
           least(close_price, high_price, low_price, open_price) <= 0 OR low_price > high_price
           OR close_price NOT BETWEEN low_price AND high_price
           OR open_price NOT BETWEEN low_price AND high_price) AS n_implausible
FROM bars JOIN deliveries USING (papel, trade_date) GROUP BY trade_date
"""


def bars_with_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each daily bar to the latest valuation ratios on or before its trade date."""
    return stocks.join_bars_with_ratios(
        load(spark, data_dir, "price_bars"), load(spark, data_dir, "stock_listings")
    )


BARS_WITH_RATIOS_SQL = f"""
WITH {_LATEST_BARS_CTE}
SELECT bars.papel, trade_date, close_price, listed_on, {parse_number_sql("pl")} AS pl, {parse_number_sql("pvp")} AS pvp,
       {parse_number_sql("dy")} AS dy, {parse_number_sql("roe")} AS roe
FROM bars LEFT JOIN stock_listings listing ON listing.papel = bars.papel AND listed_on <= trade_date
QUALIFY row_number() OVER (
    PARTITION BY bars.papel, trade_date ORDER BY listed_on DESC, file_id DESC, line_no DESC) = 1
"""


def exponential_price_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's fast and slow exponential moving averages, MACD and signal line."""
    return stocks.compute_macd(load(spark, data_dir, "price_bars"))


MOVING_AVERAGES_SQL = f"""
WITH RECURSIVE {_LATEST_BARS_CTE},
closes AS (
    SELECT papel, trade_date, close_price,
           row_number() OVER (PARTITION BY papel ORDER BY trade_date) AS step
    FROM bars WHERE close_price IS NOT NULL),
smoothed AS (
    SELECT *, close_price AS ema_12, close_price AS ema_26, 0::DOUBLE AS macd_signal
    FROM closes WHERE step = 1
    UNION ALL
    SELECT closes.*, ema_12 + (closes.close_price - ema_12) * 2 / 13 AS fast,
           ema_26 + (closes.close_price - ema_26) * 2 / 27 AS slow,
           macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM smoothed JOIN closes ON closes.papel = smoothed.papel AND closes.step = smoothed.step + 1)
SELECT papel, trade_date, close_price, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal
FROM smoothed
"""


def stock_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks added to or removed from the listings between consecutive scrape dates."""
    return stocks.find_listing_changes(load(spark, data_dir, "stock_listings"))


LISTING_CHANGES_SQL = f"""
WITH steps AS (
    SELECT listed_on, lag(listed_on) OVER (ORDER BY listed_on) AS previous_on
    FROM stock_listings GROUP BY listed_on QUALIFY previous_on IS NOT NULL),
seen AS (
    SELECT DISTINCT listed_on AS day, papel FROM stock_listings
    WHERE {nullify_missing_sql("papel")} IS NOT NULL)
SELECT listed_on, previous_on, papel,
       CASE WHEN max(day) = listed_on THEN 'entered' ELSE 'left' END AS change
FROM steps JOIN seen ON day IN (listed_on, previous_on)
GROUP BY listed_on, previous_on, papel HAVING count(*) = 1
"""


def stock_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks on each scrape date by the sum of their EV/EBIT and ROIC ranks."""
    return stocks.rank_stocks_by_value(load(spark, data_dir, "stock_listings"))


VALUE_RANKING_SQL = f"""
WITH figures AS (
    SELECT listed_on, papel, {parse_number_sql("evebit")} AS evebit, {parse_number_sql("roic")} AS roic
    FROM {latest_records_sql("stock_listings")}),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY listed_on ORDER BY evebit) AS price_rank,
           rank() OVER (PARTITION BY listed_on ORDER BY roic DESC) AS quality_rank
    FROM figures WHERE evebit > 0 AND roic IS NOT NULL)
SELECT *, rank() OVER (PARTITION BY listed_on ORDER BY price_rank + quality_rank) AS overall_rank
FROM ranked
"""


def fund_stock_yield_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare funds and stocks by median dividend yield and price-to-book ratio per scrape date."""
    return stocks.compare_yields(
        load(spark, data_dir, "fund_listings"), load(spark, data_dir, "stock_listings")
    )


YIELD_COMPARISON_SQL = f"""
SELECT listed_on, kind, count(*) AS n_tickers, median(paid) AS median_yield,
       median(book) AS median_pvp, count(*) FILTER (paid > 0) AS n_paying,
       count(*) FILTER (book > 0 AND book < 1) AS n_below_book
FROM (
    SELECT listed_on, 'fund' AS kind, {parse_number_sql("dividend_yield")} AS paid, {parse_number_sql("pvp")} AS book
    FROM {latest_records_sql("fund_listings")}
    UNION ALL
    SELECT listed_on, 'stock', {parse_number_sql("dy")}, {parse_number_sql("pvp")} FROM {latest_records_sql("stock_listings")}
) GROUP BY listed_on, kind
"""
