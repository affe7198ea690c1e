"""Per-fund queries over price, sector and ticker history."""

from pyspark.sql import DataFrame, SparkSession

from cotalake.analytics import lifecycle, prices
from cotalake.analytics.splits import adjust_for_splits
from cotalake.jobs.derived_tables import run_sector_history
from cotalake.plans.inputs import load_fund_history, load_fund_prices, table_path
from cotalake.plans.sql_parts import PRICES_CTE, USABLE_CTE
from cotalake.plans.workspace import Workspace
from cotalake.sources.catalog import read_table


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more unchanged prices, which suggest no trading or a stale source."""
    return prices.find_stale_price_runs(load_fund_prices(spark, data_dir))


STALE_PRICE_RUNS_SQL = f"""
WITH {PRICES_CTE},
numbered AS (
    SELECT *, max(dt) OVER (PARTITION BY papel) AS final_dt,
           row_number() OVER (PARTITION BY papel ORDER BY dt)
           - row_number() OVER (PARTITION BY papel, price ORDER BY dt) AS run
    FROM (SELECT papel, dt, round(price, 6) AS price FROM prices))
SELECT papel, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_days, price,
       max(dt) = max(final_dt) AS ongoing
FROM numbered GROUP BY papel, price, run HAVING count(*) >= 5
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated price spikes, such as those caused by a missing decimal separator."""
    return prices.find_price_spikes(load_fund_prices(spark, data_dir))


PRICE_SPIKES_SQL = f"""
WITH {PRICES_CTE}
SELECT *, median(price) OVER around AS local_median, price / local_median AS ratio
FROM prices
WINDOW around AS (PARTITION BY papel ORDER BY dt ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER around >= 3 AND (round(ratio, 9) >= 2 OR round(ratio, 9) <= 0.5)
"""


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect share splits and back-adjust prices, averages, changes, highs and lows."""
    return adjust_for_splits(load_fund_history(spark, data_dir))


def calendar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each fund's prices and compute a moving average over seven calendar days."""
    return prices.compute_calendar_moving_average(load_fund_prices(spark, data_dir))


CALENDAR_AVERAGE_SQL = f"""
WITH {PRICES_CTE},
calendar AS (
    SELECT papel, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS day
    FROM prices GROUP BY papel)
SELECT calendar.papel, day AS dt, price, (day - prices.dt)::INT AS age_days,
       avg(price) OVER (PARTITION BY calendar.papel ORDER BY day ROWS 6 PRECEDING) AS average_7d
FROM calendar ASOF JOIN prices ON calendar.papel = prices.papel AND day >= prices.dt
"""


def running_extremes_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily running high, low and drawdown without look-ahead bias."""
    return prices.compute_running_extremes(load_fund_prices(spark, data_dir))


RUNNING_EXTREMES_SQL = f"""
WITH {PRICES_CTE},
extremes AS (
    SELECT *, max(price) OVER past AS running_high, min(price) OVER past AS running_low
    FROM prices WINDOW past AS (PARTITION BY papel ORDER BY dt))
SELECT extremes.*, 1 - extremes.price / running_high AS drawdown,
       (extremes.dt - high.dt)::INT AS days_since_high
FROM extremes ASOF JOIN prices high
  ON high.papel = extremes.papel AND round(high.price, 6) = round(running_high, 6)
 AND extremes.dt >= high.dt
"""


def fund_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's total return, annualized volatility, maximum drawdown and tail loss."""
    return prices.compute_risk_and_return(load_fund_prices(spark, data_dir))


RISK_AND_RETURN_SQL = f"""
WITH {PRICES_CTE}
SELECT papel, count(*) AS n_prices, arg_max(price, dt) / arg_min(price, dt) - 1 AS total_return,
       stddev_samp(change) * sqrt(252) AS volatility, max(drawdown) AS max_drawdown,
       quantile_cont(change, 0.05) AS return_p05
FROM (
    SELECT *, price / lag(price) OVER past - 1 AS change,
           1 - price / max(price) OVER past AS drawdown
    FROM prices WINDOW past AS (PARTITION BY papel ORDER BY dt)
) GROUP BY papel
"""


def fund_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly OHLC bars for each fund, with month-over-month returns."""
    return prices.build_monthly_bars(load_fund_prices(spark, data_dir))


MONTHLY_BARS_SQL = f"""
WITH {PRICES_CTE},
bars AS (
    SELECT papel, date_trunc('month', dt)::DATE AS month_start, arg_min(price, dt) AS open,
           max(price) AS high, min(price) AS low, arg_max(price, dt) AS close, count(*) AS n_days
    FROM prices GROUP BY 1, 2)
SELECT bars.*, bars.close / earlier.close - 1 AS month_return
FROM bars LEFT JOIN bars earlier
  ON earlier.papel = bars.papel AND earlier.month_start + INTERVAL 1 MONTH = bars.month_start
"""


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a fund's price crosses its seven-period moving average."""
    return prices.find_moving_average_crossovers(load_fund_prices(spark, data_dir))


AVERAGE_CROSSINGS_SQL = f"""
WITH {PRICES_CTE},
averaged AS (
    SELECT *, avg(price) OVER week AS moving_average
    FROM prices WINDOW week AS (PARTITION BY papel ORDER BY dt ROWS 6 PRECEDING)
    QUALIFY count(*) OVER week = 7)
SELECT papel, dt, CASE WHEN price > moving_average THEN 'up' ELSE 'down' END AS direction,
       price, moving_average
FROM averaged WHERE abs(price - moving_average) > 1e-6
QUALIFY direction <> lag(direction) OVER (PARTITION BY papel ORDER BY dt)
"""


def fund_sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fund sector history as an SCD Type 2 table for point-in-time lookups."""
    workspace = Workspace(spark)
    raw_path = table_path(data_dir, "fund_snapshots")
    table = run_sector_history(
        spark, raw_path, workspace.database, workspace.folder("periods")
    )
    return read_table(spark, table)


SECTOR_PERIODS_SQL = f"""
WITH {USABLE_CTE},
daily AS (
    SELECT papel, dt, segmento FROM usable GROUP BY papel, dt, segmento
    QUALIFY row_number() OVER (PARTITION BY papel, dt ORDER BY count(*) DESC, segmento) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY papel ORDER BY dt)
              - row_number() OVER (PARTITION BY papel, segmento ORDER BY dt) AS run
    FROM daily)
SELECT papel, segmento, min(dt) AS valid_from,
       lead(min(dt)) OVER (PARTITION BY papel ORDER BY min(dt)) AS valid_to, count(*) AS n_days
FROM numbered GROUP BY papel, segmento, run
"""


def ticker_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each fund's history, which widen the time span of row-based indicators."""
    return lifecycle.find_coverage_gaps(load_fund_history(spark, data_dir))


COVERAGE_GAPS_SQL = f"""
WITH {USABLE_CTE},
steps AS (
    SELECT papel, dt AS seen, lead(dt) OVER (PARTITION BY papel ORDER BY dt) AS seen_again
    FROM (SELECT DISTINCT papel, dt FROM usable))
SELECT papel, min(dt) AS gap_start, max(dt) AS gap_end, count(*)::INT AS missing_days
FROM steps JOIN (SELECT DISTINCT dt FROM usable) ON dt > seen AND dt < seen_again
GROUP BY papel, seen
"""


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link funds across ticker changes so history can be queried by the current ticker."""
    return lifecycle.build_ticker_lineage(load_fund_history(spark, data_dir))


TICKER_LINEAGE_SQL = f"""
WITH RECURSIVE {USABLE_CTE},
spanned AS (
    SELECT *, min(dt) OVER ticker AS first_dt, max(dt) OVER ticker AS last_dt
    FROM usable WINDOW ticker AS (PARTITION BY papel)),
candidates AS (
    SELECT DISTINCT a.papel, b.papel AS next_papel
    FROM (SELECT * FROM spanned WHERE dt = last_dt AND aluguel_m2 > 0) a
    JOIN (SELECT * FROM spanned WHERE dt = first_dt) b
    USING (segmento, qtd_de_imoveis, aluguel_m2, vacancia_media)
    WHERE b.dt - a.dt BETWEEN 1 AND 7),
links AS (
    SELECT * FROM candidates
    QUALIFY count(*) OVER (PARTITION BY papel) = 1 AND count(*) OVER (PARTITION BY next_papel) = 1),
walk AS (
    SELECT DISTINCT papel, papel AS reached, 0 AS hops FROM usable
    UNION ALL
    SELECT walk.papel, next_papel, hops + 1 FROM walk JOIN links ON links.papel = reached)
SELECT papel, max(next_papel) AS next_papel, arg_max(reached, hops) AS current_papel,
       max(hops) AS hops
FROM walk LEFT JOIN links USING (papel) GROUP BY papel
"""


def stitched_fund_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build continuous prices and returns across ticker changes, keyed by the current ticker."""
    return lifecycle.build_continuous_prices(load_fund_history(spark, data_dir))


STITCHED_PRICES_SQL = f"""
WITH {PRICES_CTE}
SELECT current_papel AS papel, dt, prices.papel AS listed_as, price,
       price / lag(price) OVER (PARTITION BY current_papel ORDER BY dt) - 1 AS daily_return
FROM prices JOIN ({TICKER_LINEAGE_SQL}) USING (papel)
"""
