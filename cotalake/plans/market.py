"""Cross-fund queries: top movers, sector metrics, approximate aggregates and similarity."""

from pyspark.sql import DataFrame, SparkSession

from cotalake.analytics import market, similarity, sketches
from cotalake.jobs.derived_tables import run_ticker_sketches
from cotalake.plans.inputs import load_fund_history, load_fund_prices, table_path
from cotalake.plans.sql_parts import RETURNS_CTE, USABLE_CTE
from cotalake.plans.workspace import Workspace
from cotalake.sources.catalog import read_table

_SECTOR_RETURNS_CTE = f"""{RETURNS_CTE},
sector_returns AS (
    SELECT segmento, dt, count(*) AS n_funds, median(daily_return) AS sector_return
    FROM returns JOIN (SELECT DISTINCT papel, dt, segmento FROM usable) USING (papel, dt)
    GROUP BY segmento, dt)"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers among the funds."""
    return market.get_top_movers(load_fund_prices(spark, data_dir))


TOP_MOVERS_SQL = f"""
WITH {RETURNS_CTE}
SELECT dt, CASE WHEN daily_return > 0 THEN 'gain' ELSE 'loss' END AS side,
       row_number() OVER (
           PARTITION BY dt, side ORDER BY abs(round(daily_return, 9)) DESC, papel)::INT AS place,
       papel, price, daily_return
FROM returns WHERE round(daily_return, 9) <> 0 QUALIFY place <= 10
"""


def fund_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta of each fund's daily returns against the overall fund market."""
    return market.compute_market_beta(load_fund_prices(spark, data_dir))


MARKET_BETA_SQL = f"""
WITH {RETURNS_CTE}
SELECT papel, count(*) AS n_returns,
       CASE WHEN max(market) - min(market) >= 1e-9
            THEN regr_slope(daily_return, market) END AS beta,
       avg(daily_return) - beta * avg(market) AS alpha
FROM returns JOIN (SELECT dt, median(daily_return) AS market FROM returns GROUP BY dt) USING (dt)
GROUP BY papel HAVING count(*) >= 20
"""


def sector_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sector and market totals and value-weighted yield without double counting."""
    return market.compute_sector_rollup(load_fund_history(spark, data_dir))


SECTOR_ROLLUP_SQL = f"""
WITH {USABLE_CTE},
entries AS (
    SELECT dt, papel, segmento, avg(valor_de_mercado) AS worth, avg(liquidez) AS traded,
           avg(dividend_yield) AS paid
    FROM usable GROUP BY dt, papel, segmento)
SELECT dt, CASE grouping(segmento) WHEN 1 THEN 'market' ELSE 'sector' END AS scope, segmento,
       count(DISTINCT papel) AS n_funds, sum(worth) AS market_value, sum(traded) AS liquidity,
       sum(paid * worth) FILTER (worth > 0)
       / sum(worth) FILTER (worth > 0 AND paid IS NOT NULL) AS weighted_yield
FROM entries GROUP BY GROUPING SETS ((dt, segmento), (dt))
"""


def sector_yield_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five traded funds by dividend yield for each sector and month."""
    return market.rank_funds_by_yield(load_fund_history(spark, data_dir))


YIELD_RANKING_SQL = f"""
WITH {USABLE_CTE},
qualified AS (
    SELECT date_trunc('month', dt)::DATE AS month_start, segmento, papel,
           avg(dividend_yield) AS mean_yield, avg(pvp) AS mean_pvp, avg(liquidez) AS mean_liquidity
    FROM usable GROUP BY 1, 2, 3 HAVING mean_yield IS NOT NULL AND mean_liquidity > 0)
SELECT month_start, segmento,
       row_number() OVER (sector ORDER BY round(mean_yield, 9) DESC, papel)::INT AS place,
       papel, mean_yield, mean_pvp, mean_liquidity, count(*) OVER sector AS n_qualified
FROM qualified WINDOW sector AS (PARTITION BY month_start, segmento) QUALIFY place <= 5
"""


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per sector, compounding median returns for robustness to outliers."""
    return market.compute_sector_index(load_fund_history(spark, data_dir))


SECTOR_INDEX_SQL = f"""
WITH {_SECTOR_RETURNS_CTE}
SELECT *, 100 * product(1 + sector_return) OVER (PARTITION BY segmento ORDER BY dt) AS index_level
FROM sector_returns
"""


def sector_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily sector returns."""
    return market.compute_sector_correlations(load_fund_history(spark, data_dir))


SECTOR_CORRELATIONS_SQL = f"""
WITH {_SECTOR_RETURNS_CTE}
SELECT segmento_a, segmento_b, count(*) AS n_days,
       CASE WHEN least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN corr(x, y) END AS correlation
FROM (SELECT segmento AS segmento_a, dt, sector_return AS x FROM sector_returns)
JOIN (SELECT segmento AS segmento_b, dt, sector_return AS y FROM sector_returns) USING (dt)
WHERE segmento_a < segmento_b GROUP BY segmento_a, segmento_b HAVING count(*) >= 20
"""


def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of yield, price-to-book and liquidity for each sector."""
    return sketches.estimate_sector_quantiles(load_fund_history(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct fund count per sector and month from stored daily sketches."""
    workspace = Workspace(spark)
    raw_path = table_path(data_dir, "fund_snapshots")
    table = run_ticker_sketches(
        spark, raw_path, workspace.database, workspace.folder("sketches")
    )
    return sketches.estimate_active_tickers(read_table(spark, table))


def approx_frequent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 1% of a month's rows and so inflate its totals."""
    return sketches.find_frequent_tickers(load_fund_history(spark, data_dir))


def correlated_fund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund pairs, across all sectors, with a daily return correlation of at least 0.9."""
    return similarity.find_correlated_pairs(load_fund_prices(spark, data_dir))


def comoving_fund_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funds linked by correlation, directly or transitively, as a single risk exposure."""
    return similarity.find_comoving_groups(load_fund_prices(spark, data_dir))


def nearest_fund_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's five nearest neighbors by yield, valuation, cap rate and vacancy."""
    return similarity.find_nearest_peers(
        similarity.build_fund_profiles(load_fund_history(spark, data_dir))
    )
