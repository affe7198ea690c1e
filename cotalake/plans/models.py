"""Models trained on the fund history and the stock listings."""

from pyspark.sql import DataFrame, SparkSession

from cotalake.analytics.similarity import build_fund_profiles
from cotalake.models.anomalies import score_anomalies
from cotalake.models.clusters import cluster_funds
from cotalake.models.components import compute_ratio_pca
from cotalake.models.fair_value import estimate_fair_price_to_book
from cotalake.models.forecasts import backtest_liquidity, forecast_prices
from cotalake.models.sector_classifier import predict_sectors
from cotalake.plans.inputs import load_fund_history, load_fund_prices, load
from cotalake.plans.sql_parts import RETURNS_CTE


def fund_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the funds into eight clusters by their metrics, regardless of declared sector."""
    return cluster_funds(build_fund_profiles(load_fund_history(spark, data_dir)))


def predict_fund_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on fund metrics and predict the sector where it is blank."""
    return predict_sectors(load_fund_history(spark, data_dir))


def fair_pvp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's fair price-to-book from its metrics, and its premium to that value."""
    return estimate_fair_price_to_book(load_fund_history(spark, data_dir))


def fund_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a first-order autoregression per fund and forecast its next price."""
    return forecast_prices(load_fund_prices(spark, data_dir))


PRICE_FORECAST_SQL = f"""
WITH {RETURNS_CTE},
fitted AS (
    SELECT papel, count(*) AS n_pairs, max(dt) AS last_dt, arg_max(price, dt) AS last_price,
           max(previous_price) - min(previous_price) >= 1e-6 AS moved,
           CASE WHEN moved THEN regr_slope(price, previous_price) ELSE 1 END AS slope,
           CASE WHEN moved THEN regr_intercept(price, previous_price) ELSE 0 END AS intercept
    FROM returns GROUP BY papel HAVING count(*) >= 20)
SELECT * EXCLUDE (moved), intercept + slope * last_price AS forecast FROM fitted
"""


def liquidity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single model of next-day fund liquidity and backtest it on the latest 20 days."""
    return backtest_liquidity(load_fund_history(spark, data_dir))


def stock_ratio_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of eight stock ratios."""
    return compute_ratio_pca(load(spark, data_dir, "stock_listings"))


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per fund and date to catch errors that rule-based checks miss."""
    return score_anomalies(load_fund_history(spark, data_dir))
