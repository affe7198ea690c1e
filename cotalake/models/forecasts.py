"""Next-day forecasts using a per-fund autoregressive price model and a pooled liquidity model."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotalake.analytics.prices import PRICE_TOLERANCE, compute_daily_returns
from cotalake.checkpoints import materialize
from cotalake.operators.calendar import partition_filter, list_partition_values
from cotalake.operators.moments import compute_moments, weighted_sum
from cotalake.operators.windows import series_window

logger = logging.getLogger(__name__)

MIN_PRIOR_OBSERVATIONS = 7

# Each feature is the mean of this many prior observations, minus the previous observation.
_LOOKBACK_WINDOWS = {
    "short": 3,
    "week": MIN_PRIOR_OBSERVATIONS,
    "ever": -Window.unboundedPreceding,
}


def forecast_prices(prices: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Fit an AR(1) price model per fund and forecast the next price.

    A fund with a constant price is forecast to remain unchanged.
    """
    price_varies = F.max("previous_price") - F.min("previous_price") >= PRICE_TOLERANCE
    slope = F.when(price_varies, F.regr_slope("price", "previous_price")).otherwise(1.0)
    intercept = F.when(
        price_varies, F.regr_intercept("price", "previous_price")
    ).otherwise(0.0)
    return (
        compute_daily_returns(prices)
        .groupBy("papel")
        .agg(
            F.count("*").alias("n_pairs"),
            F.max("dt").alias("last_dt"),
            F.max_by("price", "dt").alias("last_price"),
            slope.alias("slope"),
            intercept.alias("intercept"),
        )
        .where(F.col("n_pairs") >= min_pairs)
        .withColumn(
            "forecast", F.col("intercept") + F.col("slope") * F.col("last_price")
        )
    )


def backtest_liquidity(snapshots: DataFrame, test_days: int = 20) -> DataFrame:
    """Forecast each fund's log liquidity over the last ``test_days``, training on earlier days.

    Liquidity is noisy and mean-reverting, so the change from the ``previous`` level is regressed on
    that level's deviation from the fund's recent and long-run means. Logs the RMSE of the model and
    of a naive baseline that repeats the previous level.
    """
    features = materialize(_build_liquidity_features(snapshots))
    is_test = partition_filter("dt", list_partition_values(features, "dt")[-test_days:])
    features = features.where(F.col("n_earlier") >= MIN_PRIOR_OBSERVATIONS)

    moments = compute_moments(features.where(~is_test), [*_LOOKBACK_WINDOWS, "change"])
    slopes = moments.slopes()
    drift = float(moments.mean[-1] - slopes @ moments.mean[:-1])
    predicted_change = drift + weighted_sum(
        [F.col(name) for name in _LOOKBACK_WINDOWS], slopes
    )
    forecast = F.greatest(F.col("previous") + predicted_change, F.lit(0.0))
    result = features.where(is_test).select(
        "papel", "dt", "actual", "previous", forecast.alias("forecast")
    )
    logger.info(
        "liquidity RMSE: model %s, previous level %s", *compute_forecast_rmse(result)
    )
    return result


def compute_forecast_rmse(backtest: DataFrame) -> tuple[float | None, float | None]:
    """Return the RMSE of the forecast and of the naive previous-level baseline."""
    mse_exprs = (
        F.avg((F.col(name) - F.col("actual")) ** 2) for name in ("forecast", "previous")
    )
    return tuple(backtest.agg(*map(F.sqrt, mse_exprs)).first())


def _build_liquidity_features(snapshots: DataFrame) -> DataFrame:
    log_liquidity = (
        snapshots.where(F.col("liquidez") >= 0)
        .groupBy("papel", "dt")
        .agg(F.log1p(F.avg("liquidez")).alias("actual"))
    )
    previous = F.lag("actual").over(series_window())
    return log_liquidity.withColumns(
        {
            "previous": previous,
            "n_earlier": F.row_number().over(series_window()) - 1,
            "change": F.col("actual") - previous,
            **{
                name: F.avg("actual").over(series_window().rowsBetween(-lookback, -1))
                - previous
                for name, lookback in _LOOKBACK_WINDOWS.items()
            },
        }
    )
