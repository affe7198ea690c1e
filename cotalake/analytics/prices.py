"""Per-fund price series and the metrics derived from them.

:func:`compute_daily_prices` reduces snapshots to one row per ticker and day with map-side
aggregation. The other transformations take that result and need one more shuffle, by ticker, which
is not skewed by how often a fund was scraped.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.functions.arrays import sorted_median
from cotalake.functions.dates import month_start
from cotalake.operators.windows import (
    moving_average,
    with_run_id,
    series_window,
    cumulative_frame,
)

TRADING_DAYS_PER_YEAR = 252
ALERT_THRESHOLD = 0.05

# Prices are averages, so compare them at these precisions to ignore floating-point error.
PRICE_DECIMALS = 6
RATIO_DECIMALS = 9
PRICE_TOLERANCE = 1e-6


def positive_price() -> Column:
    """Return the snapshot price, or null if it is missing or not positive."""
    return F.when(F.col("cotacao") > 0, F.col("cotacao"))


def compute_daily_prices(snapshots: DataFrame) -> DataFrame:
    """Average positive quotes into one ``price`` per ticker and day, omitting days with none."""
    valid_quotes = snapshots.where(F.col("cotacao") > 0)
    return valid_quotes.groupBy("papel", "dt").agg(F.avg("cotacao").alias("price"))


def with_returns(prices: DataFrame) -> DataFrame:
    """Add the previous date, previous price and ``daily_return`` (null on a ticker's first row)."""
    return prices.withColumns(
        {
            "previous_dt": F.lag("dt").over(series_window()),
            "previous_price": F.lag("price").over(series_window()),
        }
    ).withColumn("daily_return", F.col("price") / F.col("previous_price") - 1)


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Apply :func:`with_returns` and drop rows with no previous price."""
    return with_returns(prices).where(F.col("previous_price").isNotNull())


def is_alert(threshold: float = ALERT_THRESHOLD) -> Column:
    """Return whether the absolute daily return is at least ``threshold``."""
    return F.round(F.abs("daily_return"), RATIO_DECIMALS) >= threshold


def find_stale_price_runs(prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive observations with an unchanged price."""
    flagged_prices = prices.withColumns(
        {
            "price": F.round("price", PRICE_DECIMALS),
            "is_last": F.lead("dt").over(series_window()).isNull(),
        }
    )
    return (
        with_run_id(flagged_prices, "price", series_window())
        .groupBy("papel", "run")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").alias("n_days"),
            F.max("price").alias("price"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .where(F.col("n_days") >= min_days)
        .drop("run")
    )


def find_price_spikes(
    prices: DataFrame, factor: float = 2.0, half_window: int = 3
) -> DataFrame:
    """Find prices at least ``factor`` times above or below their centered rolling median.

    The median covers ``half_window`` prices on each side, so a lasting level shift is not a spike.
    """
    window_prices = F.array(
        *(
            F.lead("price", offset).over(series_window())
            for offset in range(-half_window, half_window + 1)
        )
    )
    ratio = F.round("ratio", RATIO_DECIMALS)
    return (
        prices.withColumn("around", window_prices)
        # Most windows have too narrow a price range to contain a spike, so skip their medians.
        .where(
            F.array_min("around") / F.array_max("around")
            <= 1 / factor + PRICE_TOLERANCE
        )
        .withColumn("around", F.sort_array(F.array_compact("around")))
        .where(F.size("around") >= 3)
        .withColumn("local_median", sorted_median(F.col("around")))
        .withColumn("ratio", F.col("price") / F.col("local_median"))
        .where((ratio >= factor) | (ratio <= 1 / factor))
        .drop("around")
    )


def compute_calendar_moving_average(prices: DataFrame) -> DataFrame:
    """Forward-fill prices over calendar days and add each price's age and 7-day moving average."""
    fill_end_date = F.coalesce(F.date_sub(F.lead("dt").over(series_window()), 1), "dt")
    return (
        prices.withColumn("days", F.sequence("dt", fill_end_date))
        .select("papel", "price", F.posexplode("days").alias("age_days", "dt"))
        .withColumn("average_7d", moving_average("price", series_window(), 7))
        .select("papel", "dt", "price", "age_days", "average_7d")
    )


def compute_running_extremes(prices: DataFrame) -> DataFrame:
    """Compute the running high, running low, drawdown and days since the high as of each day."""
    running_frame = cumulative_frame(series_window())
    is_at_high = F.round("price", PRICE_DECIMALS) == F.round(
        "running_high", PRICE_DECIMALS
    )
    return prices.withColumns(
        {
            "running_high": F.max("price").over(running_frame),
            "running_low": F.min("price").over(running_frame),
        }
    ).withColumns(
        {
            "drawdown": 1 - F.col("price") / F.col("running_high"),
            "days_since_high": F.datediff(
                "dt", F.max(F.when(is_at_high, F.col("dt"))).over(running_frame)
            ),
        }
    )


def compute_risk_and_return(prices: DataFrame) -> DataFrame:
    """Compute total return, annualized volatility, max drawdown and p5 daily return per ticker."""
    drawdown = 1 - F.col("price") / F.max("price").over(
        cumulative_frame(series_window())
    )
    return (
        with_returns(prices.withColumn("drawdown", drawdown))
        .groupBy("papel")
        .agg(
            F.count("*").alias("n_prices"),
            (F.max_by("price", "dt") / F.min_by("price", "dt") - 1).alias(
                "total_return"
            ),
            (F.stddev_samp("daily_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            F.max("drawdown").alias("max_drawdown"),
            F.percentile("daily_return", 0.05).alias("return_p05"),
        )
    )


def build_monthly_bars(prices: DataFrame) -> DataFrame:
    """Build monthly OHLC bars per ticker, with the month-over-month return (null after a gap)."""
    month_window = series_window(order=["month_start"])
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    previous_close = F.when(is_consecutive, F.lag("close").over(month_window))
    return (
        prices.repartition("papel")
        .groupBy("papel", month_start("dt"))
        .agg(
            F.min_by("price", "dt").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "dt").alias("close"),
            F.count("*").alias("n_days"),
        )
        .withColumn("month_return", F.col("close") / previous_close - 1)
    )


def find_moving_average_crossovers(prices: DataFrame, periods: int = 7) -> DataFrame:
    """Find the days on which a price crosses its moving average. Touching it is not a crossover."""
    deviation = F.col("price") - F.col("moving_average")
    direction = F.when(deviation > PRICE_TOLERANCE, "up").when(
        deviation < -PRICE_TOLERANCE, "down"
    )
    return (
        prices.withColumns(
            {
                "moving_average": moving_average("price", series_window(), periods),
                "period": F.row_number().over(series_window()),
            }
        )
        .withColumn("direction", direction)
        .where((F.col("period") >= periods) & F.col("direction").isNotNull())
        .withColumn("earlier", F.lag("direction").over(series_window()))
        .where(F.col("direction") != F.col("earlier"))
        .select("papel", "dt", "direction", "price", "moving_average")
    )
