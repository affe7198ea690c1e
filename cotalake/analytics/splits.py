"""Detect share splits from the price history and compute split-adjusted prices.

A split permanently divides the price by a simple ratio without changing the fund's market value.
This distinguishes it from a spike, which is temporary, and a crash, which also lowers market value.
Spikes are excluded from detection first, so they neither cause false positives nor mask a split.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cotalake.analytics.prices import positive_price
from cotalake.functions.arrays import sorted_median
from cotalake.operators.refined import MOVING_AVERAGE_ROWS
from cotalake.operators.windows import (
    change_from_previous,
    moving_average,
    period_extremes,
    series_window,
    cumulative_frame,
    unbounded_frame,
)

# The smallest split is 3-for-2. Ratios round to the nearest 0.5 below 3, and to an integer above.
MIN_SPLIT_RATIO = 1.5

# Tolerance for normal price movement around a split, as a log difference.
LOG_TOLERANCE = math.log(1.15)

# A price is steady (not a spike) if it is near the median of this many preceding or following rows.
SPIKE_WINDOW = 7

# Number of steady prices in the median on each side of a level shift. A majority must be present.
LEVEL_DAYS = 5

_MIN_LOG_STEP = math.log(MIN_SPLIT_RATIO) - LOG_TOLERANCE


def adjust_for_splits(snapshots: DataFrame) -> DataFrame:
    """Back-adjust each fund's daily prices for splits and recompute the affected indicators.

    Returns:
        One row per ``papel`` and priced ``dt``, with ``price``; ``steady``, false during a spike of
        up to four days; ``split_ratio``, new shares per old share on the first steady day after a
        split and null otherwise; ``adjustment``, the cumulative factor for all later splits; and
        ``adjusted_price`` with its moving average, change, high and low.
    """
    daily_prices = (
        snapshots.groupBy("papel", "dt")
        .agg(
            F.avg(positive_price()).alias("price"),
            F.avg(
                F.when(F.col("valor_de_mercado") > 0, F.col("valor_de_mercado"))
            ).alias("worth"),
        )
        .where(F.col("price").isNotNull())
    )
    ratio = F.coalesce("split_ratio", F.lit(1.0))
    adjustment = F.product(ratio).over(cumulative_frame(series_window())) / F.product(
        ratio
    ).over(unbounded_frame(series_window()))
    adjusted_high, adjusted_low = period_extremes("adjusted_price", series_window())
    return (
        _with_split_ratio(_with_steady_flag(daily_prices))
        .withColumn("adjustment", adjustment)
        .withColumn("adjusted_price", F.col("price") * F.col("adjustment"))
        .withColumns(
            {
                "adjusted_average": moving_average(
                    "adjusted_price", series_window(), MOVING_AVERAGE_ROWS
                ),
                "adjusted_change": change_from_previous(
                    "adjusted_price", series_window()
                ),
                "adjusted_high": adjusted_high,
                "adjusted_low": adjusted_low,
            }
        )
    )


def _rolling_log_median(
    col_name: str, window: WindowSpec, start: int, end: int, min_periods: int = 1
) -> Column:
    """Return the rolling median of a column's log, or null with under ``min_periods`` values."""
    values = F.sort_array(
        F.collect_list(F.log(col_name)).over(window.rowsBetween(start, end))
    )
    return F.when(F.size(values) >= min_periods, sorted_median(values))


def _with_steady_flag(daily_prices: DataFrame) -> DataFrame:
    log_medians = (
        _rolling_log_median("price", series_window(), *bounds)
        for bounds in ((-SPIKE_WINDOW, -1), (1, SPIKE_WINDOW))
    )
    min_deviation = F.least(*(F.abs(F.log("price") - median) for median in log_medians))
    return daily_prices.withColumn(
        "steady", F.zeroifnull(min_deviation) < _MIN_LOG_STEP
    )


def _with_split_ratio(daily_prices: DataFrame) -> DataFrame:
    steady_window = Window.partitionBy("papel", "steady").orderBy("dt")

    def compute_log_drop(col_name: str) -> Column:
        min_periods = LEVEL_DAYS // 2 + 1
        median_before = _rolling_log_median(
            col_name, steady_window, -LEVEL_DAYS, -1, min_periods
        )
        return median_before - _rolling_log_median(
            col_name, steady_window, 0, LEVEL_DAYS - 1, min_periods
        )

    log_changes = daily_prices.withColumns(
        {
            "step": F.when(
                F.col("steady"),
                F.log(F.lag("price").over(steady_window) / F.col("price")),
            ),
            "price_fall": compute_log_drop("price"),
            "worth_fall": F.zeroifnull(compute_log_drop("worth")),
        }
    )
    log_step, price_drop, market_value_drop = map(
        F.col, ("step", "price_fall", "worth_fall")
    )
    is_split_like = (F.abs(price_drop - log_step) <= LOG_TOLERANCE) & (
        F.abs(market_value_drop) <= LOG_TOLERANCE
    )

    # The price drop, net of the change in market value, gives the change in share count.
    raw_ratio = F.exp(F.abs(price_drop - market_value_drop))
    rounded_ratio = F.when(raw_ratio < 3, F.round(raw_ratio * 2) / 2).otherwise(
        F.round(raw_ratio)
    )
    ratio = F.when(log_step > 0, rounded_ratio).otherwise(1 / rounded_ratio)
    is_large_step = F.abs(log_step) >= _MIN_LOG_STEP
    split_ratio = F.when(
        is_large_step, F.when(is_split_like & (rounded_ratio >= MIN_SPLIT_RATIO), ratio)
    )
    return log_changes.select(
        "papel", "dt", "price", "steady", split_ratio.alias("split_ratio")
    )
