"""Cross-sectional fund analytics: by day, by sector and against the whole market.

A day or sector can contain any number of funds, so neither is ever collected into a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotalake.analytics.prices import (
    RATIO_DECIMALS,
    compute_daily_returns,
    positive_price,
)
from cotalake.checkpoints import materialize
from cotalake.functions.dates import month_start
from cotalake.operators.correlation import (
    CONSTANT_RANGE_TOLERANCE,
    PairSearch,
    collect_series,
)
from cotalake.operators.ranking import exact_median, top_n_per_group
from cotalake.operators.windows import series_window, cumulative_frame
from cotalake.schemas import SNAPSHOT_KEY

INDEX_BASE = 100


def get_top_movers(prices: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` gainers and top ``n`` losers, with ties broken by ticker."""
    rounded_return = F.col("move")
    movers = (
        compute_daily_returns(prices)
        .withColumn("move", F.round("daily_return", RATIO_DECIMALS))
        .where(rounded_return != 0)
        .withColumn("side", F.when(rounded_return > 0, "gain").otherwise("loss"))
    )
    top_movers = top_n_per_group(
        movers, ["dt", "side"], [F.abs(rounded_return).desc(), "papel"], n
    )
    return top_movers.select("dt", "side", "place", "papel", "price", "daily_return")


def compute_market_beta(prices: DataFrame, min_returns: int = 20) -> DataFrame:
    """Regress each fund's returns on the market return, defined as the daily median return."""
    returns = materialize(
        compute_daily_returns(prices).select("papel", "dt", "daily_return")
    )
    market_returns = exact_median(returns, ["dt"], "daily_return", spread_by="papel")
    has_variance = F.max("median") - F.min("median") >= CONSTANT_RANGE_TOLERANCE
    return (
        # Market returns are safe to broadcast: one narrow row per calendar day.
        returns.join(F.broadcast(market_returns), "dt")
        .groupBy("papel")
        .agg(
            F.count("*").alias("n_returns"),
            F.when(has_variance, F.regr_slope("daily_return", "median")).alias("beta"),
            F.when(has_variance, F.regr_intercept("daily_return", "median")).alias(
                "alpha"
            ),
        )
        .where(F.col("n_returns") >= min_returns)
    )


def compute_sector_rollup(snapshots: DataFrame) -> DataFrame:
    """Compute daily sector and market totals, with the yield weighted by market value.

    Snapshots are first averaged per fund, day and sector, so repeated scrapes don't inflate totals.
    """
    daily_metrics = snapshots.groupBy(*SNAPSHOT_KEY).agg(
        F.avg("valor_de_mercado").alias("value"),
        F.avg("liquidez").alias("liquidity"),
        F.avg("dividend_yield").alias("yield"),
    )
    # A fund listed in two sectors counts in both, but only once in the market's fund count.
    is_first = (
        F.row_number().over(Window.partitionBy("dt", "papel").orderBy("segmento")) == 1
    )
    weight = F.when(F.col("yield").isNotNull() & (F.col("value") > 0), F.col("value"))
    is_market = F.grouping("segmento") == 1
    return (
        daily_metrics.withColumn("is_first", is_first)
        .groupingSets([["dt", "segmento"], ["dt"]], "dt", "segmento")
        .agg(
            F.when(is_market, "market").otherwise("sector").alias("scope"),
            F.when(is_market, F.count_if("is_first"))
            .otherwise(F.count("*"))
            .alias("n_funds"),
            F.sum("value").alias("market_value"),
            F.sum("liquidity").alias("liquidity"),
            (F.sum(F.col("yield") * weight) / F.sum(weight)).alias("weighted_yield"),
        )
        .select(
            "dt",
            "scope",
            "segmento",
            "n_funds",
            "market_value",
            "liquidity",
            "weighted_yield",
        )
    )


def rank_funds_by_yield(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` traded funds by mean dividend yield for each month and sector."""
    group_cols = ["month_start", "segmento"]
    qualified = materialize(
        snapshots.groupBy(month_start("dt"), "segmento", "papel")
        .agg(
            F.avg("dividend_yield").alias("mean_yield"),
            F.avg("pvp").alias("mean_pvp"),
            F.avg("liquidez").alias("mean_liquidity"),
        )
        .where(F.col("mean_yield").isNotNull() & (F.col("mean_liquidity") > 0))
    )
    top_funds = top_n_per_group(
        qualified,
        group_cols,
        [F.round("mean_yield", RATIO_DECIMALS).desc(), "papel"],
        n,
    )
    group_counts = qualified.groupBy(group_cols).agg(F.count("*").alias("n_qualified"))
    return top_funds.join(group_counts, group_cols).select(
        *group_cols,
        "place",
        "papel",
        "mean_yield",
        "mean_pvp",
        "mean_liquidity",
        "n_qualified"
    )


def compute_sector_returns(snapshots: DataFrame) -> DataFrame:
    """Compute the median fund return and its sample size, ``n_funds``, per sector and day."""
    daily_quotes = snapshots.groupBy(*SNAPSHOT_KEY).agg(
        F.sum(positive_price()).alias("total"),
        F.count(positive_price()).alias("quotes"),
    )
    # A fund has one price per day across sectors. Range frames give all its rows that same price.
    ticker_window = Window.partitionBy("papel").orderBy("day")
    same_day_frame = ticker_window.rangeBetween(Window.currentRow, Window.currentRow)
    prior_days_frame = ticker_window.rangeBetween(Window.unboundedPreceding, -1)
    returns = (
        daily_quotes.withColumn("day", F.unix_date("dt"))
        .withColumn(
            "price",
            F.try_divide(
                F.sum("total").over(same_day_frame),
                F.sum("quotes").over(same_day_frame),
            ),
        )
        .withColumn(
            "change",
            F.col("price") / F.last("price", ignorenulls=True).over(prior_days_frame)
            - 1,
        )
    )
    medians = exact_median(returns, ["segmento", "dt"], "change", spread_by="papel")
    return medians.withColumnsRenamed({"n": "n_funds", "median": "sector_return"})


def compute_sector_index(snapshots: DataFrame) -> DataFrame:
    """Compound sector returns into a base-100 ``index_level``."""
    growth = F.product(1 + F.col("sector_return")).over(
        cumulative_frame(series_window("segmento"))
    )
    return compute_sector_returns(snapshots).withColumn(
        "index_level", INDEX_BASE * growth
    )


def compute_sector_correlations(snapshots: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute return correlations for sector pairs with at least ``min_days`` overlapping days."""
    sector_series = collect_series(
        compute_sector_returns(snapshots), "segmento", "sector_return", min_days
    )
    pairs = PairSearch(sector_series).overlapping_pairs(min_days)
    return pairs.withColumnsRenamed({"a": "segmento_a", "b": "segmento_b"})
