"""Analytics for stock listings and price bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.functions.text import MISSING_TEXTS, null_if_missing
from cotalake.operators.calendar import with_calendar
from cotalake.operators.cleaning import clean_numbers_lenient
from cotalake.operators.joins import as_of_join
from cotalake.operators.price_bars import deduplicate_bars
from cotalake.operators.ranking import exact_median, max_row_per_group, with_rank
from cotalake.operators.smoothing import with_macd
from cotalake.operators.windows import series_window

FUNDAMENTALS = ("pl", "pvp", "dy", "roe")


def get_latest_daily_records(listings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the latest record per ticker and scrape day, parsing ``measures`` leniently."""
    latest = max_row_per_group(listings, ["listed_on", "papel"], ["file_id", "line_no"])
    return clean_numbers_lenient(
        latest.select("listed_on", "papel", *measures), measures
    )


def find_listing_changes(listings: DataFrame) -> DataFrame:
    """Find tickers that ``entered`` or ``left`` the listings between consecutive scrape days."""
    ticker_days = listings.select(
        "listed_on", null_if_missing(F.col("papel")).alias("papel")
    ).distinct()
    ticker_window = series_window(order=["listed_on"])
    was_absent = (
        ~F.lag("listed_on").over(ticker_window).eqNullSafe(F.col("previous_day"))
    )
    will_be_absent = (
        ~F.lead("listed_on").over(ticker_window).eqNullSafe(F.col("next_day"))
    )
    changes = F.array(
        F.when(
            was_absent, _change_struct("entered", on="listed_on", since="previous_day")
        ),
        F.when(
            will_be_absent, _change_struct("left", on="next_day", since="listed_on")
        ),
    )
    return (
        with_calendar(ticker_days, "listed_on")
        .where(F.col("papel").isNotNull())
        .select(changes.alias("changes"))
        .select(F.inline(F.array_compact("changes")))
    )


def rank_stocks_by_value(listings: DataFrame) -> DataFrame:
    """Rank stocks on each scrape day by low EV/EBIT, by high ROIC, and by the sum of both ranks."""
    stocks = get_latest_daily_records(
        _drop_missing_tickers(listings), ["evebit", "roic"]
    )
    ranked = stocks.where((F.col("evebit") > 0) & F.col("roic").isNotNull())
    sort_keys = {
        "price_rank": F.col("evebit"),
        "quality_rank": -F.col("roic"),
        "overall_rank": F.col("price_rank") + F.col("quality_rank"),
    }
    for rank_col, sort_key in sort_keys.items():
        ranked = with_rank(ranked, ["listed_on"], sort_key, rank_col, spread_by="papel")
    return ranked


def compare_yields(fund_listings: DataFrame, stock_listings: DataFrame) -> DataFrame:
    """Compare funds and stocks daily: median yield and P/B, dividend payer and below-book counts."""
    group_cols = ["listed_on", "kind"]
    measures = ["dividend_yield", "pvp"]
    listings_by_kind = {
        "fund": fund_listings,
        "stock": stock_listings.withColumnRenamed("dy", measures[0]),
    }
    funds, stocks = (
        get_latest_daily_records(_drop_missing_tickers(df), measures).withColumn(
            "kind", F.lit(kind)
        )
        for kind, df in listings_by_kind.items()
    )
    tickers = materialize(funds.union(stocks))
    counts = tickers.groupBy(group_cols).agg(
        F.count("*").alias("n_tickers"),
        F.count_if(F.col("dividend_yield") > 0).alias("n_paying"),
        F.count_if((F.col("pvp") > 0) & (F.col("pvp") < 1)).alias("n_below_book"),
    )
    unpivoted = tickers.unpivot([*group_cols, "papel"], measures, "measure", "value")
    medians = (
        exact_median(unpivoted, [*group_cols, "measure"], "value", spread_by="papel")
        .groupBy(group_cols)
        .pivot("measure", measures)
        .agg(F.max("median"))
        .toDF(*group_cols, "median_yield", "median_pvp")
    )
    return counts.join(medians, group_cols, "left").select(
        *group_cols,
        "n_tickers",
        "median_yield",
        "median_pvp",
        "n_paying",
        "n_below_book"
    )


def join_bars_with_ratios(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """As-of join deduplicated closes to the latest valuation ratios on or before the trade date."""
    ratios = get_latest_daily_records(listings, FUNDAMENTALS)
    return as_of_join(
        _get_close_prices(feed), ratios, "papel", "trade_date", "listed_on"
    )


def compute_macd(feed: DataFrame) -> DataFrame:
    """Compute the standard MACD (12, 26, 9) over deduplicated close prices."""
    closes = _get_close_prices(feed).where(F.col("close_price").isNotNull())
    return with_macd(
        closes, "papel", "trade_date", "close_price", fast=12, slow=26, signal=9
    )


def _change_struct(change_type: str, on: str, since: str) -> Column:
    date_cols = F.col(on).alias("listed_on"), F.col(since).alias("previous_on")
    return F.struct(*date_cols, "papel", F.lit(change_type).alias("change"))


def _drop_missing_tickers(listings: DataFrame) -> DataFrame:
    return listings.where(~F.col("papel").isin(*MISSING_TEXTS))


def _get_close_prices(feed: DataFrame) -> DataFrame:
    return deduplicate_bars(feed).select("papel", "trade_date", "close_price")
