"""Data quality checks and reconciliations for the raw history and other inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.analytics.prices import RATIO_DECIMALS, compute_daily_prices
from cotalake.checkpoints import materialize
from cotalake.functions.numbers import (
    grouped_percent,
    lenient_number,
    strict_number,
    ungrouped_percent,
)
from cotalake.functions.object_keys import extract_partition_date
from cotalake.operators.calendar import partition_filter, list_partition_values
from cotalake.operators.joins import lookup_join
from cotalake.operators.notifications import extract_notified_files
from cotalake.operators.price_bars import BAR_KEY, DEDUP_ORDER, PRICES
from cotalake.operators.snapshots import (
    deduplicate_snapshots,
    parse_dates,
    drop_null_keys,
    filter_valid_snapshots,
)
from cotalake.schemas import FUNDS, STOCKS

PRICE_MATCH_TOLERANCE = 0.01
_FRIDAY = 4


def compute_daily_quality_metrics(raw: DataFrame) -> DataFrame:
    """Count daily rows, duplicates, null keys, bad prices and late loads (0 on missing weekdays)."""
    n_copies = F.col("n_copies")
    delay_days = F.datediff("data_ingestao", "dt")
    count_exprs = {
        "n_rows": F.sum(n_copies),
        "n_tickers": F.count_distinct("papel"),
        "n_copies": F.sum(n_copies - 1),
        "n_missing_key": F.sum(
            F.when(F.isnull("papel") | F.isnull("segmento"), n_copies)
        ),
        "n_bad_price": F.sum(F.when(F.zeroifnull("cotacao") <= 0, n_copies)),
        "n_late": F.sum(F.when(delay_days > 0, n_copies)),
    }
    daily_metrics = materialize(
        parse_dates(deduplicate_snapshots(raw), ["dt", "data_ingestao"])
        .where(F.col("dt").isNotNull())
        .groupBy("dt")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(F.when(delay_days > 0, delay_days)).alias("max_delay_days"),
        )
    )
    weekdays = (
        daily_metrics.agg(F.sequence(F.min("dt"), F.max("dt")).alias("days"))
        .select(F.explode("days").alias("dt"))
        .where(F.weekday("dt") <= _FRIDAY)
    )
    return daily_metrics.join(weekdays, "dt", "full").fillna(
        0, subset=list(count_exprs)
    )


def reconcile_arrivals_with_history(
    notifications: DataFrame, raw: DataFrame
) -> DataFrame:
    """Count distinct notified files and stored rows per day, and flag days that lack either."""
    file_counts = (
        extract_notified_files(notifications)
        .select("bucket", "object_key")
        .distinct()
        .groupBy(extract_partition_date(F.col("object_key")).alias("dt"))
        .agg(F.count("*").alias("n_files"))
    )
    row_counts = parse_dates(
        raw.groupBy("dt").agg(F.count("*").alias("n_rows")), ["dt"]
    )
    status = (
        F.when(F.col("n_rows") == 0, "not_stored")
        .when(F.col("n_files") == 0, "not_announced")
        .otherwise("ok")
    )
    daily_counts = file_counts.join(row_counts, "dt", "full").where(
        F.col("dt").isNotNull()
    )
    return daily_counts.fillna(0).withColumn("status", status)


def reconcile_listings_with_history(listings: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare each listed fund price with the historical price for the same ticker and day."""
    # Prune history partitions to the dates present in the listings.
    pruned_raw = raw.where(
        partition_filter("dt", list_partition_values(listings, "listed_on"))
    )
    history = compute_daily_prices(filter_valid_snapshots(pruned_raw)).toDF(
        "papel", "listed_on", "raw_price"
    )
    listed_prices = listings.select(
        "file_id",
        "line_no",
        "listed_on",
        "papel",
        lenient_number(F.col("cotacao")).alias("listed_price"),
    )
    relative_error = F.abs(F.col("listed_price") - F.col("raw_price")) / F.col(
        "raw_price"
    )
    status = (
        F.when(F.isnull("listed_price"), "no_price")
        .when(F.isnull("raw_price"), "not_in_raw")
        .when(F.round(relative_error, RATIO_DECIMALS) <= PRICE_MATCH_TOLERANCE, "match")
        .otherwise("differs")
    )
    joined = lookup_join(
        listed_prices, history, ["papel", "listed_on"], ["file_id", "line_no"]
    )
    return joined.withColumn("status", status)


def compute_feed_quality_metrics(feed: DataFrame) -> DataFrame:
    """Count a price feed's rows, bars and bars with quality issues per trading day.

    A bar counts as corrected if it has more than one distinct version. It is implausible if its
    final version has a non-positive price or a price outside the day's low-high range.
    """
    version = F.struct(*DEDUP_ORDER)
    bars = (
        drop_null_keys(feed, BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(version).alias("first"),
            F.max(version).alias("bar"),
        )
    )
    price_cols = [f"bar.{price_type}_price" for price_type in PRICES]
    min_price = F.least(*price_cols)
    max_price = F.greatest(*price_cols)
    is_out_of_range = (min_price < F.col("bar.low_price")) | (
        max_price > F.col("bar.high_price")
    )
    return bars.groupBy("trade_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_bars"),
        F.count_if(F.col("first") != F.col("bar")).alias("n_corrected"),
        F.count_if(F.isnull("bar.close_price")).alias("n_without_close"),
        F.count_if((min_price <= 0) | is_out_of_range).alias("n_implausible"),
    )


def profile_number_formats(
    fund_listings: DataFrame, stock_listings: DataFrame
) -> DataFrame:
    """Count each distinct string in the measure columns and parse it with every number parser."""
    fund_cells, stock_cells = (
        df.select(F.explode(F.array(*listing_spec.measures)).alias("cell_text"))
        for df, listing_spec in ((fund_listings, FUNDS), (stock_listings, STOCKS))
    )
    text = F.col("cell_text")
    return (
        fund_cells.union(stock_cells)
        .where(text.isNotNull())
        .groupBy(text)
        .agg(F.count("*").alias("n_cells"))
        .withColumns(
            {
                "lenient_value": lenient_number(text),
                "strict_value": strict_number(text),
                "stock_fraction": grouped_percent(text),
                "fund_fraction": ungrouped_percent(text),
            }
        )
    )
