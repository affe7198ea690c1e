"""Streaming jobs over raw snapshots: the daily summary and price alerts, updated for late data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotalake.analytics.prices import ALERT_THRESHOLD, is_alert, with_returns
from cotalake.operators.joins import broadcast_if_small
from cotalake.operators.refined import build_daily_summary, merge_summaries
from cotalake.operators.snapshots import filter_valid_snapshots
from cotalake.operators.windows import series_window
from cotalake.schemas import DATE, DOUBLE, LONG, RAW_SCHEMA, STRING, build_schema
from cotalake.sources.merged_table import MergedTable
from cotalake.streaming.folders import WatchedFolder

# Nearly every fund has its previous price within this many days. Older days are searched only for
# the remaining funds, to avoid shuffling the full history in each batch.
LOOKBACK_DAYS = 7

# ``batch`` is the last batch that changed a daily total. It determines which alerts to recompute.
_TOTALS_SCHEMA = build_schema(
    papel=STRING, dt=DATE, total=DOUBLE, quotes=LONG, batch=STRING
)
_ALERT_SCHEMA = build_schema(
    papel=STRING,
    dt=DATE,
    previous_dt=DATE,
    price=DOUBLE,
    previous_price=DOUBLE,
    daily_return=DOUBLE,
    month=DATE,
)


def start_summary(
    spark: SparkSession, inbox: WatchedFolder, output_folder: str
) -> StreamingQuery:
    """Update the daily summary by aggregating each batch and merging it into the affected days."""
    summary = _summary_table(spark, output_folder)

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        summary.merge(
            batch_id,
            build_daily_summary(filter_valid_snapshots(batch_df), mergeable=True),
            merge_summaries,
        )

    return inbox.merge_into(output_folder, inbox.read(spark, RAW_SCHEMA), merge_batch)


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current summary, dropping the count columns used only for merging."""
    summary = _summary_table(spark, folder).read()
    return summary.drop(*(name for name in summary.columns if name.startswith("n_")))


def start_alerts(
    spark: SparkSession,
    inbox: WatchedFolder,
    output_folder: str,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of the days on which a fund's price moved by at least ``threshold``.

    Each batch adds to the stored daily price totals. A changed total can insert, update or delete
    the alerts for that day and the fund's next priced day, so only those are recomputed.
    """
    totals = MergedTable(spark, f"{output_folder}/_state/totals", _TOTALS_SCHEMA, "dt")
    alerts = _alerts_table(spark, output_folder)

    def replace_alerts(stored: DataFrame, affected_returns: DataFrame) -> DataFrame:
        unchanged_df = stored.join(affected_returns, ["papel", "dt"], "left_anti")
        return unchanged_df.unionByName(affected_returns.where(is_alert(threshold)))

    def merge_batch(quotes: DataFrame, batch_id: str) -> None:
        first_day = quotes.agg(F.min("dt")).first()[0]
        if first_day is None:
            return
        batch_totals = quotes.groupBy("papel", "dt").agg(
            F.sum("cotacao").alias("more"), F.count("*").alias("n_more")
        )
        totals.merge(
            batch_id, batch_totals, lambda old, new: _merge_totals(old, new, batch_id)
        )
        alerts.merge(
            batch_id,
            _get_affected_returns(totals.read(), batch_id, first_day),
            replace_alerts,
        )

    snapshots = filter_valid_snapshots(inbox.read(spark, RAW_SCHEMA))
    quotes = snapshots.where(F.col("cotacao") > 0).select("papel", "dt", "cotacao")
    return inbox.merge_into(output_folder, quotes, merge_batch)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current price alerts."""
    return _alerts_table(spark, folder).read().drop("month")


def _summary_table(spark: SparkSession, folder: str) -> MergedTable:
    empty_df = filter_valid_snapshots(spark.createDataFrame([], RAW_SCHEMA))
    return MergedTable(
        spark, folder, build_daily_summary(empty_df, mergeable=True).schema, "dt"
    )


def _alerts_table(spark: SparkSession, folder: str) -> MergedTable:
    # Alerts are rare, so daily partitions would produce many small files.
    return MergedTable(spark, folder, _ALERT_SCHEMA, "month")


def _merge_totals(stored: DataFrame, added: DataFrame, batch_id: str) -> DataFrame:
    return stored.join(added, ["papel", "dt"], "full").select(
        "papel",
        "dt",
        (F.zeroifnull("total") + F.zeroifnull("more")).alias("total"),
        (F.zeroifnull("quotes") + F.zeroifnull("n_more")).alias("quotes"),
        F.when(F.isnull("more"), F.col("batch")).otherwise(batch_id).alias("batch"),
    )


def _get_affected_returns(
    totals: DataFrame, batch_id: str, first_day: date
) -> DataFrame:
    """Compute the returns whose current or previous price was changed by a batch.

    ``first_day`` is the earliest date in that batch.
    """
    prices = totals.select(
        "papel",
        "dt",
        (F.col("total") / F.col("quotes")).alias("price"),
        (F.col("batch") == batch_id).alias("changed"),
    )
    is_recent = F.col("dt") >= F.date_sub(F.lit(first_day), LOOKBACK_DAYS)
    recent_prices = prices.where(is_recent)
    earliest_per_fund = recent_prices.groupBy("papel").agg(
        F.min_by("changed", "dt").alias("changed")
    )
    new_or_resumed_funds = broadcast_if_small(
        earliest_per_fund.where("changed").select("papel")
    )
    older_prices = prices.where(~is_recent).join(
        new_or_resumed_funds, "papel", "left_semi"
    )
    return (
        with_returns(recent_prices.unionByName(older_prices))
        .withColumn(
            "affected", F.col("changed") | F.lag("changed").over(series_window())
        )
        .where("affected")
        .withColumn("month", F.trunc("dt", "month"))
        .select(_ALERT_SCHEMA.names)
    )
