"""Small catalog tables derived from the raw history so that queries can avoid a full scan."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cotalake.analytics.lifecycle import build_sector_periods
from cotalake.analytics.sketches import build_daily_ticker_sketches
from cotalake.operators.snapshots import filter_valid_snapshots
from cotalake.sources.catalog import Table, publish_days, publish_table
from cotalake.sources.files import validate_no_path_overlap
from cotalake.sources.raw_history import read_history


def run_sector_history(
    spark: SparkSession, raw_folder: str, database: str, output_folder: str
) -> Table:
    """Publish each fund's sector history as validity periods, overwriting the existing table."""
    validate_no_path_overlap(spark, raw_folder, output_folder)
    table = Table(database, "fund_sector_history", output_folder)
    publish_table(
        build_sector_periods(filter_valid_snapshots(read_history(spark, raw_folder))),
        table,
    )
    return table


def run_ticker_sketches(
    spark: SparkSession,
    raw_folder: str,
    database: str,
    output_folder: str,
    from_day: date | None = None,
) -> Table:
    """Publish ticker sketches per day and sector for distinct fund counts over any date range.

    If ``from_day`` is set, only partitions on or after that date are read and overwritten.
    """
    validate_no_path_overlap(spark, raw_folder, output_folder)
    table = Table(database, "ticker_sketches", output_folder, ("dt",))
    sketches = build_daily_ticker_sketches(
        filter_valid_snapshots(read_history(spark, raw_folder))
    )
    if from_day:
        publish_days(sketches.where(F.col("dt") >= from_day), table)
    else:
        publish_table(sketches, table)
    return table
