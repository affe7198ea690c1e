"""Load and register the external table of daily stock price bars."""

from pyspark.sql import SparkSession

from cotalake.checkpoints import materialize
from cotalake.operators.price_bars import PRICE_BAR_SCHEMA, build_price_bar_table
from cotalake.sources.catalog import Table, register_external_table
from cotalake.sources.files import StoragePath, validate_no_path_overlap
from cotalake.sources.parquet import overwrite_folder

TABLE_NAME = "price_bars"


def run_price_bars(
    spark: SparkSession, feed_path: str, database: str, output_folder: str
) -> Table:
    """Write a feed's corrected price bars as plain Parquet and register an external table.

    New bars are materialized before overwriting an existing table, so a corrupt feed leaves it
    intact.
    """
    validate_no_path_overlap(spark, feed_path, output_folder)
    table = Table(database, TABLE_NAME, output_folder)
    bars_df = build_price_bar_table(spark.read.parquet(feed_path))
    if StoragePath(spark, output_folder).child_names():
        bars_df = materialize(bars_df)
    overwrite_folder(bars_df, output_folder)
    register_external_table(spark, table, PRICE_BAR_SCHEMA)
    return table
