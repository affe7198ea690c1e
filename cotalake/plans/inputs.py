"""Input tables for the named queries, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from cotalake.analytics.prices import compute_daily_prices
from cotalake.operators.snapshots import filter_valid_snapshots
from cotalake.plans.workspace import Workspace
from cotalake.schemas import (
    DATE,
    DOUBLE,
    INT,
    LISTINGS,
    LONG,
    NOTIFICATION_SCHEMA,
    PAGE_SCHEMA,
    RAW_SCHEMA,
    STRING,
    TIMESTAMP,
    Listing,
    build_schema,
)
from cotalake.sources.raw_history import append_snapshot

TABLE_SCHEMAS = {
    "fund_snapshots": RAW_SCHEMA,
    "fund_pages": PAGE_SCHEMA,
    "stock_pages": PAGE_SCHEMA,
    **{
        f"{kind}_listings": build_schema(
            file_id=LONG,
            line_no=INT,
            listed_on=DATE,
            **dict.fromkeys(listing.columns, STRING),
        )
        for kind, listing in LISTINGS.items()
    },
    "listing_files": build_schema(
        file_id=LONG, kind=STRING, listed_on=DATE, csv_text=STRING
    ),
    "arrival_notifications": NOTIFICATION_SCHEMA,
    "price_bars": build_schema(
        papel=STRING,
        trade_date=DATE,
        close_price=DOUBLE,
        high_price=DOUBLE,
        low_price=DOUBLE,
        open_price=DOUBLE,
        volume=LONG,
        data_processamento=TIMESTAMP,
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_pages(spark: SparkSession, data_dir: str, listing: Listing) -> DataFrame:
    """Load the stored pages for a listing type."""
    return load(spark, data_dir, f"{listing.kind}_pages")


def load_listing_records(
    spark: SparkSession, data_dir: str, listing: Listing
) -> DataFrame:
    """Load the unparsed records for a listing type."""
    return load(spark, data_dir, f"{listing.kind}_listings")


def load_fund_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid fund snapshots with typed columns."""
    return filter_valid_snapshots(load(spark, data_dir, "fund_snapshots"))


def load_fund_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each fund's daily prices, omitting dates without a price."""
    return compute_daily_prices(load_fund_history(spark, data_dir))


def write_raw_history(spark: SparkSession, data_dir: str, workspace: Workspace) -> str:
    """Write the snapshot table as a date-partitioned raw history and return its path."""
    raw_dir = workspace.folder("raw")
    append_snapshot(load(spark, data_dir, "fund_snapshots"), raw_dir)
    return raw_dir
