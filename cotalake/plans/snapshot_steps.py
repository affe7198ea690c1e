"""Standalone queries for each transformation from raw snapshots to the refined tables.

Each query exposes the output of one step, which helps trace how a published metric was derived.
"""

from pyspark.sql import DataFrame, SparkSession

from cotalake.jobs.refine import RefinedTables, refine
from cotalake.jobs.refined_queries import read_all_rows
from cotalake.operators import refined, snapshots, windows
from cotalake.operators.inspection import latest_rows
from cotalake.plans.inputs import (
    TABLE_SCHEMAS,
    load_fund_history,
    load,
    write_raw_history,
    table_path,
)
from cotalake.plans.refined import TEMPORAL_INDICATORS_SQL
from cotalake.plans.sql_parts import TYPED_CTE, USABLE_CTE
from cotalake.plans.workspace import Workspace
from cotalake.schemas import SNAPSHOT_KEY
from cotalake.sources.catalog import (
    Table,
    publish_table,
    read_table,
    register_external_table,
)
from cotalake.sources.raw_history import (
    read_history,
    read_unfiled,
    register_history,
    write_snapshot,
)

_PRICE_COLUMN = "cotacao_media_dia"


def snapshots_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates and ingestion timestamps of all snapshots. Invalid values become null."""
    return snapshots.cast_snapshots(load(spark, data_dir, "fund_snapshots"))


SNAPSHOTS_WITH_DATES_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"


def keyed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed snapshots with a non-null ticker, sector and date."""
    return snapshots.drop_null_keys(snapshots_with_dates(spark, data_dir), SNAPSHOT_KEY)


KEYED_SNAPSHOTS_SQL = f"WITH {USABLE_CTE} SELECT * FROM usable"


def detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail table without publishing it."""
    return refined.build_fund_detail(load_fund_history(spark, data_dir))


def summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table without publishing it."""
    return refined.build_daily_summary(load_fund_history(spark, data_dir))


def series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price, market value and yield used to compute the indicators."""
    return refined.select_daily_series(summary_rows(spark, data_dir))


def indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the temporal table without publishing it."""
    return refined.temporal_indicators(series_rows(spark, data_dir))


def newest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 indicator rows, computed directly from the snapshots."""
    return latest_rows(indicator_rows(spark, data_dir))


def price_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily price with its seven-row moving average."""
    moving_avg = windows.moving_average(
        _PRICE_COLUMN, refined.ticker_window(), refined.MOVING_AVERAGE_ROWS
    )
    return _daily_price(spark, data_dir).withColumn(
        "media_movel_7d_cotacao", moving_avg
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily price with its change from the ticker's previous row."""
    price_change = windows.change_from_previous(_PRICE_COLUMN, refined.ticker_window())
    return _daily_price(spark, data_dir).withColumn(
        "diferenca_vs_dia_anterior", price_change
    )


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily price with the ticker's all-time high and low."""
    max_price, min_price = windows.period_extremes(
        _PRICE_COLUMN, refined.ticker_window()
    )
    return _daily_price(spark, data_dir).withColumns(
        {"cotacao_max_periodo": max_price, "cotacao_min_periodo": min_price}
    )


def ticker_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily price with the number of days since the ticker's first record."""
    age_days = windows.days_since_first("dt", refined.ticker_window())
    return _daily_price(spark, data_dir).withColumn(
        "dias_desde_primeiro_registro", age_days
    )


def _daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_rows(spark, data_dir).select(*SNAPSHOT_KEY, _PRICE_COLUMN)


def _indicator_sql(columns: str) -> str:
    return f"SELECT dt, papel, segmento, {_PRICE_COLUMN}, {columns} FROM ({TEMPORAL_INDICATORS_SQL})"


PRICE_AVERAGES_SQL = _indicator_sql("media_movel_7d_cotacao")
PRICE_CHANGES_SQL = _indicator_sql("diferenca_vs_dia_anterior")
PRICE_EXTREMES_SQL = _indicator_sql("cotacao_max_periodo, cotacao_min_periodo")
TICKER_AGES_SQL = _indicator_sql("dias_desde_primeiro_registro")


def stored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots to date partitions and read them back by path."""
    folder = Workspace(spark).folder("raw")
    write_snapshot(load(spark, data_dir, "fund_snapshots"), folder)
    return read_history(spark, folder).union(read_unfiled(spark, folder))


STORED_SNAPSHOTS_SQL = "SELECT * FROM fund_snapshots"


def catalogued_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history as a catalog table partitioned by ``dt``, plus unpartitioned rows."""
    workspace = Workspace(spark)
    folder = write_raw_history(spark, data_dir, workspace)
    partitioned_df = read_table(
        spark, register_history(spark, folder, workspace.database)
    )
    return partitioned_df.union(read_unfiled(spark, folder))


def catalogued_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the price feed as an external table with an explicit schema and read it."""
    table = Table(
        Workspace(spark).database, "price_feed", table_path(data_dir, "price_bars")
    )
    register_external_table(spark, table, TABLE_SCHEMAS["price_bars"])
    return read_table(spark, table)


CATALOGUED_FEED_SQL = """
SELECT * REPLACE (make_timestamp(epoch_us(data_processamento)) AS data_processamento)
FROM price_bars
"""


def published_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily series as a date-partitioned catalog table and read it back."""
    table = Workspace(spark).table("fund_series", partition_by=("dt",))
    publish_table(series_rows(spark, data_dir), table)
    return read_all_rows(spark, table)


def refined_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three refined tables from a raw folder and return the temporal table."""
    workspace = Workspace(spark)
    tables = RefinedTables(workspace.database, workspace.folder("refined"))
    refine(read_history(spark, write_raw_history(spark, data_dir, workspace)), tables)
    return read_all_rows(spark, tables.temporal)
