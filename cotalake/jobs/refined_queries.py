"""SQL queries over the published refined tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.jobs.refine import BY_DAY, RefinedTables, read_refined, register_refined
from cotalake.schemas import SNAPSHOT_KEY
from cotalake.sources.catalog import Table, list_partition_dates

MAX_DISPLAY_ROWS = 20

# The catalog lists partition columns last, but consumers expect the key columns first.
_KEY_FIRST_PROJECTION = "{key}, * EXCEPT ({key})".format(key=", ".join(SNAPSHOT_KEY))


def run_sql(
    spark: SparkSession,
    statement: str,
    database: str,
    refined_folder: str,
    partition_by: tuple[str, ...] = BY_DAY,
) -> DataFrame:
    """Run a SQL statement over the refined tables, registering them in the catalog if needed."""
    register_refined(spark, RefinedTables(database, refined_folder, partition_by))
    return spark.sql(statement)


def read_all_rows(spark: SparkSession, table: Table) -> DataFrame:
    """Return all rows of the summary or temporal table."""
    return spark.sql(
        f"SELECT {_KEY_FIRST_PROJECTION} FROM {{rows}}", rows=read_refined(spark, table)
    )


def read_latest_rows(
    spark: SparkSession, table: Table, n: int = MAX_DISPLAY_ROWS
) -> DataFrame:
    """Return the latest ``n`` summary or temporal rows, breaking ties by ticker and sector.

    Uses the catalog's partition list to scan only recent days, widening the lookback as needed.
    """
    df = read_refined(spark, table)
    days = list_partition_dates(spark, table)
    lookback = 1
    while lookback < len(days):
        recent_df = df.where(F.col("dt") >= days[-lookback])
        if recent_df.limit(n).count() == n:
            df = recent_df
            break
        lookback *= 4
    return spark.sql(
        f"SELECT {_KEY_FIRST_PROJECTION} FROM {{rows}} ORDER BY dt DESC, papel, segmento LIMIT {n:d}",
        rows=df,
    )


def preview_rows(
    spark: SparkSession, table: Table, n: int = MAX_DISPLAY_ROWS
) -> DataFrame:
    """Return ``n`` arbitrary rows of a refined table. The scan stops once the limit is reached."""
    return spark.sql(
        f"SELECT * FROM {{rows}} LIMIT {n:d}", rows=read_refined(spark, table)
    )


def compute_control_totals(spark: SparkSession, tables: RefinedTables) -> DataFrame:
    """Compute row counts, ticker counts and price totals per table and day for reconciliation."""
    price_columns = {
        "summary": (tables.summary, "cotacao_media"),
        "detail": (tables.detail, "preco_cota"),
        "temporal": (tables.temporal, "media_movel_7d_cotacao"),
    }
    price_dfs = (
        read_refined(spark, table).select(
            F.lit(name).alias("table_name"),
            "dt",
            "papel",
            F.col(price_column).alias("price"),
        )
        for name, (table, price_column) in price_columns.items()
    )
    return (
        reduce(DataFrame.union, price_dfs)
        .groupBy("table_name", "dt")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("papel").alias("n_tickers"),
            F.sum("price").alias("price_total"),
        )
    )
