"""Ingestion, maintenance and data quality queries for the raw history."""

from pyspark.sql import DataFrame, SparkSession

from cotalake.analytics import quality
from cotalake.jobs.current_funds import read_current_funds, upsert_funds
from cotalake.jobs.ingest import run_ingest
from cotalake.jobs.maintenance import run_compact, run_quarantine, run_reingest
from cotalake.operators.snapshots import filter_dated_snapshots, deduplicate_snapshots
from cotalake.plans.inputs import load, write_raw_history, table_path
from cotalake.plans.sql_parts import (
    DATED_CTE,
    PRICES_CTE,
    USABLE_CTE,
    parse_number_sql,
    parse_date_sql,
)
from cotalake.plans.workspace import Workspace
from cotalake.sources.raw_history import read_history
from cotalake.streaming.replay import split_into_batches


def ingest_fund_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored fund pages into a date-partitioned raw history and return its rows."""
    raw_dir = Workspace(spark).folder("raw")
    run_ingest(spark, table_path(data_dir, "fund_pages"), raw_dir)
    return read_history(spark, raw_dir)


def replace_raw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-ingest the fund pages over the history and report additions and removals per date."""
    raw_dir = write_raw_history(spark, data_dir, Workspace(spark))
    return run_reingest(spark, table_path(data_dir, "fund_pages"), raw_dir)


def quarantine_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by the refine step, each with a rejection reason."""
    output_dir = Workspace(spark).folder("quarantine")
    return run_quarantine(spark, table_path(data_dir, "fund_snapshots"), output_dir)


QUARANTINED_ROWS_SQL = f"""
SELECT *, CASE WHEN papel IS NULL THEN 'null_papel' WHEN segmento IS NULL THEN 'null_segmento'
               WHEN dt IS NULL THEN 'null_dt' WHEN {parse_date_sql("dt")} IS NULL THEN 'bad_dt'
          END AS reason
FROM fund_snapshots WHERE reason IS NOT NULL
"""


def compact_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history without exact duplicates and count the occurrences of each row."""
    output_dir = Workspace(spark).folder("compacted")
    run_compact(spark, table_path(data_dir, "fund_snapshots"), output_dir)
    return deduplicate_snapshots(
        filter_dated_snapshots(load(spark, data_dir, "fund_snapshots"))
    )


DISTINCT_SNAPSHOTS_SQL = (
    f"WITH {DATED_CTE} SELECT *, count(*) AS n_copies FROM dated GROUP BY ALL"
)


def upsert_current_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order batches into a table holding the latest record for each fund."""
    table_dir = Workspace(spark).folder("current_funds")
    for batch_df in split_into_batches(
        load(spark, data_dir, "fund_snapshots"), ["data_ingestao"]
    ):
        upsert_funds(batch_df, table_dir)
    return read_current_funds(spark, table_dir)


CURRENT_FUNDS_SQL = f"""
WITH {USABLE_CTE}
SELECT papel, segmento, dt, timestamp_ingestao, cotacao, dividend_yield, pvp, valor_de_mercado,
       liquidez, min(dt) OVER (PARTITION BY papel) AS first_dt
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY papel
    ORDER BY dt DESC, timestamp_ingestao DESC, cotacao DESC, dividend_yield DESC, pvp DESC,
             valor_de_mercado DESC, liquidez DESC, segmento DESC) = 1
"""


def snapshot_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, duplicates, null keys, invalid prices, late loads and missing dates."""
    return quality.compute_daily_quality_metrics(
        load(spark, data_dir, "fund_snapshots")
    )


DAILY_QUALITY_SQL = f"""
WITH {DATED_CTE},
different AS (SELECT dt, count(*) AS n_different FROM (SELECT DISTINCT * FROM dated) GROUP BY dt),
observed AS (
    SELECT dt::DATE AS dt, count(*) AS n_rows, count(DISTINCT papel) AS n_tickers,
           count(*) - max(n_different) AS n_copies,
           count(*) FILTER (papel IS NULL OR segmento IS NULL) AS n_missing_key,
           count(*) FILTER (cotacao IS NULL OR cotacao <= 0) AS n_bad_price,
           count(*) FILTER (delay > 0) AS n_late,
           (max(delay) FILTER (delay > 0))::INT AS max_delay_days
    FROM (SELECT *, {parse_date_sql("data_ingestao")} - {parse_date_sql("dt")} AS delay FROM dated)
    JOIN different USING (dt) GROUP BY 1),
calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM observed)
SELECT * FROM observed
UNION ALL
SELECT dt, 0, 0, 0, 0, 0, 0, NULL FROM calendar ANTI JOIN observed USING (dt) WHERE isodow(dt) <= 5
"""


def reconcile_arrivals_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with an arrival notification but no raw data, or vice versa."""
    return quality.reconcile_arrivals_with_history(
        load(spark, data_dir, "arrival_notifications"),
        load(spark, data_dir, "fund_snapshots"),
    )


def reconcile_listing_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile offline fund listing prices with the raw history for the same date."""
    return quality.reconcile_listings_with_history(
        load(spark, data_dir, "fund_listings"), load(spark, data_dir, "fund_snapshots")
    )


LISTED_AGAINST_RAW_PRICES_SQL = f"""
WITH {PRICES_CTE}
SELECT file_id, line_no, listed_on, listing.papel, {parse_number_sql("cotacao")} AS listed_price,
       price AS raw_price,
       CASE WHEN listed_price IS NULL THEN 'no_price' WHEN price IS NULL THEN 'not_in_raw'
            WHEN round(abs(listed_price - price) / price, 9) <= 0.01 THEN 'match' ELSE 'differs'
       END AS status
FROM fund_listings listing LEFT JOIN prices ON prices.papel = listing.papel AND dt = listed_on
"""
