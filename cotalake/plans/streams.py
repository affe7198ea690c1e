"""Queries that backfill each streaming job from its stored input table.

The input is replayed in out-of-order batches, and the job is stopped and restarted between
them. Each query returns its job's output after the final batch.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotalake.functions.dates import utc_day
from cotalake.jobs.refine import RefinedTables
from cotalake.jobs.refined_queries import read_all_rows
from cotalake.plans.inputs import load
from cotalake.plans.sql_parts import RETURNS_CTE
from cotalake.plans.workspace import Workspace
from cotalake.sources.raw_history import append_snapshot
from cotalake.streaming import arrivals, pages, snapshots
from cotalake.streaming.folders import WatchedFolder
from cotalake.streaming.refresh import start_refresh
from cotalake.streaming.replay import replay, split_into_batches


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the refined tables as raw files arrive, and return the temporal table."""
    workspace = Workspace(spark)
    raw_source = WatchedFolder(workspace.folder("raw"), workspace.folder("state"))
    tables = RefinedTables(workspace.database, workspace.folder("refined"))
    replay(
        _snapshot_batches(spark, data_dir),
        raw_source,
        lambda: start_refresh(spark, raw_source, tables.database, tables.folder),
        land=partial(append_snapshot, shuffle=False),
    )
    return read_all_rows(spark, tables.temporal)


def arrival_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert file-arrival notifications into bucket and key manifests that trigger refine runs."""
    output_folder = _backfill(
        spark, _notification_batches(spark, data_dir), arrivals.start_manifests
    )
    return arrivals.read_manifests(spark, output_folder)


def stream_arrived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated file registry from notifications with at-least-once delivery."""
    output_folder = _backfill(
        spark, _notification_batches(spark, data_dir), arrivals.start_register
    )
    return arrivals.read_file_registry(spark, output_folder)


def stream_arrival_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group file arrivals into bursts per bucket, so that each burst needs only one refine run."""
    batches = split_into_batches(
        load(spark, data_dir, "arrival_notifications"), ["notification_id"]
    )
    return arrivals.read_bursts(spark, _backfill(spark, batches, arrivals.start_bursts))


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fund pages as a stream, keeping the latest scrape's rows per listing and date."""
    batches = split_into_batches(load(spark, data_dir, "fund_pages"), ["page_id"])
    return pages.read_ingested_rows(
        spark, _backfill(spark, batches, pages.start_ingest)
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily summary from the snapshot stream."""
    output_folder = _backfill(
        spark, _snapshot_batches(spark, data_dir), snapshots.start_summary
    )
    return snapshots.read_summary(spark, output_folder)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on price changes of 5% or more, and correct the alerts for late-arriving rows."""
    output_folder = _backfill(
        spark, _snapshot_batches(spark, data_dir), snapshots.start_alerts
    )
    return snapshots.read_alerts(spark, output_folder)


PRICE_ALERTS_SQL = f"WITH {RETURNS_CTE} SELECT * FROM returns WHERE round(abs(daily_return), 9) >= 0.05"


def _snapshot_batches(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Split snapshots into batches by ingestion date.

    Later batches therefore include earlier dates and late-arriving rows for dates already seen.
    """
    return split_into_batches(
        load(spark, data_dir, "fund_snapshots"), ["data_ingestao"]
    )


def _notification_batches(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    notifications_df = load(spark, data_dir, "arrival_notifications")
    return split_into_batches(notifications_df, [utc_day(F.col("received_at"))])


def _backfill(
    spark: SparkSession,
    waves: Iterator[DataFrame],
    start_job: Callable[[SparkSession, WatchedFolder, str], StreamingQuery],
) -> str:
    """Replay batches through a streaming job in a new workspace and return its output folder."""
    workspace = Workspace(spark)
    source = WatchedFolder(workspace.folder("inbox"), workspace.folder("state"))
    output_folder = workspace.folder("output")
    replay(waves, source, lambda: start_job(spark, source, output_folder))
    return output_folder
