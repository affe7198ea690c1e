"""Refine job: build the summary, detail and temporal tables from the raw history."""

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.concurrency import run_concurrently
from cotalake.operators.calendar import (
    count_rows_by_day,
    partition_filter,
    list_partition_values,
)
from cotalake.operators.joins import broadcast_if_small
from cotalake.operators.partitioning import repartition_by_day, estimate_num_partitions
from cotalake.operators.refined import (
    diff_rows,
    select_daily_series,
    build_daily_summary,
    build_fund_detail,
    temporal_indicators,
)
from cotalake.operators.snapshots import filter_valid_snapshots
from cotalake.schemas import RAW_SCHEMA, SNAPSHOT_KEY
from cotalake.sources.catalog import (
    Table,
    create_database,
    append_daily_partitions,
    publish_days,
    publish_table,
    list_partition_dates,
    read_table,
    register_external_table,
)
from cotalake.sources.files import StoragePath
from cotalake.sources.parquet import overwrite_partitions
from cotalake.sources.raw_history import (
    DAY_FILE_SCHEMA,
    list_day_files,
    read_catalogued_history,
    read_history,
)

BY_DAY = ("dt",)
BY_DAY_AND_TICKER = ("dt", "papel")

# Above this share of changed days, diffing the remaining indicators costs more than rewriting them.
MAX_CHANGED_SHARE = 0.75

# A ticker-partitioned task of this size can write its output directly, one file per day. More days
# than MAX_FILES_PER_TASK would produce small files, so the rows are repartitioned by day first.
SERIES_TASK_ROWS = 2_000_000
MAX_FILES_PER_TASK = 256


@dataclass(frozen=True)
class RefinedTables:
    """Location and partition layout of the three refined tables.

    ``BY_DAY_AND_TICKER`` supports consumers that expect one folder per ticker. It produces about
    one file per row, so it does not scale to a large history.
    """

    database: str
    folder: str
    partition_by: tuple[str, ...] = BY_DAY

    @property
    def summary(self) -> Table:
        """Counts, means and totals per day, ticker and sector."""
        return self._table("fund_summary")

    @property
    def detail(self) -> Table:
        """All valid raw rows, with typed columns."""
        return self._table("fund_detail")

    @property
    def temporal(self) -> Table:
        """Time-series indicators per ticker."""
        return self._table("fund_temporal")

    def _table(self, name: str) -> Table:
        return Table(self.database, name, f"{self.folder}/{name}", self.partition_by)


def read_refined(spark: SparkSession, table: Table) -> DataFrame:
    """Read a refined table in either partition layout.

    Partition values cannot be empty, so Spark reads an empty ticker partition back as null.
    Refined rows never have a null ticker, so it is safe to restore the empty string.
    """
    df = read_table(spark, table)
    return df.fillna({"papel": ""}) if "papel" in table.partition_by else df


def run_refine(
    spark: SparkSession,
    source_table: str,
    database: str,
    output_folder: str,
    partition_by: tuple[str, ...] = BY_DAY,
) -> RefinedTables:
    """Publish the three refined tables from the raw history table in the catalog."""
    tables = RefinedTables(database, output_folder, partition_by)
    refine(read_catalogued_history(spark, source_table), tables)
    return tables


def refine(raw_df: DataFrame, tables: RefinedTables) -> None:
    """Fully refresh all three tables from a raw history partitioned by day.

    Each table is overwritten in full, so reruns are idempotent, even after a failure between
    writes. The detail needs no shuffle, and the indicators are computed from the published summary,
    so the history is neither cached nor aggregated twice.
    """
    _get_layout_marker_path(raw_df.sparkSession, tables).write_text()
    snapshots_df = filter_valid_snapshots(raw_df)
    sizes = count_rows_by_day(snapshots_df)
    _publish(
        snapshots_df, sizes, tables, publish_table, publish_table, _publish_indicators
    )


def refine_days(
    raw_df: DataFrame,
    tables: RefinedTables,
    changed: Collection[date],
    added: DataFrame | None = None,
) -> None:
    """Incrementally update the published tables for the ``changed`` days of the raw history.

    Only those days are read and overwritten in the detail and summary tables. One new price can
    change the minimum or maximum on all of a ticker's rows, so the indicators are recomputed from
    the summary and every day with a difference is overwritten. If most days changed, the whole
    temporal table is overwritten.

    ``added`` optionally holds the new raw rows of days with append-only changes. For those days,
    the rows are appended to the detail table instead.
    """
    snapshots_df = filter_valid_snapshots(raw_df.where(partition_filter("dt", changed)))
    sizes = count_rows_by_day(snapshots_df)
    overwrite = partial(publish_days, days=changed)
    append = partial(_extend_detail, days=changed, wanted=sizes, added=added)
    update = partial(_update_indicators, changed=changed, sizes=sizes)
    _publish(
        snapshots_df,
        sizes,
        tables,
        overwrite if added is None else append,
        overwrite,
        update,
    )


def update_refined(spark: SparkSession, raw_folder: str, tables: RefinedTables) -> None:
    """Refine the days whose raw files were added, modified or removed since the last update.

    The first update is a full refresh. If no files changed, nothing is written.
    """
    files_df = list_day_files(spark, raw_folder)
    previous_df = read_refined_sources(spark, tables)
    if previous_df is not None:
        register_refined(spark, tables)
        if not _find_changed_days(files_df, previous_df):
            return
    # Materialize the listing before reading data, so files changed mid-run count as new next time.
    files_df = materialize(files_df)
    if previous_df is None:
        refine(read_history(spark, raw_folder), tables)
    else:
        changed_days = _find_changed_days(files_df, previous_df)
        raw_df = read_history(spark, raw_folder, changed_days)
        refine_days(
            raw_df, tables, changed_days, _get_added_rows(raw_df, files_df, previous_df)
        )
    # Write the manifest last, so an interrupted update is retried on the next run.
    overwrite_partitions(
        files_df.withColumn("list", F.lit("sources")), _get_state_folder(tables), "list"
    )
    _get_layout_marker_path(spark, tables).write_text(",".join(tables.partition_by))


def read_refined_sources(
    spark: SparkSession, tables: RefinedTables
) -> DataFrame | None:
    """Read the raw file manifest last saved by :func:`update_refined`, if valid for this layout."""
    marker = _get_layout_marker_path(spark, tables)
    manifest_path = f"{_get_state_folder(tables)}/list=sources"
    has_state = marker.exists() and StoragePath(spark, manifest_path).exists()
    if not has_state or marker.read_text() != ",".join(tables.partition_by):
        return None
    return spark.read.schema(DAY_FILE_SCHEMA).parquet(manifest_path)


def register_refined(spark: SparkSession, tables: RefinedTables) -> None:
    """Register the three folders as external tables if they are missing from the catalog."""
    if spark.catalog.tableExists(tables.temporal.sql_name):
        return
    empty_df = filter_valid_snapshots(spark.createDataFrame([], RAW_SCHEMA))
    summary_df = build_daily_summary(empty_df)
    register_external_table(spark, tables.detail, build_fund_detail(empty_df).schema)
    register_external_table(spark, tables.summary, summary_df.schema)
    indicators_df = temporal_indicators(select_daily_series(summary_df))
    register_external_table(spark, tables.temporal, indicators_df.schema)


def _find_changed_files(files_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Diff two file listings, setting ``change`` to 1 for added files and -1 for removed ones."""
    combined_df = files_df.withColumn("change", F.lit(1)).union(
        previous_df.withColumn("change", F.lit(-1))
    )
    return (
        combined_df.groupBy(files_df.columns)
        .agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )


def _find_changed_days(files_df: DataFrame, previous_df: DataFrame) -> list[date]:
    return list_partition_values(_find_changed_files(files_df, previous_df), "dt")


def _get_added_rows(
    raw_df: DataFrame, files_df: DataFrame, previous_df: DataFrame
) -> DataFrame:
    """Return the rows from new files, for days whose existing files are all unchanged."""

    def to_relative_path(path: Column) -> Column:
        return F.substring_index(path, "/", -2).alias("file")

    is_append_only = F.min("change").over(Window.partitionBy("dt")) > 0
    new_files_df = (
        _find_changed_files(files_df, previous_df)
        .withColumn("none_lost", is_append_only)
        .where("none_lost")
    )
    mtime = F.unix_micros("modificationTime").alias("written")
    new_paths_df = broadcast_if_small(
        new_files_df.select(to_relative_path(F.col("path")), mtime)
    )
    (min_mtime,) = new_paths_df.agg(F.min("written")).first()
    recent_df = _skip_files_before(
        raw_df, F.timestamp_micros(F.lit(min_mtime).cast("long"))
    )
    with_path_df = recent_df.select("*", to_relative_path(F.input_file_name()))
    return with_path_df.join(new_paths_df, "file", "semi").drop("file")


def _skip_files_before(raw_df: DataFrame, cutoff: Column) -> DataFrame:
    """Prune files modified before ``cutoff`` from the scan.

    A union of scans, as used for schema drift, has no file metadata and is returned unfiltered.
    """
    try:
        metadata = raw_df.metadataColumn("_metadata")
    except AnalysisException:
        return raw_df
    return raw_df.where(metadata["file_modification_time"] >= cutoff)


def _get_state_folder(tables: RefinedTables) -> str:
    return f"{tables.folder}/_state"


def _get_layout_marker_path(spark: SparkSession, tables: RefinedTables) -> StoragePath:
    """Return the path of the partition layout marker, which is empty if the manifest is stale."""
    return StoragePath(spark, f"{_get_state_folder(tables)}/layout")


def _publish(
    snapshots_df: DataFrame,
    sizes: Counter[date],
    tables: RefinedTables,
    write_detail: Callable[..., None],
    write_summary: Callable[..., None],
    write_indicators: Callable[[DataFrame, RefinedTables], None],
) -> None:
    """Write the snapshots' detail and summary, then the indicators for the full summary table."""
    spark = snapshots_df.sparkSession

    def publish_detail() -> None:
        write_detail(
            build_fund_detail(snapshots_df),
            tables.detail,
            clustered=tables.partition_by == BY_DAY,
        )

    def publish_summary_and_indicators() -> None:
        # Co-locate rows by group and by output partition, so one shuffle serves both.
        repartitioned_df = repartition_by_day(snapshots_df, sizes, "papel")
        summary_df = build_daily_summary(
            repartitioned_df, dealt_by=["task"]
        ).sortWithinPartitions(*SNAPSHOT_KEY)
        write_summary(summary_df, tables.summary, clustered=True)
        write_indicators(
            select_daily_series(read_refined(spark, tables.summary)), tables
        )

    create_database(spark, tables.database)
    run_concurrently(spark, publish_detail, publish_summary_and_indicators)


def _extend_detail(
    detail: DataFrame,
    table: Table,
    days: Collection[date],
    wanted: Counter[date],
    added: DataFrame,
    clustered: bool,
) -> None:
    """Append ``added`` to days where that gives the ``wanted`` row count, and overwrite the rest.

    A day that already contains some of the rows, e.g. after an interrupted update, would exceed
    its expected count and is overwritten.
    """
    new_df = build_fund_detail(filter_valid_snapshots(added))
    existing_df = read_refined(detail.sparkSession, table)
    new_counts = count_rows_by_day(new_df.where(partition_filter("dt", days)))
    existing_counts = count_rows_by_day(
        existing_df.where(partition_filter("dt", new_counts))
    )
    if append_days := {
        day
        for day in new_counts
        if existing_counts[day] + new_counts[day] == wanted[day]
    }:
        append_daily_partitions(
            new_df.where(partition_filter("dt", append_days)),
            table,
            append_days,
            clustered=clustered,
        )
    if overwrite_days := set(days) - append_days:
        publish_days(
            detail.where(partition_filter("dt", overwrite_days)),
            table,
            overwrite_days,
            clustered=clustered,
        )


def _publish_indicators(daily: DataFrame, tables: RefinedTables) -> None:
    publish_table(temporal_indicators(daily), tables.temporal)


def _update_indicators(
    daily: DataFrame,
    tables: RefinedTables,
    changed: Collection[date],
    sizes: Counter[date],
) -> None:
    spark, table = daily.sparkSession, tables.temporal
    n_days = len(list_partition_dates(spark, tables.summary))
    if len(changed) <= MAX_CHANGED_SHARE * n_days:
        _publish_changed_days(temporal_indicators(daily), table)
    elif table.partition_by == BY_DAY and n_days <= MAX_FILES_PER_TASK:
        # Snapshot counts are an upper bound for the changed days, so only count the other days.
        n_rows = sizes.total() + daily.where(~partition_filter("dt", changed)).count()
        by_ticker_df = daily.repartition(
            estimate_num_partitions(daily, SERIES_TASK_ROWS, n_rows=n_rows), "papel"
        )
        publish_table(temporal_indicators(by_ticker_df), table, clustered=True)
    else:
        _publish_indicators(daily, tables)


def _publish_changed_days(indicators_df: DataFrame, table: Table) -> None:
    diff_df = diff_rows(read_refined(indicators_df.sparkSession, table), indicators_df)
    if days := list_partition_values(diff_df, "dt"):
        publish_days(indicators_df.where(partition_filter("dt", days)), table, days)
