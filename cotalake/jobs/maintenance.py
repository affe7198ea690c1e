"""Raw history maintenance jobs: quarantine, re-ingestion and compaction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.jobs.ingest import run_ingest
from cotalake.operators.calendar import partition_filter, list_partition_values
from cotalake.operators.pages import with_capture_day
from cotalake.operators.snapshots import (
    DEFAULT_SOURCE,
    filter_dated_snapshots,
    deduplicate_snapshots,
    filter_invalid_snapshots,
)
from cotalake.schemas import RAW_SCHEMA
from cotalake.sources.files import validate_no_path_overlap
from cotalake.sources.parquet import (
    rebalance_by_partition,
    overwrite_folder,
    overwrite_partitions,
)
from cotalake.sources.raw_history import list_day_files, read_history, read_unfiled
from cotalake.sources.reports import write_reject_report
from cotalake.sources.stored_pages import read_pages


def run_quarantine(
    spark: SparkSession, raw_folder: str, output_folder: str
) -> DataFrame:
    """Quarantine and return the raw rows the refine job drops, each with its reject reason."""
    validate_no_path_overlap(spark, raw_folder, output_folder)
    invalid_df = filter_invalid_snapshots(
        read_history(spark, raw_folder).union(read_unfiled(spark, raw_folder))
    )
    write_reject_report(invalid_df, output_folder, "raw rows")
    return spark.read.schema(invalid_df.schema).parquet(output_folder)


def run_compact(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    from_day: date | None = None,
    to_day: date | None = None,
) -> None:
    """Compact the raw partitions that have a valid date, dropping exact duplicates.

    The output goes to a separate folder and the input is never modified, so an interrupted run
    loses no data. If ``from_day`` or ``to_day`` is set, only that date range is read and
    overwritten in the output.
    """
    validate_no_path_overlap(spark, raw_folder, output_folder)
    days = None
    if from_day or to_day:
        existing_days = list_partition_values(list_day_files(spark, raw_folder), "dt")
        days = [
            day for day in existing_days if (from_day or day) <= day <= (to_day or day)
        ]
    deduped_df = deduplicate_snapshots(
        filter_dated_snapshots(read_history(spark, raw_folder, days))
    )
    compacted_df = rebalance_by_partition(deduped_df.select(RAW_SCHEMA.names), ["dt"])
    if days is None:
        overwrite_folder(compacted_df, output_folder, ["dt"])
    else:
        overwrite_partitions(compacted_df, output_folder, "dt")


def run_reingest(
    spark: SparkSession, pages_path: str, raw_folder: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Ingest pages into an existing raw history and report the changes per day.

    Returns:
        One row per valid date: the ``action`` (``kept``, ``replaced`` or ``added``), the row counts
        before and after, and the number of tickers added and removed.
    """
    pages_df = with_capture_day(read_pages(spark, pages_path))
    is_affected_day = partition_filter("dt", list_partition_values(pages_df, "dt"))

    def count_history_rows(count_column: str) -> DataFrame:
        # Tickers only matter on days the pages can overwrite; other days aggregate to one row.
        history_df = filter_dated_snapshots(read_history(spark, raw_folder))
        ticker = F.when(is_affected_day, F.col("papel")).alias("papel")
        return history_df.groupBy("dt", ticker).agg(F.count("*").alias(count_column))

    before_df = materialize(count_history_rows("before"))
    ingest_result = run_ingest(spark, pages_path, raw_folder, source)
    ticker_counts_df = (
        before_df.unionByName(count_history_rows("after"), allowMissingColumns=True)
        .groupBy("dt", "papel")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in ("before", "after")
            )
        )
    )
    action = (
        F.when(~partition_filter("dt", ingest_result.rows_per_day), "kept")
        .when(F.sum("before") > 0, "replaced")
        .otherwise("added")
    )
    report_df = ticker_counts_df.groupBy("dt").agg(
        action.alias("action"),
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.count(F.when(F.col("before") == 0, F.col("papel"))).alias("tickers_added"),
        F.count(F.when(F.col("after") == 0, F.col("papel"))).alias("tickers_removed"),
    )
    return report_df.withColumn("dt", F.col("dt").cast("date"))
