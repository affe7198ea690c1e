"""Refresh the refined tables whenever Parquet files arrive in the raw history.

The stream only triggers the refresh. Changes are detected by comparing the current file listing
with the one the tables were last built from, because Spark's file source reports only new paths and
would miss deleted or overwritten files.
"""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cotalake.jobs.refine import (
    BY_DAY,
    RefinedTables,
    read_refined_sources,
    register_refined,
    update_refined,
)
from cotalake.schemas import RAW_SCHEMA
from cotalake.sources.files import validate_no_path_overlap
from cotalake.sources.raw_history import list_day_files
from cotalake.streaming.folders import WatchedFolder


def start_refresh(
    spark: SparkSession,
    raw: WatchedFolder,
    database: str,
    output_folder: str,
    partition_by: tuple[str, ...] = BY_DAY,
) -> StreamingQuery:
    """Refresh the summary, detail and temporal tables as files arrive in the raw history.

    Changed days are recomputed from the folder's current contents, so replaced files are excluded
    and retries are idempotent. A running stream compares file listings on every trigger, so it also
    detects files that were deleted or overwritten in place.
    """
    validate_no_path_overlap(spark, raw.folder, raw.state_folder, output_folder)
    tables = RefinedTables(database, output_folder, partition_by)
    register_refined(spark, tables)
    if raw.interval:
        # A file source triggers a batch only for new paths, so use a rate source to poll instead.
        rate_stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        writer = replace(raw, state_folder=f"{raw.state_folder}/ticks").writer(
            rate_stream
        )
    else:
        if _has_missing_source_files(spark, raw.folder, tables):
            update_refined(spark, raw.folder, tables)
        writer = raw.writer(raw.read(spark, RAW_SCHEMA))
    return writer.foreachBatch(
        lambda *_: update_refined(spark, raw.folder, tables)
    ).start()


def _has_missing_source_files(
    spark: SparkSession, raw_folder: str, tables: RefinedTables
) -> bool:
    sources = read_refined_sources(spark, tables)
    return (
        sources is not None
        and not sources.subtract(list_day_files(spark, raw_folder)).isEmpty()
    )
