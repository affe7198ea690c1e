"""Streaming ingestion in which a newer capture of a listing replaces its rows for that day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cotalake.checkpoints import cached, materialize
from cotalake.operators.calendar import list_partition_values
from cotalake.operators.pages import (
    filter_accepted,
    validate_pages,
    get_latest_captures,
    filter_rejected,
    with_capture_day,
)
from cotalake.operators.snapshots import DEFAULT_SOURCE, build_raw_snapshots
from cotalake.schemas import (
    FUNDS,
    INT,
    LONG,
    PAGE_SCHEMA,
    RAW_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from cotalake.sources.merged_table import MergedTable
from cotalake.sources.reports import default_report_folder, write_reject_report
from cotalake.streaming.folders import WatchedFolder

_CAPTURE_SCHEMA = build_schema(
    url=STRING, fetched_at=TIMESTAMP, page_id=LONG, dt=STRING
)
_INGESTED_ROW_SCHEMA = StructType(
    [*build_schema(url=STRING, row_no=INT).fields, *RAW_SCHEMA.fields]
)


def start_ingest(
    spark: SparkSession,
    inbox: WatchedFolder,
    raw_folder: str,
    source: str = DEFAULT_SOURCE,
) -> StreamingQuery:
    """Ingest the latest accepted capture per listing and day, regardless of arrival order.

    The latest captures are tracked separately from their rows, because a page with no rows must
    still supersede older pages. Rejected pages are reported per batch, next to the raw folder.
    """
    captures = MergedTable(
        spark, f"{raw_folder}/_state/captures", _CAPTURE_SCHEMA, "dt"
    )
    snapshots = _snapshots_table(spark, raw_folder)

    def replace_listing_rows(stored: DataFrame, winners: DataFrame) -> DataFrame:
        unchanged_df = stored.join(
            winners.select("url", "dt"), ["url", "dt"], "left_anti"
        )
        return unchanged_df.unionByName(build_raw_snapshots(winners, source))

    def merge_batch(pages: DataFrame, batch_id: str) -> None:
        with cached(validate_pages(pages, FUNDS)) as validated_pages:
            report_folder = f"{default_report_folder(raw_folder)}/batch={batch_id}"
            write_reject_report(
                filter_rejected(validated_pages), report_folder, "fund pages"
            )
            new_captures = with_capture_day(filter_accepted(validated_pages))
            stored_captures = captures.read(list_partition_values(new_captures, "dt"))
            # Only this batch's pages have non-null ``rows``, so the filter selects the new
            # captures that remain after deduplication.
            latest_captures = get_latest_captures(
                new_captures.unionByName(stored_captures, allowMissingColumns=True)
            )
            updates = materialize(latest_captures.where(F.col("rows").isNotNull()))
        # Merge in this order so a retry after either merge finds the same updates or is a no-op.
        snapshots.merge(batch_id, updates, replace_listing_rows)
        captures.merge(
            batch_id, updates.select(_CAPTURE_SCHEMA.names), _merge_latest_captures
        )

    return inbox.merge_into(raw_folder, inbox.read(spark, PAGE_SCHEMA), merge_batch)


def read_ingested_rows(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Read the raw rows ingested so far, each with its source ``url`` and ``row_no``."""
    return _snapshots_table(spark, raw_folder).read()


def _merge_latest_captures(stored: DataFrame, winners: DataFrame) -> DataFrame:
    return get_latest_captures(stored.unionByName(winners))


def _snapshots_table(spark: SparkSession, raw_folder: str) -> MergedTable:
    return MergedTable(spark, raw_folder, _INGESTED_ROW_SCHEMA, "dt")
