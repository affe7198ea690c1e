"""Daily ingestion of stored fund pages into the raw history, as typed rows with load metadata."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.operators.pages import (
    filter_accepted,
    validate_pages,
    get_latest_captures,
    filter_rejected,
)
from cotalake.operators.snapshots import DEFAULT_SOURCE, build_raw_snapshots
from cotalake.schemas import FUNDS, RAW_SCHEMA
from cotalake.sources.files import validate_no_path_overlap
from cotalake.sources.raw_history import write_snapshot
from cotalake.sources.reports import default_report_folder, write_reject_report
from cotalake.sources.stored_pages import read_pages

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """Ingestion metrics: rows written per day and pages rejected per reason."""

    rows_per_day: dict[str, int]
    rejected_pages: dict[str, int]


def ingest_funds(validated: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Build raw fund rows from the latest accepted capture per listing and day."""
    return build_raw_snapshots(
        get_latest_captures(filter_accepted(validated)), source
    ).select(RAW_SCHEMA.names)


def run_ingest(
    spark: SparkSession,
    pages_path: str,
    raw_folder: str,
    source: str = DEFAULT_SOURCE,
    report_folder: str | None = None,
    fail_on_rejects: bool = False,
) -> IngestionResult:
    """Ingest stored fund pages into the raw history.

    Each date partition that receives rows is fully overwritten, so reruns are idempotent. Other
    partitions are unchanged. Pages with an error response, no fund table or the wrong column count
    are reported, and fail the run only if ``fail_on_rejects`` is set.
    """
    report_folder = report_folder or default_report_folder(raw_folder)
    validate_no_path_overlap(spark, pages_path, raw_folder, report_folder)
    validated = materialize(validate_pages(read_pages(spark, pages_path), FUNDS))
    rejected_pages = write_reject_report(
        filter_rejected(validated), report_folder, "fund pages", fail_on_rejects
    )
    captures = materialize(get_latest_captures(filter_accepted(validated)))
    write_snapshot(build_raw_snapshots(captures, source), raw_folder)

    row_counts = captures.groupBy("dt").agg(F.sum("n_rows"))
    rows_per_day = {
        day: n_rows for day, n_rows in sorted(row_counts.collect()) if n_rows
    }
    logger.info(
        "extracted %d rows for %d days into %s",
        sum(rows_per_day.values()),
        len(rows_per_day),
        raw_folder,
    )
    return IngestionResult(rows_per_day, rejected_pages)
