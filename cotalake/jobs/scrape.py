"""Scrape jobs: extract the listing table from each stored page to CSV as strings."""

from pyspark.sql import DataFrame, SparkSession

from cotalake.checkpoints import materialize
from cotalake.operators.pages import (
    filter_accepted,
    bind_columns,
    validate_pages,
    filter_rejected,
)
from cotalake.schemas import PAGE_LINEAGE_SCHEMA, Listing
from cotalake.sources.csv_files import write_csv
from cotalake.sources.files import validate_no_path_overlap
from cotalake.sources.reports import default_report_folder, write_reject_report
from cotalake.sources.stored_pages import read_pages


def extract_listing_rows(validated_df: DataFrame, listing: Listing) -> DataFrame:
    """Return ``page_id``, ``row_no`` and the string columns for each row of the accepted pages."""
    return bind_columns(
        filter_accepted(validated_df), listing.columns, keep=["page_id"]
    )


def with_headers(df: DataFrame, listing: Listing) -> DataFrame:
    """Rename a listing's columns to their CSV header names."""
    return df.withColumnsRenamed(
        dict(zip(listing.columns, listing.headers, strict=True))
    )


def run_scrape(
    spark: SparkSession,
    listing: Listing,
    pages_path: str,
    output_folder: str,
    keep_origin: bool = True,
    report_folder: str | None = None,
    fail_on_rejects: bool = False,
) -> DataFrame:
    """Write the listing rows of stored pages to CSV and return them.

    Values remain strings, and HTTP status is ignored. Pages with a missing table or the wrong
    column count are reported, and fail the run only if ``fail_on_rejects`` is set. Each record
    starts with its page ID and row number, so cleaning can reject a single page regardless of how
    records are split across files. Set ``keep_origin`` to False to omit these lineage columns.
    """
    report_folder = report_folder or default_report_folder(output_folder)
    validate_no_path_overlap(spark, pages_path, output_folder, report_folder)
    validated_df = materialize(
        validate_pages(read_pages(spark, pages_path), listing, check_response=False)
    )
    write_reject_report(
        filter_rejected(validated_df),
        report_folder,
        f"{listing.kind} pages",
        fail_on_rejects,
    )
    listing_df = extract_listing_rows(validated_df, listing)
    output_df = (
        listing_df if keep_origin else listing_df.drop(*PAGE_LINEAGE_SCHEMA.names)
    )
    write_csv(with_headers(output_df, listing), output_folder)
    return listing_df
