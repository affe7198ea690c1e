"""Parse text listings into numbers and fractions for spreadsheets, rejecting invalid files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.concurrency import run_concurrently
from cotalake.jobs.scrape import run_scrape, with_headers
from cotalake.operators.calendar import list_partition_values
from cotalake.operators.cleaning import (
    find_malformed_cells,
    parse_listing,
    exclude_invalid_files,
)
from cotalake.operators.listing_files import (
    validate_files,
    extract_file_records,
    unbundle_records,
)
from cotalake.operators.pages import filter_rejected
from cotalake.schemas import (
    FILE_LINEAGE_SCHEMA,
    FUNDS,
    PAGE_LINEAGE_SCHEMA,
    STOCKS,
    Listing,
)
from cotalake.sources.csv_files import (
    read_spreadsheet_csv,
    read_whole_files,
    write_spreadsheet_csv,
)
from cotalake.sources.files import validate_no_path_overlap
from cotalake.sources.reports import default_report_folder, write_reject_report

ORIGINS = (PAGE_LINEAGE_SCHEMA, FILE_LINEAGE_SCHEMA)


def load_files(
    files: DataFrame,
    listing: Listing,
    report_folder: str,
    fail_on_rejects: bool = False,
) -> DataFrame:
    """Load text records from the input files of one listing type and report rejected files.

    Args:
        files: ``file_id``, ``kind`` and ``csv_text``. Extra columns pass through to the records.
        listing: The listing type to load. Each file must match its header.
        report_folder: Where to write the report of rejected files and their reasons.
        fail_on_rejects: Raise if any file is rejected.
    """
    extra_columns = [
        name for name in files.columns if name not in ("file_id", "kind", "csv_text")
    ]
    validated = materialize(validate_files(files.where(F.col("kind") == listing.kind)))
    write_reject_report(
        filter_rejected(validated),
        report_folder,
        f"{listing.kind} files",
        fail_on_rejects,
    )
    return extract_file_records(validated, listing, extra_columns)


def run_clean(
    spark: SparkSession,
    listing: Listing,
    input_folder: str,
    output_folder: str,
    report_folder: str | None = None,
    fail_on_rejects: bool = False,
) -> DataFrame:
    """Convert text CSV listings to numeric CSV for spreadsheets and return the exported data.

    Percentages become fractions, unlike in the raw history. A page or file is rejected entirely if
    it has a malformed cell or a record with too many fields. Each error is reported with its
    ``unit`` (the source page or file), ``line`` and column.

    Args:
        spark: The Spark session.
        listing: The listing type of the input files.
        input_folder: CSV files, each validated using its own header. If the header starts with the
            lineage columns of one of ``ORIGINS``, they identify each record's source page or file
            and are also exported. Otherwise the CSV file itself is the unit of validation.
        output_folder: Overwritten with the semicolon-separated export.
        report_folder: Where to write the reject reports.
        fail_on_rejects: Raise if any input is rejected, leaving the previous export unchanged.
    """
    report_folder = report_folder or default_report_folder(output_folder)
    validate_no_path_overlap(spark, input_folder, output_folder, report_folder)

    def report_rejects(rejected: DataFrame, name: str) -> None:
        write_reject_report(
            rejected,
            f"{report_folder}/{name}",
            f"{listing.kind} {name}",
            fail_on_rejects,
        )

    files = read_whole_files(spark, input_folder).withColumn(
        "kind", F.lit(listing.kind)
    )
    validated = materialize(validate_files(files, ORIGINS))
    parsed, origin_indices, _ = run_concurrently(
        spark,
        lambda: materialize(
            parse_listing(unbundle_records(validated, listing, ORIGINS), listing)
        ),
        lambda: list_partition_values(validated, "origin"),
        lambda: report_rejects(filter_rejected(validated), "files"),
    )
    width_errors = parsed.where("too_wide").select(
        "unit", "line", F.lit("too_wide").alias("reason")
    )
    errors = find_malformed_cells(parsed.where("NOT too_wide"), "unit", "line")
    errors = errors.unionByName(width_errors, allowMissingColumns=True)
    valid_records, _ = run_concurrently(
        spark,
        lambda: exclude_invalid_files(parsed, errors, "unit", "line"),
        lambda: report_rejects(errors, "cells"),
    )

    lineage_columns = [
        name for index in origin_indices for name in ORIGINS[index].names
    ]
    cleaned = valid_records.select(*lineage_columns, *listing.columns)
    export = with_headers(cleaned, listing)
    write_spreadsheet_csv(export, output_folder)
    return read_spreadsheet_csv(spark, output_folder, export.schema).toDF(
        *cleaned.columns
    )


def run_pages_to_spreadsheet(
    spark: SparkSession, listing: Listing, pages_path: str, output_folder: str
) -> DataFrame:
    """Scrape one listing type into ``<kind>_text``, then clean it into ``<kind>_clean``."""
    text_folder, clean_folder = (
        f"{output_folder}/{listing.kind}_{stage}" for stage in ("text", "clean")
    )
    run_scrape(spark, listing, pages_path, text_folder, keep_origin=True)
    return run_clean(spark, listing, text_folder, clean_folder)


def run_spreadsheets(
    spark: SparkSession, fund_pages_path: str, stock_pages_path: str, output_folder: str
) -> dict[str, DataFrame]:
    """Run the offline pipeline for funds and stocks: pages to text CSV to spreadsheet CSV.

    Each page is validated as a separate file. Returns the exports keyed by listing type.
    """
    funds, stocks = run_concurrently(
        spark,
        lambda: run_pages_to_spreadsheet(spark, FUNDS, fund_pages_path, output_folder),
        lambda: run_pages_to_spreadsheet(
            spark, STOCKS, stock_pages_path, output_folder
        ),
    )
    return {FUNDS.kind: funds, STOCKS.kind: stocks}
