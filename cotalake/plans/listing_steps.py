"""Standalone queries for each pipeline stage from stored pages to clean listings.

They expose intermediate results, which helps when debugging a page or file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.jobs.ingest import ingest_funds
from cotalake.jobs.scrape import extract_listing_rows
from cotalake.operators import cleaning, pages
from cotalake.operators.inspection import preview, profile_columns
from cotalake.operators.snapshots import DEFAULT_SOURCE, with_ingestion_metadata
from cotalake.plans.inputs import load_pages, load_listing_records
from cotalake.plans.listings import FUND_TEXT_SQL, STOCK_TEXT_SQL
from cotalake.plans.sql_parts import parse_number_sql
from cotalake.plans.workspace import Workspace
from cotalake.schemas import FUNDS, STOCKS, Listing
from cotalake.sources import csv_files


def fund_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table cell extracted from the fund pages."""
    return pages.explode_table_cells(_extract_fund_tables(spark, data_dir))


def visible_fund_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund table cells after dropping address cells and reindexing the rest."""
    tables_df = _extract_fund_tables(spark, data_dir)
    return pages.explode_table_cells(
        pages.drop_cells_by_class(tables_df, FUNDS.hidden_class)
    )


def fund_page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraper's validation result for each fund page, ignoring the HTTP status."""
    return _load_validated_pages(spark, data_dir, FUNDS).select(
        "page_id", "n_rows", "max_width", "status"
    )


def named_fund_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fund table cells to columns by position, even on pages with the wrong column count."""
    return pages.bind_columns(
        _load_validated_pages(spark, data_dir, FUNDS),
        FUNDS.columns,
        ["page_id", "status"],
    )


def fund_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unparsed rows from valid fund pages without writing them."""
    return extract_listing_rows(_load_validated_pages(spark, data_dir, FUNDS), FUNDS)


def stock_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unparsed rows from valid stock pages without writing them."""
    return extract_listing_rows(_load_validated_pages(spark, data_dir, STOCKS), STOCKS)


def ingested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that ingestion would write for the fund pages."""
    return ingest_funds(pages.validate_pages(load_pages(spark, data_dir, FUNDS), FUNDS))


def _extract_fund_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_html_table(load_pages(spark, data_dir, FUNDS), FUNDS.table_id)


def _load_validated_pages(
    spark: SparkSession, data_dir: str, listing: Listing
) -> DataFrame:
    return pages.validate_pages(
        load_pages(spark, data_dir, listing), listing, check_response=False
    )


def capture_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ingestion date, timestamp, source and snapshot date for each fund page."""
    pages_df = load_pages(spark, data_dir, FUNDS).select("page_id", "fetched_at")
    return with_ingestion_metadata(pages_df, DEFAULT_SOURCE, F.col("fetched_at")).drop(
        "fetched_at"
    )


CAPTURE_STAMPS_SQL = f"""
SELECT page_id, strftime(clock, '%Y-%m-%d') AS data_ingestao,
       strftime(clock, '%Y-%m-%d %H:%M:%S') AS timestamp_ingestao, '{DEFAULT_SOURCE}' AS fonte,
       data_ingestao AS dt
FROM (SELECT page_id, make_timestamp(epoch_us(fetched_at)) AS clock FROM fund_pages)
"""


def lenient_fund_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fund listings with the ingestion rules: percentage points, and null if malformed."""
    return cleaning.clean_numbers_lenient(
        load_listing_records(spark, data_dir, FUNDS), FUNDS.measures
    )


LENIENT_FUND_NUMBERS_SQL = f"""
SELECT * REPLACE ({", ".join(f"{parse_number_sql(name)} AS {name}" for name in FUNDS.measures)})
FROM fund_listings
"""


def stock_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the non-percentage stock measures and count malformed values."""
    return _clean_columns(
        spark, data_dir, STOCKS, cleaning.clean_numbers_strict, STOCKS.amounts
    )


def stock_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stock percentages to fractions and count malformed values."""
    return _clean_columns(
        spark, data_dir, STOCKS, cleaning.clean_percents, STOCKS.percents
    )


def fund_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fund percentages to fractions and count malformed values."""
    return _clean_columns(
        spark, data_dir, FUNDS, cleaning.clean_percents_ungrouped, FUNDS.percents
    )


def _clean_columns(
    spark: SparkSession,
    data_dir: str,
    listing: Listing,
    clean: Callable[[DataFrame, Sequence[str]], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    records_df = cleaning.nullify_missing_values(
        load_listing_records(spark, data_dir, listing), listing
    )
    return clean(records_df, columns).select(
        "file_id", "line_no", *columns, F.size("malformed").alias("n_malformed")
    )


def _clean_columns_sql(
    records_sql: str, columns: Sequence[str], delete: str, divisor: int
) -> str:
    value_exprs = {name: parse_number_sql(f"record.{name}", delete) for name in columns}
    select_exprs = (
        f"{expr} / {divisor} AS {name}" for name, expr in value_exprs.items()
    )
    malformed_flags = (
        f"(record.{name} IS NOT NULL AND {value_exprs[name]} IS NULL)::INT"
        for name in columns
    )
    return f"""
    SELECT file_id, line_no, {", ".join(select_exprs)}, {" + ".join(malformed_flags)} AS n_malformed
    FROM ({records_sql}) record
    """


STOCK_AMOUNTS_SQL = _clean_columns_sql(STOCK_TEXT_SQL, STOCKS.amounts, ".", 1)
STOCK_FRACTIONS_SQL = _clean_columns_sql(STOCK_TEXT_SQL, STOCKS.percents, ".%", 100)
FUND_FRACTIONS_SQL = _clean_columns_sql(FUND_TEXT_SQL, FUNDS.percents, "%", 100)


def clean_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fund listings into numbers and fractions without a CSV round trip."""
    return cleaning.clean_listing(load_listing_records(spark, data_dir, FUNDS), FUNDS)


def clean_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stock listings into numbers and fractions without a CSV round trip."""
    return cleaning.clean_listing(load_listing_records(spark, data_dir, STOCKS), STOCKS)


def stock_records_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip stock records through CSV; lossless except that empty strings become null."""
    return _round_trip_csv(load_listing_records(spark, data_dir, STOCKS))


STOCK_RECORDS_THROUGH_CSV_SQL = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in STOCKS.columns)})
FROM stock_listings
"""


def fund_records_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning step's input: fund records read from CSV, with missing values as null."""
    return cleaning.nullify_missing_values(
        _round_trip_csv(load_listing_records(spark, data_dir, FUNDS)), FUNDS
    )


def fund_spreadsheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the leniently parsed fund listings as spreadsheet CSV and read them back."""
    funds_df = lenient_fund_numbers(spark, data_dir)
    export_dir = Workspace(spark).folder("export")
    csv_files.write_spreadsheet_csv(funds_df, export_dir)
    return csv_files.read_spreadsheet_csv(spark, export_dir, funds_df.schema)


FUND_SPREADSHEET_SQL = f"""
SELECT * REPLACE (nullif(papel, '') AS papel, nullif(segmento, '') AS segmento)
FROM ({LENIENT_FUND_NUMBERS_SQL})
"""


def _round_trip_csv(records_df: DataFrame) -> DataFrame:
    text_dir = Workspace(records_df.sparkSession).folder("text")
    csv_files.write_csv(records_df, text_dir)
    return csv_files.read_csv_text(records_df.sparkSession, text_dir, records_df.schema)


def ingestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type and non-null count of each column that ingestion would write."""
    return profile_columns(ingested_rows(spark, data_dir))


def first_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five scraped rows of each valid stock page."""
    return preview(stock_listing(spark, data_dir), ["row_no"], per=["page_id"])
