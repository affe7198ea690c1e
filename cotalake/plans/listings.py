"""Queries that extract, clean and audit listings from stored pages and delivered CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.analytics.quality import profile_number_formats
from cotalake.jobs.clean import load_files, run_clean, run_spreadsheets
from cotalake.jobs.scrape import run_scrape, with_headers
from cotalake.operators.cleaning import (
    nullify_missing_values,
    clean_listing,
    find_malformed_cells,
    parse_listing,
)
from cotalake.operators.inspection import preview, profile_columns
from cotalake.operators.listing_files import audit_files
from cotalake.operators.page_recovery import recover_rows, find_unrecoverable_pages
from cotalake.operators.pages import (
    validate_pages,
    extract_html_table,
    explode_table_cells,
)
from cotalake.plans.inputs import load, load_pages, load_listing_records, table_path
from cotalake.plans.sql_parts import parse_number_sql, nullify_missing_sql
from cotalake.plans.workspace import Workspace
from cotalake.schemas import FILE_LINEAGE_SCHEMA, FUNDS, STOCKS, Listing
from cotalake.sources.csv_files import write_csv
from cotalake.sources.reports import write_reject_report

# Columns shared by funds and stocks. Stock listings store ``dividend_yield`` as ``dy``.
_COMMON_COLUMNS = ("papel", "cotacao", "pvp", "dividend_yield")


def scrape_fund_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fund table of every stored page, without addresses, into a text CSV."""
    output_dir = Workspace(spark).folder("text")
    return run_scrape(
        spark, FUNDS, table_path(data_dir, "fund_pages"), output_dir, keep_origin=False
    )


def scrape_stock_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stock table of every stored page into a text CSV."""
    output_dir = Workspace(spark).folder("text")
    return run_scrape(
        spark,
        STOCKS,
        table_path(data_dir, "stock_pages"),
        output_dir,
        keep_origin=False,
    )


def clean_fund_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fund listings into numbers and fractions and export them as spreadsheet CSV."""
    return _clean_via_csv(load_listing_records(spark, data_dir, FUNDS), FUNDS)


def clean_stock_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stock listings into numbers and fractions and export them as spreadsheet CSV."""
    return _clean_via_csv(load_listing_records(spark, data_dir, STOCKS), STOCKS)


def _clean_via_csv(records_df: DataFrame, listing: Listing) -> DataFrame:
    spark = records_df.sparkSession
    workspace = Workspace(spark)
    text_dir = workspace.folder("text")
    write_csv(with_headers(records_df, listing), text_dir)
    return run_clean(spark, listing, text_dir, workspace.folder("clean"))


def _text_listing_sql(listing: Listing) -> str:
    select_list = ", ".join(
        f"{nullify_missing_sql(name)} AS {name}" for name in listing.columns
    )
    return f"SELECT file_id, line_no, listed_on, {select_list} FROM {listing.kind}_listings"


def _value_sql(listing: Listing, name: str) -> str:
    column_ref = f"record.{name}"
    if name in listing.percents:
        return f"{parse_number_sql(column_ref, '.%' if listing.grouped_percents else '%')} / 100"
    number_expr = parse_number_sql(column_ref, ".")
    if name in listing.counts:
        return f"CASE WHEN {number_expr} % 1 = 0 THEN try_cast({number_expr} AS BIGINT) END"
    return number_expr


def _is_malformed_sql(listing: Listing, name: str) -> str:
    return f"(record.{name} IS NOT NULL AND {_value_sql(listing, name)} IS NULL)"


def _clean_listing_sql(listing: Listing) -> str:
    measures_sql = ", ".join(
        f"{_value_sql(listing, name)} AS {name}" for name in listing.measures
    )
    is_malformed = " OR ".join(
        _is_malformed_sql(listing, name) for name in listing.measures
    )
    return f"""
    SELECT file_id, line_no, listed_on, {", ".join(listing.labels)}, {measures_sql}
    FROM ({_text_listing_sql(listing)}) record
    QUALIFY NOT bool_or({is_malformed}) OVER (PARTITION BY file_id)
    """


FUND_TEXT_SQL = _text_listing_sql(FUNDS)
STOCK_TEXT_SQL = _text_listing_sql(STOCKS)
CLEAN_FUNDS_SQL = _clean_listing_sql(FUNDS)
CLEAN_STOCKS_SQL = _clean_listing_sql(STOCKS)


def malformed_listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed cells that cause cleaning to reject a file, so they can be corrected."""

    def get_malformed_cells(listing: Listing) -> DataFrame:
        return find_malformed_cells(
            parse_listing(load_listing_records(spark, data_dir, listing), listing)
        )

    return _union_funds_and_stocks(get_malformed_cells).drop("reason")


MALFORMED_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT '{listing.kind}' AS kind, file_id, line_no, '{name}' AS column_name,
               {name} AS cell_text
        FROM ({_text_listing_sql(listing)}) record WHERE {_is_malformed_sql(listing, name)}"""
    for listing in (FUNDS, STOCKS)
    for name in listing.measures
)


def listing_pages_to_spreadsheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fund and stock pages to spreadsheet CSV via text CSV; return the common columns."""
    exports = run_spreadsheets(
        spark,
        table_path(data_dir, "fund_pages"),
        table_path(data_dir, "stock_pages"),
        Workspace(spark).folder("listings"),
    )
    return _union_funds_and_stocks(
        lambda listing: _shared(exports[listing.kind], "page_id", "row_no")
    )


def extract_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all listing cells and their CSS classes, including addresses and rejected pages."""

    def extract_cells(listing: Listing) -> DataFrame:
        return explode_table_cells(
            extract_html_table(load_pages(spark, data_dir, listing), listing.table_id)
        )

    return _union_funds_and_stocks(extract_cells)


def audit_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored page's row counts and validate its response, table and column count."""
    audit_df = _union_funds_and_stocks(
        lambda listing: validate_pages(load_pages(spark, data_dir, listing), listing)
    )
    return audit_df.select(
        "kind", "page_id", "n_rows", "short_rows", "max_width", "status"
    )


def recover_changed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from pages with a changed layout or column count by matching column headers.

    Columns specific to the other listing type are null. Unrecoverable pages go to a reject report.
    """
    unrecoverable_df = _union_funds_and_stocks(
        lambda listing: find_unrecoverable_pages(
            load_pages(spark, data_dir, listing), listing
        )
    )
    report_dir = Workspace(spark).folder("unrecoverable")
    write_reject_report(
        unrecoverable_df.withColumn("reason", F.lit("no_known_header")),
        report_dir,
        "pages",
    )
    return _union_funds_and_stocks(
        lambda listing: recover_rows(load_pages(spark, data_dir, listing), listing)
    )


def read_fund_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered fund CSV files as unparsed records, rejecting invalid files."""
    report_dir = Workspace(spark).folder("refused")
    return load_files(load(spark, data_dir, "listing_files"), FUNDS, report_dir)


def audit_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of each delivered CSV file and detect duplicate deliveries."""
    return audit_files(load(spark, data_dir, "listing_files"))


def profile_listing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listing column's type and non-null count before and after cleaning."""

    def profile_listing(listing: Listing) -> DataFrame:
        records_df = load_listing_records(spark, data_dir, listing)
        stages = {
            "text": nullify_missing_values(records_df, listing),
            "clean": clean_listing(records_df, listing),
        }
        text_profile_df, clean_profile_df = (
            profile_columns(df.select(*listing.columns)).select(
                F.lit(stage).alias("stage"), "*"
            )
            for stage, df in stages.items()
        )
        return text_profile_df.union(clean_profile_df)

    return _union_funds_and_stocks(profile_listing)


LISTING_PROFILES_SQL = f"""
WITH fund_text AS ({FUND_TEXT_SQL}), fund_clean AS ({CLEAN_FUNDS_SQL}),
     stock_text AS ({STOCK_TEXT_SQL}), stock_clean AS ({CLEAN_STOCKS_SQL})
""" + " UNION ALL ".join(
    f"""SELECT '{listing.kind}' AS kind, '{stage}' AS stage, {position} AS position,
               '{name}' AS column_name,
               replace(lower(typeof(max({name}))), 'varchar', 'string') AS dtype,
               count({name}) AS non_null, count(*) AS n_rows
        FROM {listing.kind}_{stage}"""
    for listing in (FUNDS, STOCKS)
    for stage in ("text", "clean")
    for position, name in enumerate(listing.columns, 1)
)


def preview_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each listing file, unchanged, for manual inspection."""

    def preview_records(listing: Listing) -> DataFrame:
        records_df = _shared(
            load_listing_records(spark, data_dir, listing), *FILE_LINEAGE_SCHEMA.names
        )
        return preview(records_df, ["line_no"], per=["file_id"])

    return _union_funds_and_stocks(preview_records)


FIRST_RECORDS_SQL = """
SELECT * FROM (
    SELECT 'fund' AS kind, file_id, line_no, listed_on, papel, cotacao, pvp, dividend_yield
    FROM fund_listings
    UNION ALL SELECT 'stock', file_id, line_no, listed_on, papel, cotacao, pvp, dy
    FROM stock_listings
) QUALIFY row_number() OVER (PARTITION BY kind, file_id ORDER BY line_no) <= 5
"""


def compare_number_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four number parsing rules on each distinct measure string in the listings."""
    return profile_number_formats(
        load_listing_records(spark, data_dir, FUNDS),
        load_listing_records(spark, data_dir, STOCKS),
    )


NUMBER_SPELLINGS_SQL = f"""
SELECT cell_text, count(*) AS n_cells, {parse_number_sql("cell_text")} AS lenient_value,
       {parse_number_sql("cell_text", ".")} AS strict_value, {parse_number_sql("cell_text")} / 100 AS stock_fraction,
       {parse_number_sql("cell_text", "%")} / 100 AS fund_fraction
FROM (
    SELECT unnest([{", ".join(FUNDS.measures)}]) AS cell_text FROM fund_listings
    UNION ALL SELECT unnest([{", ".join(STOCKS.measures)}]) FROM stock_listings
) WHERE cell_text IS NOT NULL GROUP BY cell_text
"""


def _union_funds_and_stocks(build_df: Callable[[Listing], DataFrame]) -> DataFrame:
    funds_df, stocks_df = (
        build_df(listing).select(F.lit(listing.kind).alias("kind"), "*")
        for listing in (FUNDS, STOCKS)
    )
    return funds_df.unionByName(stocks_df, allowMissingColumns=True)


def _shared(rows: DataFrame, *origin: str) -> DataFrame:
    return rows.withColumnRenamed("dy", "dividend_yield").select(
        *origin, *_COMMON_COLUMNS
    )
