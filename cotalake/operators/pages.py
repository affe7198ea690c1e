"""Extract and validate listing rows from stored HTML pages.

Each page remains a single row, with its table in an array column, until it has been validated. The
only shuffle is the deduplication of multiple captures of the same listing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.functions.arrays import count_shorter, evaluate_once, max_array_length
from cotalake.functions.dates import utc_day
from cotalake.functions.html_tables import data_rows
from cotalake.functions.text import has_token
from cotalake.operators.ranking import max_row_per_group
from cotalake.schemas import Listing
from cotalake.session import limit_arrow_batches

OK = "ok"

# Workers use several times the batch size in memory, and Spark defaults to 10,000 pages or 64 MB.
PAGE_BATCH_BYTES = 4 * 2**20


def extract_html_table(pages: DataFrame, table_id: str) -> DataFrame:
    """Add ``rows``: the data rows of the first table with this id, or null if there is none.

    As a side effect, lowers the session's Arrow batch size limit to ``PAGE_BATCH_BYTES``. A page
    that exceeds the limit is still read in full.
    """
    limit_arrow_batches(pages.sparkSession, PAGE_BATCH_BYTES)
    return pages.withColumn("rows", data_rows(F.col("html"), table_id))


def drop_cells_by_class(tables: DataFrame, css_class: str) -> DataFrame:
    """Drop cells with the given CSS class, shifting subsequent cells in the row to the left."""

    def filter_cells(row):
        return F.filter(row, lambda cell: ~has_token(cell["classes"], css_class))

    return tables.withColumn("rows", F.transform("rows", filter_cells))


def audit_pages(
    tables: DataFrame, width: int, *, check_response: bool = True
) -> DataFrame:
    """Add ``n_rows``, ``short_rows``, ``max_width`` and ``status`` to every page.

    The status is ``http_error``, ``no_table``, ``bad_width`` or ``ok``. The width check uses only
    the widest row: footnotes are shorter, whereas a layout change affects every row.
    """
    status = (
        F.when(F.col("rows").isNull(), "no_table")
        .when(F.col("max_width") != width, "bad_width")
        .otherwise(OK)
    )
    if check_response:
        status = F.when(F.col("http_status").between(400, 599), "http_error").otherwise(
            status
        )
    return tables.withColumns(
        {
            "n_rows": F.zeroifnull(F.array_size("rows").cast("bigint")),
            "short_rows": F.zeroifnull(count_shorter(F.col("rows"), width)),
            "max_width": max_array_length(F.col("rows")),
        }
    ).withColumn("status", status)


def validate_pages(
    pages: DataFrame, listing: Listing, *, check_response: bool = True
) -> DataFrame:
    """Replace each page's ``html`` with audit columns and the text of its listing cells."""
    tables = extract_html_table(pages, listing.table_id).drop("html")
    if listing.hidden_class:
        tables = drop_cells_by_class(tables, listing.hidden_class)
    text_df = tables.withColumn(
        "rows", evaluate_once(F.transform("rows", lambda row: row["text"]))
    )
    return audit_pages(text_df, len(listing.columns), check_response=check_response)


def filter_accepted(audited_df: DataFrame) -> DataFrame:
    """Return the pages or files that passed validation."""
    return audited_df.where(F.col("status") == OK)


def filter_rejected(audited_df: DataFrame) -> DataFrame:
    """Return the pages or files that failed validation, with ``status`` renamed to ``reason``."""
    return (
        audited_df.where(F.col("status") != OK)
        .drop("rows")
        .withColumnRenamed("status", "reason")
    )


def with_capture_day(pages: DataFrame) -> DataFrame:
    """Add ``dt``, the UTC date on which each page was fetched, as a string."""
    return pages.withColumn("dt", utc_day(F.col("fetched_at")).cast("string"))


def get_latest_captures(pages: DataFrame) -> DataFrame:
    """Return the latest capture per ``url`` and day, adding the day as ``dt``."""
    return max_row_per_group(
        with_capture_day(pages), ["url", "dt"], ["fetched_at", "page_id"]
    )


def bind_columns(
    tables: DataFrame, column_names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode tables into rows with the ``keep`` columns, a 1-based ``row_no`` and named cells.

    Cells are mapped to ``column_names`` by position, and short rows are padded with nulls.
    """
    return _explode_with_position(tables, "rows", keep, "row_no").select(
        *keep,
        "row_no",
        *(F.get("item", index).alias(name) for index, name in enumerate(column_names))
    )


def explode_table_cells(tables: DataFrame) -> DataFrame:
    """Explode extracted tables into one row per cell, with its position, text and CSS classes."""
    rows = _explode_with_position(tables, "rows", ["page_id"], "row_no")
    return _explode_with_position(
        rows, "item", ["page_id", "row_no"], "cell_no"
    ).select(
        "page_id",
        "row_no",
        "cell_no",
        F.col("item.text").alias("cell_text"),
        F.col("item.classes").alias("css_classes"),
    )


def _explode_with_position(
    df: DataFrame, array_col: str, keep: Sequence[str], position_col: str
) -> DataFrame:
    exploded_df = df.select(*keep, F.posexplode(array_col).alias(position_col, "item"))
    return exploded_df.withColumn(position_col, F.col(position_col) + 1)
