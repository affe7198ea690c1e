"""Recover rows from pages whose layout changed by mapping their headers to listing columns.

The regular jobs locate the table by id and map cells by position, so they must reject a page when
either changes. Recovery uses the page's own headers instead, which handles a new id, missing end
tags, and added, dropped or reordered columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.functions.arrays import evaluate_once
from cotalake.functions.html_tables import all_tables
from cotalake.functions.text import has_token, header_key
from cotalake.operators.pages import (
    audit_pages,
    drop_cells_by_class,
    extract_html_table,
)
from cotalake.schemas import Listing

LAYOUT_ERRORS = ("no_table", "bad_width")

# A header row must match this many columns, including the ticker, to avoid false positives on menus.
MIN_KNOWN_HEADERS = 3


def recover_rows(pages: DataFrame, listing: Listing) -> DataFrame:
    """Recover listing rows from pages rejected with a layout error.

    Skips HTTP error responses and the pages returned by :func:`find_unrecoverable_pages`.

    Returns:
        ``page_id``, ``row_no``, the rejection reason ``rejected_as``, the listing's string columns
        (null if missing from the page), and two data quality indicators. ``surplus_cells`` is the
        row's cell count minus the header count. ``plausible`` is true if percent signs appear in
        the percentage columns and no others, which is unlikely for a misaligned row.
    """
    rows = (
        _with_best_header(pages, listing)
        .where("recognized")
        .select(
            "page_id",
            "rejected_as",
            F.col("header.keys").alias("keys"),
            F.posexplode(
                _rows_after_header(F.col("tables"), F.col("header"), listing)
            ).alias("row", "cells"),
        )
    )
    return rows.select(
        "page_id",
        (F.col("row") + 1).alias("row_no"),
        "rejected_as",
        *(_cell_for_column(name).alias(name) for name in listing.columns),
        (F.size("cells") - F.size("keys")).alias("surplus_cells"),
    ).withColumn("plausible", _has_valid_percent_signs(listing))


def find_unrecoverable_pages(pages: DataFrame, listing: Listing) -> DataFrame:
    """Return ``page_id`` and ``rejected_as`` for layout errors with no recognizable header row."""
    header_df = _with_best_header(pages, listing)
    return header_df.where("NOT recognized").select("page_id", "rejected_as")


def _with_best_header(pages: DataFrame, listing: Listing) -> DataFrame:
    tables = extract_html_table(pages, listing.table_id)
    if listing.hidden_class:
        tables = drop_cells_by_class(tables, listing.hidden_class)
    rejected_df = audit_pages(tables, len(listing.columns)).where(
        F.col("status").isin(*LAYOUT_ERRORS)
    )
    parsed_df = rejected_df.select(
        "page_id",
        F.col("status").alias("rejected_as"),
        all_tables(F.col("html")).alias("tables"),
    )
    header_df = parsed_df.withColumn(
        "header", evaluate_once(_find_best_header(F.col("tables"), listing))
    )
    return header_df.withColumn(
        "recognized", F.zeroifnull("header.known") >= MIN_KNOWN_HEADERS
    )


def _has_valid_percent_signs(listing: Listing) -> Column:
    mismatches = (
        F.col(name).rlike(r"\d")
        & (F.col(name).contains("%") != (name in listing.percents))
        for name in listing.measures
    )
    return ~F.greatest(*mismatches, F.lit(False))


def _to_header_key(column: str) -> str:
    return column.replace("_", "")


def _find_best_header(tables: Column, listing: Listing) -> Column:
    """Return the position and normalized ``keys`` of the row that matches the most columns.

    Ties are broken by the narrower row, then the earlier row, which favors a listing over an
    enclosing layout table, and then by the longer table, which favors it over an empty template.
    """
    expected_keys = F.lit([_to_header_key(name) for name in listing.columns])

    def score_table_rows(table: Column, table_no: Column) -> Column:
        def score_row(keys: Column, row_no: Column) -> Column:
            n_matches = F.size(F.array_intersect(keys, expected_keys))
            return F.struct(
                F.when(F.array_contains(keys, "papel"), n_matches)
                .otherwise(0)
                .alias("known"),
                (-F.size(keys)).alias("narrowness"),
                (-row_no).alias("minus_row"),
                F.size(table).alias("length"),
                (-table_no).alias("minus_table"),
                keys.alias("keys"),
            )

        return F.transform(
            F.transform(table, lambda row: _header_keys(row, listing)), score_row
        )

    return F.array_max(F.flatten(F.transform(tables, score_table_rows)))


def _header_keys(row: Column, listing: Listing) -> Column:
    keys = F.transform(_visible_cells(row, listing)["text"], header_key)
    # Hidden cells are dropped from every row, so drop their header too to keep columns aligned.
    return F.array_remove(keys, listing.hidden_class) if listing.hidden_class else keys


def _rows_after_header(tables: Column, header: Column, listing: Listing) -> Column:
    """Return cell text for rows after the header, skipping repeated headers and one-cell notes."""
    table = F.get(tables, -header["minus_table"])
    body_rows = F.filter(table, lambda _, row_no: row_no > -header["minus_row"])
    cell_texts = F.transform(
        body_rows, lambda row: _visible_cells(row, listing)["text"]
    )
    ticker_index = (F.array_position(header["keys"], "papel") - 1).cast("int")
    return F.filter(
        cell_texts,
        lambda cells: (F.size(cells) > 1)
        & (header_key(F.get(cells, ticker_index)) != "papel"),
    )


def _visible_cells(row: Column, listing: Listing) -> Column:
    if not listing.hidden_class:
        return row
    return F.filter(row, lambda cell: ~has_token(cell["classes"], listing.hidden_class))


def _cell_for_column(column: str) -> Column:
    return F.get(
        "cells", (F.array_position("keys", _to_header_key(column)) - 1).cast("int")
    )
