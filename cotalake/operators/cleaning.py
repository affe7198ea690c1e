"""Parse the string columns of a listing into numeric types.

The strict parsers do not raise on invalid input, because one bad file among thousands should not
fail the job. They set the value to null and record it in the ``malformed`` array column.
:func:`find_malformed_cells` reports these errors and :func:`filter_valid_files` drops their files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.functions.numbers import (
    NumberRule,
    grouped_percent,
    lenient_number,
    strict_number,
    ungrouped_percent,
    whole_number,
)
from cotalake.functions.text import null_if_missing
from cotalake.operators.joins import lookup_join
from cotalake.schemas import Listing


def clean_numbers_lenient(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse columns as doubles. Percentages are not rescaled; malformed values become null."""
    return df.withColumns({name: lenient_number(F.col(name)) for name in columns})


def clean_numbers_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles, flagging values with a percent sign as malformed."""
    return _parse_strict(df, columns, strict_number)


def clean_percents(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse percentages as fractions, allowing thousands separators."""
    return _parse_strict(df, columns, grouped_percent)


def clean_percents_ungrouped(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse percentages as fractions, flagging values with a thousands separator as malformed."""
    return _parse_strict(df, columns, ungrouped_percent)


def clean_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as 64-bit integers, flagging fractional values as malformed."""
    return _parse_strict(df, columns, whole_number)


def nullify_missing_values(df: DataFrame, listing: Listing) -> DataFrame:
    """Replace missing-value placeholders with null in all of a listing's columns."""
    return df.withColumns(
        {name: null_if_missing(F.col(name)) for name in listing.columns}
    )


def parse_listing(df: DataFrame, listing: Listing) -> DataFrame:
    """Strictly parse the amount, percentage and count columns of a listing."""
    parse_percents = (
        clean_percents if listing.grouped_percents else clean_percents_ungrouped
    )
    parsed_df = clean_numbers_strict(
        nullify_missing_values(df, listing), listing.amounts
    )
    return clean_counts(parse_percents(parsed_df, listing.percents), listing.counts)


def find_malformed_cells(
    df: DataFrame, file: str = "file_id", line: str = "line_no"
) -> DataFrame:
    """Return one row per malformed cell with its file, line, ``column_name`` and raw text."""
    return df.select(
        file, line, F.inline("malformed"), F.lit("malformed_number").alias("reason")
    )


def filter_valid_files(
    df: DataFrame, file: str = "file_id", line: str = "line_no"
) -> DataFrame:
    """Keep parsed records from files with no malformed cells. ``df`` is read more than once."""
    return exclude_invalid_files(
        df.drop("malformed"), find_malformed_cells(df, file, line), file, line
    )


def exclude_invalid_files(
    df: DataFrame, errors_df: DataFrame, file: str, line: str
) -> DataFrame:
    """Drop all records from files that appear in ``errors_df``."""
    invalid_files_df = errors_df.select(file, F.lit(True).alias("failed")).distinct()
    flagged_df = lookup_join(df, invalid_files_df, [file], spread_by=[line])
    return flagged_df.where(F.isnull("failed")).drop("failed")


def clean_listing(df: DataFrame, listing: Listing) -> DataFrame:
    """Parse a listing's numeric columns and drop every file that has a malformed cell."""
    return filter_valid_files(materialize(parse_listing(df, listing)))


def _parse_strict(
    df: DataFrame, columns: Sequence[str], parser: NumberRule
) -> DataFrame:
    if not columns:
        return df
    temp_cols = {name: f"{name}_value" for name in columns}
    errors = (
        F.when(
            F.isnotnull(name) & F.isnull(temp_col),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell_text")),
        )
        for name, temp_col in temp_cols.items()
    )
    malformed = F.array_compact(F.array(*errors))
    if "malformed" in df.columns:
        malformed = F.concat("malformed", malformed)
    return (
        df.withColumns(
            {temp_col: parser(F.col(name)) for name, temp_col in temp_cols.items()}
        )
        .withColumn("malformed", malformed)
        .withColumns({name: F.col(temp_col) for name, temp_col in temp_cols.items()})
        .drop(*temp_cols.values())
    )
