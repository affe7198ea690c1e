"""Validate and parse listing CSV files from a DataFrame with one whole file per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotalake.checkpoints import materialize
from cotalake.functions.arrays import count_shorter, evaluate_once, max_array_length
from cotalake.functions.csv_text import (
    ends_inside_quotes,
    unescape_field,
    split_records,
)
from cotalake.functions.text import null_if_missing
from cotalake.operators.joins import lookup_join
from cotalake.operators.pages import OK, filter_accepted, bind_columns
from cotalake.schemas import LISTINGS, Listing


def validate_files(
    files_df: DataFrame, origin_schemas: Sequence[StructType] = ()
) -> DataFrame:
    """Replace each file's ``csv_text`` with its validation results and data ``rows``.

    ``kind`` determines the expected header. ``status`` is the first match among ``empty``,
    ``bad_header``, ``open_quote``, ``too_wide`` and ``ok``. The counts ``n_records`` and
    ``short_records`` are set only for valid files.

    A header may be prefixed with the columns of one of ``origin_schemas``, whose index is stored in
    ``origin``. Such a file bundles records from many sources, so a record with too many fields does
    not cause the whole file to be rejected.
    """
    text = F.col("csv_text")
    records = F.col("records")
    header = F.transform(F.get(records, 0), F.lower)
    n_columns = F.size(F.get(records, 0))
    expected = _expected_header(F.col("kind"))
    matches = (
        header == F.concat(F.lit(schema.names), expected) for schema in origin_schemas
    )
    origin_idx = F.coalesce(
        *(F.when(is_match, i) for i, is_match in enumerate(matches)),
        F.lit(None).cast("int"),
    )
    is_unbundled = F.isnull("origin")
    status = (
        F.when(F.get(records, 0).isNull(), "empty")
        .when(is_unbundled & ~header.eqNullSafe(expected), "bad_header")
        .when(ends_inside_quotes(text), "open_quote")
        .when(is_unbundled & (max_array_length(records) > n_columns), "too_wide")
        .otherwise(OK)
    )
    return (
        files_df.withColumn("records", evaluate_once(split_records(text)))
        .withColumn("origin", origin_idx)
        .withColumn("status", evaluate_once(status))
        .withColumn(
            "rows", F.when(F.col("status") == OK, F.slice(records, 2, F.size(records)))
        )
        .withColumn("n_records", F.array_size("rows").cast("bigint"))
        .withColumn("short_records", count_shorter(F.col("rows"), n_columns))
        .drop("csv_text", "records")
    )


def extract_file_records(
    validated_df: DataFrame, listing: Listing, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract the raw records of valid files.

    Returns ``file_id``, a 1-based ``line_no``, ``extra_cols`` and the listing's columns as strings.
    """
    records_df = bind_columns(
        filter_accepted(validated_df), listing.columns, ["file_id", *extra_cols]
    )
    return records_df.select(
        "file_id",
        F.col("row_no").alias("line_no"),
        *extra_cols,
        *(
            unescape_field(null_if_missing(F.col(name))).alias(name)
            for name in listing.columns
        ),
    )


def unbundle_records(
    validated_df: DataFrame, listing: Listing, origin_schemas: Sequence[StructType]
) -> DataFrame:
    """Extract the raw records of valid files, each of which may use one of ``origin_schemas``.

    ``unit`` identifies the records that are accepted or rejected together, and ``line`` is the
    position within it. They come from the first two origin columns, falling back to the file ID and
    record number. ``too_wide`` flags records with extra fields. The columns of all origin schemas
    follow (null where a file lacks them), and then the listing's columns.
    """
    cells = F.col("cells")

    def select_by_origin(values: Sequence[Column], default: Column) -> Column:
        return F.coalesce(F.get(F.array(*values), "origin"), default)

    unit_ids = [
        F.concat(F.lit(f"{schema.names[0]}="), F.get(cells, 0))
        for schema in origin_schemas
    ]
    line = select_by_origin(
        [F.get(cells, 1).try_cast("int")] * len(origin_schemas), F.col("position") + 1
    )
    column_offset = select_by_origin(
        [F.lit(len(schema)) for schema in origin_schemas], F.lit(0)
    )
    records_df = (
        filter_accepted(validated_df)
        .withColumn("skipped", column_offset)
        .select(
            "file_id",
            "origin",
            "skipped",
            F.posexplode("rows").alias("position", "cells"),
        )
    )
    return records_df.select(
        select_by_origin(unit_ids, F.col("file_id")).alias("unit"),
        line.alias("line"),
        (F.size(cells) > F.col("skipped") + len(listing.columns)).alias("too_wide"),
        *(
            F.when(
                F.col("origin") == origin_idx, F.get(cells, i).try_cast(f.dataType)
            ).alias(f.name)
            for origin_idx, schema in enumerate(origin_schemas)
            for i, f in enumerate(schema)
        ),
        *(
            unescape_field(null_if_missing(F.get(cells, F.col("skipped") + i))).alias(
                name
            )
            for i, name in enumerate(listing.columns)
        ),
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each file's validation results and flag duplicate files.

    For a duplicate, ``copy_of`` is the lowest ``file_id`` with the same kind, date and content.
    Contents are compared by SHA-256 digest to avoid shuffling the full text.
    """
    dedup_keys = ["kind", "listed_on", "digest"]
    audit_df = materialize(
        validate_files(
            files_df.withColumn("digest", F.unhex(F.sha2("csv_text", 256)))
        ).drop("rows")
    )
    originals_df = (
        audit_df.groupBy(*dedup_keys)
        .agg(F.min("file_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return lookup_join(
        audit_df, originals_df, dedup_keys, spread_by=["file_id"]
    ).select(
        "file_id",
        "kind",
        "status",
        "n_records",
        "short_records",
        F.nullif("original", "file_id").alias("copy_of"),
    )


def _expected_header(kind: Column) -> Column:
    return F.coalesce(
        *(
            F.when(kind == name, F.lit(list(listing.columns)))
            for name, listing in LISTINGS.items()
        )
    )
