"""Add ingestion metadata to raw fund snapshots on write, and cast and filter them on read."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotalake.functions.dates import (
    parse_day,
    parse_utc_time,
    utc_day,
    format_utc_timestamp,
)
from cotalake.operators.cleaning import clean_numbers_lenient
from cotalake.operators.pages import bind_columns
from cotalake.operators.partitioning import estimate_num_partitions
from cotalake.schemas import DOUBLE, FUNDS, RAW_SCHEMA, TIMESTAMP

DEFAULT_SOURCE = "listing_site"
INGESTION_COLUMNS = ("data_ingestao", "timestamp_ingestao", "fonte", "dt")


def with_ingestion_metadata(
    df: DataFrame, source: str, ingested_at: Column | datetime | None = None
) -> DataFrame:
    """Add the ingestion date and timestamp, source tag and snapshot date as strings, using UTC.

    ``ingested_at`` is a column of capture times or a single timestamp. It defaults to the current
    time, evaluated once so that all actions on the result see the same value.
    """
    timestamp = (
        ingested_at
        if isinstance(ingested_at, Column)
        else F.lit(ingested_at or datetime.now(UTC))
    )
    day = utc_day(timestamp).cast("string")
    return df.withColumns(
        dict(
            zip(
                INGESTION_COLUMNS,
                (day, format_utc_timestamp(timestamp), F.lit(source), day),
                strict=True,
            )
        )
    )


def build_raw_snapshots(captures: DataFrame, source: str) -> DataFrame:
    """Build raw rows from validated fund pages, each with its page's ``url`` and its ``row_no``."""
    enriched_df = with_ingestion_metadata(captures, source, F.col("fetched_at"))
    exploded_df = bind_columns(
        enriched_df, FUNDS.columns, keep=["url", *INGESTION_COLUMNS]
    )
    return clean_numbers_lenient(exploded_df, FUNDS.measures).select(
        "url", "row_no", *RAW_SCHEMA.names
    )


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the schema's types and lowercase all names. Invalid values become null.

    Columns that already have the target type are not cast, which preserves predicate pushdown.
    """
    if df.schema == schema:
        return df
    target_types = {field.name: field.dataType for field in schema}

    def cast_field(field) -> Column:
        name = field.name.lower()
        value = df[field.name]
        target_type = target_types.get(name, field.dataType)
        if target_type != field.dataType:
            value = (
                format_utc_timestamp(value) if field.dataType == TIMESTAMP else value
            )
            value = value.try_cast(target_type)
            value = F.nanvl(value, F.lit(None)) if target_type == DOUBLE else value
        return value.alias(name)

    return df.select(*map(cast_field, df.schema))


def parse_dates(
    df: DataFrame, date_cols: Iterable[str], timestamp_cols: Iterable[str] = ()
) -> DataFrame:
    """Parse string columns as dates and UTC timestamps. Unparseable values become null."""
    return df.withColumns(
        {name: parse_day(F.col(name)) for name in date_cols}
        | {name: parse_utc_time(F.col(name)) for name in timestamp_cols}
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Empty strings are kept."""
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    return df


def cast_snapshots(raw_df: DataFrame) -> DataFrame:
    """Cast all raw rows to the raw schema and parse their dates and ingestion timestamps."""
    return parse_dates(
        cast_columns(raw_df, RAW_SCHEMA),
        ["data_ingestao", "dt"],
        ["timestamp_ingestao"],
    )


def filter_valid_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return typed rows with a ticker, a sector and a valid date, the input to all analyses."""
    # Validating the date as a string enables partition pruning and leaves only a plain cast per row.
    dated_df = filter_dated_snapshots(cast_columns(raw_df, RAW_SCHEMA)).withColumn(
        "dt", F.try_to_date("dt")
    )
    return drop_null_keys(
        parse_dates(dated_df, ["data_ingestao"], ["timestamp_ingestao"]), FUNDS.labels
    )


def filter_invalid_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`filter_valid_snapshots` drops, with the first ``reason``."""
    reason = (
        F.when(F.isnull("papel"), "null_papel")
        .when(F.isnull("segmento"), "null_segmento")
        .when(F.isnull("dt"), "null_dt")
        .when(parse_day(F.col("dt")).isNull(), "bad_dt")
    )
    return raw_df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def filter_dated_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows whose ``dt`` is a valid date, unchanged. No other column is validated."""
    return raw_df.where(parse_day(F.col("dt")).isNotNull())


def deduplicate_snapshots(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows on all columns, adding the number of occurrences as ``n_copies``.

    Most rows are unique, so map-side aggregation would hold a task's whole input in memory without
    reducing the shuffle. The rows are repartitioned first, with partitions sized by row count.
    """
    repartitioned_df = raw_df.repartition(
        estimate_num_partitions(raw_df), *RAW_SCHEMA.names
    )
    return repartitioned_df.groupBy(*RAW_SCHEMA.names).agg(
        F.count("*").alias("n_copies")
    )
