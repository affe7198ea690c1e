"""External Parquet tables in the session catalog.

Files are written by path, then the catalog metadata is updated. Unlike ``insertInto``, this
resolves columns by name and does not depend on the session's partition overwrite mode.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotalake.checkpoints import materialize
from cotalake.functions.dates import parse_day
from cotalake.operators.calendar import list_partition_values
from cotalake.sources.files import StoragePath
from cotalake.sources.parquet import (
    append_partitions,
    rebalance_by_partition,
    get_parent_folder,
    list_data_files,
    list_partition_folders,
    overwrite_folder,
    overwrite_partitions,
)


@dataclass(frozen=True)
class Table:
    """The name, location and partition columns of an external table."""

    database: str
    name: str
    folder: str
    partition_by: tuple[str, ...] = ()

    @property
    def sql_name(self) -> str:
        """The quoted, database-qualified name to use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.name)}"


def create_database(
    spark: SparkSession, database: str, folder: str | None = None
) -> None:
    """Create a database if it does not exist, in ``folder`` or the default warehouse directory."""
    location_clause = f"LOCATION {_quote_location(spark, folder)}" if folder else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )


def register_external_table(
    spark: SparkSession, table: Table, schema: StructType
) -> None:
    """Register a Parquet folder as an external table with ``schema`` and sync its partitions.

    An existing table keeps its definition, and no files are copied or modified.
    """
    create_database(spark, table.database)
    partition_columns = ", ".join(map(_quote_identifier, table.partition_by))
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.sql_name} ({schema.toNullable().toDDL()}) "
        f"USING parquet {partition_clause} LOCATION {_quote_location(spark, table.folder)}"
    )
    if table.partition_by and StoragePath(spark, table.folder).exists():
        spark.sql(f"REPAIR TABLE {table.sql_name} SYNC PARTITIONS")
    else:
        spark.catalog.refreshTable(table.sql_name)


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read a catalog table, refreshing it first to pick up files written by other sessions."""
    spark.catalog.refreshTable(table.sql_name)
    return spark.table(table.sql_name)


def find_table(spark: SparkSession, name: str) -> Table | None:
    """Look up a table definition by SQL name, returning None if it is not a Parquet table."""
    metadata = _describe_table(spark, name)
    if metadata.get("provider", "").lower() != "parquet":
        return None
    partition_by = tuple(metadata.get("partition_columns", ()))
    return Table(
        metadata["schema_name"],
        metadata["table_name"],
        metadata["location"],
        partition_by,
    )


def publish_table(rows: DataFrame, table: Table, *, clustered: bool = False) -> None:
    """Overwrite an entire table and create or update its catalog entry.

    Existing rows stay readable until all new rows are written, including after a failed write.
    If the table is unpartitioned or its partitioning changes, this only holds until the new rows
    are materialized and the copy begins.

    Args:
        rows: The data to write.
        table: The target table.
        clustered: Skip the shuffle because the source files have the same partitioning.
    """
    spark = rows.sparkSession
    metadata = _get_catalog_entry(spark, table)
    rows = rows if clustered else rebalance_by_partition(rows, table.partition_by)
    folders = [table.folder] if StoragePath(spark, table.folder).child_names() else []
    old_files_df = _list_existing_files(spark, folders)
    if old_files_df is not None and not _matches_partition_layout(old_files_df, table):
        rows, old_files_df = materialize(rows), None
    if old_files_df is None:
        overwrite_folder(rows, table.folder, table.partition_by)
    else:
        overwrite_partitions(rows, table.folder, *table.partition_by)
    if metadata and not (
        _matches_table_layout(spark, metadata, table)
        and dict(spark.table(table.sql_name).dtypes) == dict(rows.dtypes)
    ):
        spark.sql(f"DROP TABLE {table.sql_name}")
    register_external_table(spark, table, rows.schema)
    _clear_stale_partitions(table, folders, old_files_df)


def publish_days(
    rows: DataFrame,
    table: Table,
    days: Collection[date] | None = None,
    *,
    clustered: bool = False,
) -> None:
    """Overwrite only the selected dates of a table whose first partition column is ``dt``.

    New columns are added to the table schema and read as null in older partitions. Existing rows
    stay readable until all new rows are written.

    Args:
        rows: The complete data for the dates to overwrite.
        table: The target table.
        days: The dates to overwrite, by default those in ``rows``. Dates with no rows are cleared.
        clustered: See :func:`publish_table`.
    """
    spark = rows.sparkSession
    evolve_table_schema(spark, table, rows.schema)
    days = list_partition_values(rows, "dt") if days is None else days
    folders = list_partition_folders(spark, table.folder, "dt", days)
    old_files_df = _list_existing_files(spark, folders)
    rows = rows if clustered else rebalance_by_partition(rows, table.partition_by)
    overwrite_partitions(rows, table.folder, *table.partition_by)
    _register_daily_partitions(spark, table, rows.schema, days)
    _clear_stale_partitions(table, folders, old_files_df)


def append_daily_partitions(
    rows: DataFrame, table: Table, days: Collection[date], *, clustered: bool = False
) -> None:
    """Write like :func:`publish_days`, but append. Not idempotent: a rerun duplicates rows."""
    spark = rows.sparkSession
    evolve_table_schema(spark, table, rows.schema)
    rows = rows if clustered else rebalance_by_partition(rows, table.partition_by)
    append_partitions(rows, table.folder, *table.partition_by)
    _register_daily_partitions(spark, table, rows.schema, days)
    spark.catalog.refreshTable(table.sql_name)


def evolve_table_schema(spark: SparkSession, table: Table, schema: StructType) -> None:
    """Add any new columns in ``schema`` to a date-partitioned table before a write.

    Raises:
        ValueError: If the table layout or a column type differs, which would make existing
            partitions unreadable.
    """
    metadata = _get_catalog_entry(spark, table)
    if table.partition_by[:1] != ("dt",) or (
        metadata and not _matches_table_layout(spark, metadata, table)
    ):
        raise ValueError(
            f"{table.sql_name} is not partitioned by day like this in {table.folder}"
        )
    if not metadata:
        return
    existing_dtypes = {
        name.lower(): dtype for name, dtype in spark.table(table.sql_name).dtypes
    }
    new_columns = StructType()
    for column in schema:
        dtype = existing_dtypes.get(column.name.lower())
        if dtype is None:
            new_columns.add(column.name, column.dataType)
        elif dtype != column.dataType.simpleString():
            raise ValueError(
                f"column {column.name} of {table.sql_name} must stay {dtype}"
            )
    if new_columns.fields:
        spark.sql(f"ALTER TABLE {table.sql_name} ADD COLUMNS ({new_columns.toDDL()})")


def list_partition_dates(spark: SparkSession, table: Table) -> list[date]:
    """Return the partition dates in ascending order, using only catalog metadata."""
    if not spark.catalog.tableExists(table.sql_name):
        return []
    partition_date = parse_day(F.regexp_extract("partition", r"\Adt=([^/]*)", 1)).alias(
        "dt"
    )
    dates_df = (
        spark.sql(f"SHOW PARTITIONS {table.sql_name}").select(partition_date).dropna()
    )
    return sorted({row.dt for row in dates_df.collect()})


def _register_daily_partitions(
    spark: SparkSession, table: Table, schema: StructType, days: Collection[date]
) -> None:
    if table.partition_by != ("dt",) or not spark.catalog.tableExists(table.sql_name):
        register_external_table(spark, table, schema)
    elif partition_folders := list_partition_folders(spark, table.folder, "dt", days):
        partition_specs = " ".join(
            _partition_clause(table, folder) for folder in partition_folders
        )
        spark.sql(f"ALTER TABLE {table.sql_name} ADD IF NOT EXISTS {partition_specs}")


def _list_existing_files(
    spark: SparkSession, folders: Sequence[str]
) -> DataFrame | None:
    return (
        materialize(list_data_files(spark, folders).select("path")) if folders else None
    )


def _matches_partition_layout(files_df: DataFrame, table: Table) -> bool:
    """Return whether the table is partitioned and every file path matches its partition layout."""
    root = f"{StoragePath(files_df.sparkSession, table.folder)}/"
    partition_pattern = "".join(f"{name}=[^/]*/" for name in table.partition_by)
    matches_layout = F.substr("path", F.lit(len(root) + 1)).rlike(
        rf"\A{partition_pattern}[^/]*\z"
    )
    return bool(partition_pattern) and files_df.where(~matches_layout).isEmpty()


def _clear_stale_partitions(
    table: Table, folders: Sequence[str], old_files_df: DataFrame | None
) -> None:
    """Truncate and drop partitions that still contain files from before the write."""
    if old_files_df is None:
        return
    spark = old_files_df.sparkSession
    stale_files_df = (
        list_data_files(spark, folders)
        .select("path")
        .join(old_files_df, "path", "semi")
    )
    schema = spark.table(table.sql_name).drop(*table.partition_by).schema
    null_exprs = ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()})" for column in schema
    )
    for (folder,) in materialize(
        stale_files_df.select(get_parent_folder("path")).distinct()
    ).toLocalIterator():
        partition_spec = _partition_clause(table, folder)
        spark.sql(
            f"INSERT OVERWRITE {table.sql_name} {partition_spec} SELECT {null_exprs} WHERE false"
        )
        spark.sql(f"ALTER TABLE {table.sql_name} DROP IF EXISTS {partition_spec}")


def _partition_clause(table: Table, folder: str) -> str:
    segments = (
        name.partition("=") for name in folder.split("/")[-len(table.partition_by) :]
    )
    assignments = (
        f"{_quote_identifier(column)} = {_quote_literal(unquote(value))}"
        for column, _, value in segments
    )
    return f"PARTITION ({', '.join(assignments)})"


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def _get_catalog_entry(spark: SparkSession, table: Table) -> dict | None:
    if not spark.catalog.tableExists(table.sql_name):
        return None
    metadata = _describe_table(spark, table.sql_name)
    if metadata["type"] != "EXTERNAL":
        raise ValueError(f"{table.sql_name} exists and is not an external table")
    return metadata


def _matches_table_layout(spark: SparkSession, metadata: dict, table: Table) -> bool:
    locations = {
        str(StoragePath(spark, folder))
        for folder in (metadata["location"], table.folder)
    }
    return (
        len(locations) == 1
        and tuple(metadata.get("partition_columns", ())) == table.partition_by
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_location(spark: SparkSession, folder: str) -> str:
    return _quote_literal(str(StoragePath(spark, folder)))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
