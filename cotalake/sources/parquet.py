"""Snappy Parquet I/O. Writers set the overwrite mode explicitly instead of using the session's."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cotalake.sources.files import StoragePath

# Externally written folders may also contain notes and logs. Only matching files count as data.
DATA_FILE_GLOB = "*.parquet"


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns so each partition is written as a few well-sized files.

    Unlike ``repartition``, a rebalance lets Spark split a skewed partition across multiple tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_folder(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite an entire folder with ``df``. Existing data is deleted before the write."""
    _overwrite_writer(df, "static").partitionBy(list(partition_by)).parquet(folder)


def overwrite_partitions(df: DataFrame, folder: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``, after all rows have been written."""
    _overwrite_writer(df, "dynamic").partitionBy(*partition_cols).parquet(folder)


def append_partitions(df: DataFrame, folder: str, *partition_cols: str) -> None:
    """Append rows to their partitions as new files, leaving existing files in place."""
    df.write.partitionBy(*partition_cols).parquet(
        folder, mode="append", compression="snappy"
    )


def truncate_partition(spark: SparkSession, folder: str) -> None:
    """Delete all rows from a partition, which :func:`overwrite_partitions` cannot do."""
    # A partitioned write of an empty DataFrame produces no data files.
    overwrite_folder(
        spark.sql("SELECT 0 AS value, 0 AS part WHERE false"), folder, ["part"]
    )


def list_partition_folders(
    spark: SparkSession, folder: str, partition_col: str, values: Iterable[object]
) -> list[str]:
    """List existing partition folders for date or numeric values, which appear as is in paths."""
    partition_names = {f"{partition_col}={value}" for value in values}
    return [
        f"{folder}/{name}"
        for name in StoragePath(spark, folder).child_names()
        if name in partition_names
    ]


def list_data_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list data files with their ``path``, ``length`` and ``modificationTime``."""
    # The binaryFile source does not open files unless the content column is selected.
    reader = spark.read.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    return reader.load(
        list(map(literal_path, folders)), "binaryFile", pathGlobFilter=DATA_FILE_GLOB
    )


def get_parent_folder(path: str) -> Column:
    """Extract the parent folder from the file path column named ``path``."""
    return F.regexp_replace(path, r"/[^/]*\z", "").alias("folder")


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _overwrite_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        partitionOverwriteMode=mode, compression="snappy"
    )
