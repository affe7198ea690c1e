"""Exactly-once merges into a partitioned Parquet folder, which has no native MERGE support.

A merge reads the partitions it replaces, so it cannot overwrite them in place. It stages the new
data and then moves the files into the table, so each row is written once. Marker files make retries
idempotent: a batch interrupted during the move is resumed, and an applied batch is skipped.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cotalake.checkpoints import cached
from cotalake.concurrency import run_concurrently
from cotalake.operators.calendar import list_partition_values
from cotalake.sources.files import StoragePath
from cotalake.sources.parquet import (
    rebalance_by_partition,
    truncate_partition,
    list_partition_folders,
    overwrite_folder,
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class MergedTable:
    """A Parquet table that a single writer updates by batch ID, a few partitions at a time.

    The table can be read with Spark's standard Parquet source, which ignores the ``_merge`` folder
    containing the staged data and marker files.

    Args:
        spark: The session used for reads and writes.
        folder: The table's root folder.
        schema: The table schema, including the partition column.
        partition_col: A non-null, low-cardinality date or numeric column, such as a day.
        subpartition_cols: Additional partition columns nested under ``partition_col``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_col: str,
        *subpartition_cols: str,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._partition = partition_col
        self._layout = (partition_col, *subpartition_cols)
        self._journal = StoragePath(spark, f"{folder}/_merge")
        self._staged = f"{self._journal}/staged"

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the given partitions (default: all). The result is empty before the first batch."""
        if partitions is None:
            paths = (
                [self._folder]
                if StoragePath(self._spark, self._folder).exists()
                else []
            )
        else:
            paths = list_partition_folders(
                self._spark, self._folder, self._partition, partitions
            )
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*paths).select(self._schema.names)

    def merge(self, batch_id: str, changes: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(stored, changes)``."""
        if self.has_applied(batch_id):
            return
        with cached(changes):
            partitions = list_partition_values(changes, self._partition)
            self.replace(batch_id, partitions, merge_fn(self.read(partitions), changes))

    def has_applied(self, batch_id: str) -> bool:
        """Recover any interrupted batch, then return whether ``batch_id`` has been applied."""
        self.recover()
        return (self._journal / f"applied/{batch_id}").exists()

    def recover(self) -> None:
        """Finish applying any batch that was staged but not fully moved into the table."""
        for batch_id in (self._journal / "pending").child_names():
            self._apply_staged(batch_id)

    def replace(self, batch_id: str, partitions: Sequence, df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those that have no rows in it.

        ``df`` may be derived from this table, provided it was read after :meth:`recover`.
        """
        if not partitions:
            return
        df = rebalance_by_partition(df.select(self._schema.names), self._layout)
        overwrite_folder(df, self._staged, self._layout)
        partition_names = [f"{self._partition}={value}" for value in partitions]
        (self._journal / "partitions.json").write_text(json.dumps(partition_names))
        (self._journal / f"pending/{batch_id}").write_text()
        self._apply_staged(batch_id)

    def _apply_staged(self, batch_id: str) -> None:
        partition_names = json.loads((self._journal / "partitions.json").read_text())
        run_concurrently(
            self._spark, *(partial(self._move_in, name) for name in partition_names)
        )
        (self._journal / f"pending/{batch_id}").move_to(
            self._journal / f"applied/{batch_id}"
        )

    def _move_in(self, partition_name: str) -> None:
        """Swap in a partition's staged files. A marker stops a retry from truncating it again."""
        staged, target = (
            StoragePath(self._spark, f"{root}/{partition_name}")
            for root in (self._staged, self._folder)
        )
        if not (staged / "_emptied").exists():
            if target.exists():
                truncate_partition(self._spark, str(target))
            (staged / "_emptied").write_text()
        for child in staged.child_names():
            if child != "_emptied":
                (staged / child).move_to(target / child)
