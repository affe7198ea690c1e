"""Top-N rows, ranks and exact medians for groups that may be too large for one task.

A window over a whole day or sector would sort the group in a single task, and Spark's ``median``
would hold all of it in memory. Ranks and medians are instead computed by range partitioning the
rows, numbering them within each partition, and adding the row counts of preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.operators.joins import broadcast_if_small
from cotalake.operators.windows import unbounded_frame


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number as ``place``.

    Spark also applies the limit on the map side, so a skewed group shuffles ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one full row per group, the one with the highest ``order_by``. Nulls rank lowest."""
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1
    ).drop("place")


def with_rank(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str, spread_by: str
) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the number of rows in the group with a lower ``value``.

    Keys and values must not be null. ``spread_by`` should vary among tied rows, so that even a
    heavily skewed value is split across partitions. ``df`` is read twice, once to sample the
    partition boundaries.
    """
    sorted_df = _range_partition_and_sort(
        df.withColumn("_value", value), keys, spread_by
    )
    partition_max = F.max(
        F.struct(F.col("_value").alias("value"), (-F.col("_id")).alias("minus_id"))
    )
    # Ties can span partitions. They keep the rank from the partition where the value first appears.
    max_value_rank = F.min(F.col("_shift") - F.col("_top.minus_id")).over(
        Window.partitionBy(*keys, "_top.value")
    )
    offsets_df = (
        _compute_partition_offsets(sorted_df, keys, partition_max.alias("_top"))
        .withColumn("_end", F.struct("_top.value", max_value_rank.alias("rank")))
        .select(
            *keys,
            "_slice",
            "_shift",
            F.lag("_end").over(_group_window(keys)).alias("_before")
        )
    )
    first_tied_id = F.min("_id").over(Window.partitionBy(*keys, "_slice", "_value"))
    rank = F.when(
        F.col("_value") == F.col("_before.value"), F.col("_before.rank")
    ).otherwise(first_tied_id + F.col("_shift"))
    joined_df = sorted_df.join(broadcast_if_small(offsets_df), [*keys, "_slice"])
    return joined_df.select(*df.columns, rank.alias(output_col))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, spread_by: str
) -> DataFrame:
    """Return the non-null count ``n`` and exact ``median`` for each group with non-null values.

    Keys must not be null. See :func:`with_rank` for ``spread_by``.
    """
    values_df = df.select(*keys, F.col(value_col).alias("_value"), spread_by).dropna(
        subset="_value"
    )
    sorted_df = _range_partition_and_sort(values_df, keys, spread_by)
    median_positions = F.sequence(
        F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    )
    median_ids_df = (
        _compute_partition_offsets(sorted_df, keys)
        .withColumn("_position", F.explode(median_positions))
        .withColumn("_id", F.col("_position") - F.col("_shift"))
        .where(F.col("_id").between(F.col("_first"), F.col("_last")))
    )
    return (
        sorted_df.select("_id", "_value")
        .join(broadcast_if_small(median_ids_df.select(*keys, "n", "_id")), "_id")
        .groupBy(*keys, "n")
        .agg(F.avg("_value").alias("median"))
    )


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Sort by group and ``_value``, adding partition id ``_slice`` and a sequential ``_id`` in it."""
    sort_cols = [*keys, "_value"]
    sorted_df = df.repartitionByRange(*sort_cols, spread_by).sortWithinPartitions(
        *sort_cols
    )
    id_cols = {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    # Spark samples range boundaries randomly, so materialize to give every consumer the same result.
    return materialize(sorted_df.withColumns(id_cols))


def _compute_partition_offsets(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute group size ``n`` and the id-to-position offset ``_shift`` per group and partition.

    After aggregation a group has at most one row per shuffle partition, so its windows are small.
    """
    row_count = F.col("_last") - F.col("_first") + 1
    return (
        df.groupBy(*keys, "_slice")
        .agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"), *aggregates)
        .withColumn(
            "_shift", F.sum(row_count).over(_group_window(keys)) - F.col("_last")
        )
        .withColumn("n", F.sum(row_count).over(unbounded_frame(_group_window(keys))))
    )


def _group_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_slice")
