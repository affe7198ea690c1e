"""Size shuffle partitions by row count, so that per-task memory does not grow with the table."""

import math
from collections import Counter
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Aggregating this many wide rows uses a few hundred megabytes per task.
MAX_TASK_ROWS = 250_000
MIN_TASK_ROWS = 2_000


def estimate_num_partitions(
    df: DataFrame, max_rows: int = MAX_TASK_ROWS, *, n_rows: int | None = None
) -> int:
    """Estimate the number of partitions a DataFrame needs from its row count.

    Triggers a count unless ``n_rows`` is given, so ``df`` should be a plain scan or materialized.
    """
    n_rows = df.count() if n_rows is None else n_rows
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(n_rows / max_rows), min(cores, n_rows // MIN_TASK_ROWS))


def repartition_by_day(df: DataFrame, sizes: Counter[date], key: str) -> DataFrame:
    """Repartition into balanced partitions of few days each, adding the partition id as ``task``.

    The cumulative daily row counts from ``sizes`` are split into equal ranges. A hash of ``key``
    sets each row's offset within its day, so a large day can span partitions while rows with the
    same day and key stay colocated. Unlike ``repartitionByRange``, this needs no sampling scan.
    """
    days = sorted(sizes)
    n_partitions = estimate_num_partitions(df, n_rows=sizes.total())
    row_counts = [sizes[day] for day in days]
    day_ranges = pa.table(
        {
            "day_no": pa.array(days, pa.date32()).cast(pa.int32()),
            "length": pa.array(row_counts, pa.int64()),
            "end": pa.array(accumulate(row_counts), pa.int64()),
        }
    )
    day_ranges_df = F.broadcast(df.sparkSession.createDataFrame(day_ranges))
    # Spark's hash table uses far less memory with an integer join key than with a date key.
    joined_df = df.join(day_ranges_df, F.unix_date("dt") == F.col("day_no"), "left")
    row_offset = F.col("end") - 1 - F.pmod(F.xxhash64(key), F.col("length"))
    # Days that arrived after the rows were counted have no range and go to the first partition.
    partition_id = F.zeroifnull(
        F.try_divide(row_offset * n_partitions, F.lit(sizes.total())).cast("int")
    )
    return joined_df.select(*df.columns, partition_id.alias("task")).repartitionById(
        n_partitions, "task"
    )
