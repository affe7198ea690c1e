"""Date partition helpers and a calendar derived from the dates in a table.

Regardless of row count, a table has at most a few hundred distinct dates per year, so they are
safe to broadcast or collect to the driver.
"""

from collections import Counter
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def list_partition_values(df: DataFrame, column: str) -> list:
    """Return the sorted, distinct, non-null values of a partition column."""
    return sorted(
        row[0] for row in df.select(column).distinct().collect() if row[0] is not None
    )


def count_rows_by_day(df: DataFrame) -> Counter[date]:
    """Return the row count for each ``dt``."""
    return Counter(dict(df.groupBy("dt").count().collect()))


def partition_filter(column: str, values: Iterable[object]) -> Column:
    """Build a partition-pruning predicate for the given dates on a date or string column."""
    return F.col(column).isin(list(map(str, values)))


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return each distinct date with its 0-based ``day_no``, ``previous_day`` and ``next_day``."""
    dates_df = df.agg(F.sort_array(F.collect_set(date_col)).alias("days"))
    return dates_df.select(
        "days", F.posexplode("days").alias("day_no", date_col)
    ).select(
        date_col,
        "day_no",
        F.get("days", F.col("day_no") - 1).alias("previous_day"),
        F.get("days", F.col("day_no") + 1).alias("next_day"),
    )


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add the columns from :func:`build_calendar` to every row."""
    return df.join(F.broadcast(build_calendar(df, date_col)), date_col)
