"""Window functions for per-ticker time series indicators.

Each indicator returns a column, so that any number of them share one shuffle and one sort. The
input should be pre-aggregated to one row per ticker and day, which bounds each window partition by
the number of days, regardless of how often a ticker was captured.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(key: str = "papel", order: Sequence[str] = ("dt",)) -> WindowSpec:
    """Return a time series window, by default partitioned by ticker and ordered by date."""
    return Window.partitionBy(key).orderBy(*order)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame from the first row of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the whole partition that shares a sort with the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def moving_average(value_col: str, window: WindowSpec, n: int) -> Column:
    """Return the mean of the current row and up to ``n - 1`` preceding rows.

    Nulls count toward the frame size but are excluded from the mean.
    """
    return F.avg(value_col).over(window.rowsBetween(1 - n, Window.currentRow))


def change_from_previous(value_col: str, window: WindowSpec) -> Column:
    """Return the difference from the previous row's value, regardless of any gap in dates."""
    return F.col(value_col) - F.lag(value_col).over(window)


def period_extremes(value_col: str, window: WindowSpec) -> tuple[Column, Column]:
    """Return the maximum and minimum of the whole series, including later rows."""
    return F.max(value_col).over(unbounded_frame(window)), F.min(value_col).over(
        unbounded_frame(window)
    )


def days_since_first(date_col: str, window: WindowSpec) -> Column:
    """Return the calendar days since the first row of a series ordered by ``date_col``."""
    return F.datediff(date_col, F.min(date_col).over(cumulative_frame(window)))


def with_run_id(df: DataFrame, value_col: str, window: WindowSpec) -> DataFrame:
    """Add ``run``, an id shared by consecutive rows of a series that have the same value."""
    is_run_start = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
    return df.withColumn("run", is_run_start).withColumn(
        "run", F.count_if("run").over(cumulative_frame(window))
    )
