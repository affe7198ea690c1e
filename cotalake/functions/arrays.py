"""Column expressions for small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so downstream filters do not re-evaluate it.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which would parse
    a document once per reference. Filters on a generator's output are not pushed below it.
    """
    return F.explode(F.array(expr))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty.

    For an even length, this is the mean of the two middle values.
    """
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def max_array_length(rows: Column) -> Column:
    """Return the length of the longest inner array, or null if there are none."""
    return F.array_max(F.transform(rows, F.size))


def count_shorter(rows: Column, width: Column | int) -> Column:
    """Count the inner arrays with fewer than ``width`` elements."""
    return F.array_size(F.filter(rows, lambda row: F.size(row) < width)).cast("bigint")
