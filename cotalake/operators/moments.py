"""Single-pass means and covariances for a few columns, with related linear algebra helpers.

Spark aggregates any number of rows into these fixed-size statistics. Regression and PCA then only
need a matrix with one row per column.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A standard deviation below this fraction of a column's absolute mean is treated as rounding error.
ROUNDING_NOISE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def inverse_deviation(self) -> np.ndarray:
        """The reciprocal of each column's standard deviation, or zero for constant columns."""
        stddev = np.sqrt(np.diag(self.covariance))
        has_variance = stddev > ROUNDING_NOISE * np.abs(self.mean)
        return np.divide(1.0, stddev, out=np.zeros_like(stddev), where=has_variance)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with zeros for constant columns."""
        return self.covariance * np.outer(
            self.inverse_deviation, self.inverse_deviation
        )

    def slopes(self) -> np.ndarray:
        """Return least-squares slopes of the last column on the others, which may be collinear."""
        scale = self.inverse_deviation[:-1]
        corr_inv = np.linalg.pinv(
            self.correlation[:-1, :-1], rcond=ROUNDING_NOISE, hermitian=True
        )
        return scale * (corr_inv @ (scale * self.covariance[:-1, -1]))


def compute_moments(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> Moments:
    """Compute the moments of non-null columns, returning all zeros for empty input.

    If ``within`` is given, group by those columns and compute the pooled within-group covariance.
    """
    upper_idx = np.triu_indices(len(columns))
    agg_exprs = [F.avg(name) for name in columns] + [
        F.covar_pop(columns[row], columns[column])
        for row, column in zip(*upper_idx, strict=True)
    ]
    stats_df = df.groupBy(*within).agg(
        F.count("*").alias("n"), F.array(*agg_exprs).alias("values")
    )
    if within:
        pooled = [
            F.sum(F.col("values")[index] * F.col("n")) / F.sum("n")
            for index in range(len(agg_exprs))
        ]
        stats_df = stats_df.agg(F.sum("n"), F.array(*pooled))
    count, values = stats_df.first()
    values = np.array([value or 0.0 for value in values])
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_idx] = covariance.T[upper_idx] = values[len(columns) :]
    return Moments(count or 0, values[: len(columns)], covariance)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to zero mean and unit population variance. Constant columns become zero."""
    moments = compute_moments(df, columns)
    return df.withColumns(
        {
            name: (F.col(name) - float(mean)) * float(scale)
            for name, mean, scale in zip(
                columns, moments.mean, moments.inverse_deviation
            )
        }
    )


def weighted_sum(values: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the linear combination of columns with the given weights."""
    return sum(
        value * float(weight) for value, weight in zip(values, weights, strict=True)
    )
