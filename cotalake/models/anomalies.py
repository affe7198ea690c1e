"""Anomaly detection for daily fund snapshots.

Funds differ by orders of magnitude, so the model uses day-over-day changes. It estimates their
scale and correlation from the full history: for example, a price increase normally raises market
value and lowers yields. The resulting Mahalanobis distance is high for extreme values, and also for
moderate ones that are inconsistent with the other measures, which no single-column rule would
detect.

A day's score is its distance from the nearer of two medians: those of the preceding and following
windows. This flags anomalies lasting up to four days, but not the adjacent days or a permanent
level shift such as a split.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.functions.numbers import signed_log
from cotalake.operators.windows import series_window
from cotalake.schemas import FUNDS

MEASURES = FUNDS.measures

# A measure's scale is this quantile of its non-zero absolute changes, floored at MIN_CHANGE_SCALE.
SCALE_QUANTILE = 0.9
MIN_CHANGE_SCALE = 1e-3

# Clip changes to this multiple of the scale during fitting, so outliers do not distort the model.
CLIP = 3.0

# Regularization that keeps collinear measures from making the correlation matrix singular.
RIDGE = 0.05

ANOMALY_THRESHOLD = 25.0

# Days per half-window. Near series boundaries, one that is too short is replaced by the longer one.
HALF_WINDOW_DAYS = 7
MIN_HALF_WINDOW_DAYS = 4

_SCORE_SCHEMA = "score double, worst_measure string, observed double, expected double"


def score_anomalies(snapshots: DataFrame) -> DataFrame:
    """Return the ``score``, likely cause and ``is_anomaly`` flag per ``papel`` and ``dt``.

    ``worst_measure`` has the largest scaled change. ``observed`` is its value, and ``expected`` is
    its median in the nearer half-window. Missing measures are treated as unchanged.
    """
    levels = F.array(*(signed_log(F.avg(name)) for name in MEASURES))
    days = materialize(snapshots.groupBy("papel", "dt").agg(levels.alias("levels")))
    scales, precision = _fit_change_model(
        days.withColumn("before", F.lag("levels").over(series_window()))
    )
    half_windows = (
        F.collect_list("levels").over(series_window().rowsBetween(*frame))
        for frame in ((-HALF_WINDOW_DAYS, -1), (1, HALF_WINDOW_DAYS))
    )

    @F.arrow_udf(_SCORE_SCHEMA)
    def score_days(
        current: pa.Array, preceding: pa.Array, following: pa.Array
    ) -> pa.Array:
        return _score(
            _to_matrix(current),
            _half_window_medians(preceding, following),
            scales,
            precision,
        )

    return (
        days.select("papel", "dt", score_days("levels", *half_windows).alias("verdict"))
        .select("papel", "dt", "verdict.*")
        .withColumn("is_anomaly", F.col("score") >= ANOMALY_THRESHOLD)
    )


def _fit_change_model(days: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the per-measure scales and inverse correlation matrix of the daily changes."""
    changes = [
        F.col("levels")[index] - F.col("before")[index]
        for index in range(len(MEASURES))
    ]
    magnitudes = (F.when(F.abs(change) > 1e-9, F.abs(change)) for change in changes)
    n_days, *quantiles = days.agg(
        F.count("*"),
        *(
            F.percentile_approx(magnitude, SCALE_QUANTILE, 1000)
            for magnitude in magnitudes
        )
    ).first()
    scales = [max(quantile or 0.0, MIN_CHANGE_SCALE) for quantile in quantiles]

    correlation = np.zeros((len(MEASURES), len(MEASURES)))
    if n_days > 1:
        clipped = (
            F.greatest(F.least(F.zeroifnull(change) / scale, F.lit(CLIP)), F.lit(-CLIP))
            for change, scale in zip(changes, scales, strict=True)
        )
        vectors = days.select(array_to_vector(F.array(*clipped)).alias("changes"))
        correlation = np.nan_to_num(
            Correlation.corr(vectors, "changes").first()[0].toArray()
        )
    np.fill_diagonal(correlation, 1 + RIDGE)
    return np.array(scales), np.linalg.inv(correlation)


def _to_matrix(levels: pa.Array) -> np.ndarray:
    return levels.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))


def _half_window_medians(*half_windows: pa.Array) -> np.ndarray:
    """Return the lower median of the non-missing values per half-window, row and measure."""
    n_days = np.array([window.value_lengths() for window in half_windows])
    values = np.full((*n_days.shape, HALF_WINDOW_DAYS, len(MEASURES)), np.nan)
    is_present = np.arange(HALF_WINDOW_DAYS) < n_days[:, :, None]
    values[is_present] = np.concatenate(
        [_to_matrix(window.flatten()) for window in half_windows]
    )
    values[(n_days < MIN_HALF_WINDOW_DAYS) & (n_days < n_days[::-1])] = np.nan
    values.sort(axis=2)
    median_indices = (
        np.count_nonzero(~np.isnan(values), axis=2, keepdims=True) - 1
    ) // 2
    return np.take_along_axis(values, median_indices, axis=2)[:, :, 0]


def _score(
    current: np.ndarray, medians: np.ndarray, scales: np.ndarray, precision: np.ndarray
) -> pa.Array:
    # Fill missing medians from the other half-window, so that gaps cannot mask an anomaly.
    medians = np.where(np.isnan(medians), medians[::-1], medians)
    changes = np.nan_to_num((current - medians) / scales)
    squared_distances = ((changes @ precision) * changes).sum(axis=2)
    rows = np.arange(len(current))
    nearest_window = squared_distances.argmin(axis=0)
    score = np.sqrt(squared_distances[nearest_window, rows])
    worst_indices = np.abs(changes[nearest_window, rows]).argmax(axis=1)
    details = {
        "worst_measure": np.array(MEASURES)[worst_indices],
        "observed": np.sinh(current[rows, worst_indices]),
        "expected": np.sinh(medians[nearest_window, rows, worst_indices]),
    }
    fields = [
        pa.array(score),
        *(pa.array(values, mask=score == 0) for values in details.values()),
    ]
    return pa.StructArray.from_arrays(fields, ["score", *details])
