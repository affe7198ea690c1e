"""Principal component analysis (PCA) of the stock ratios."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.functions.arrays import evaluate_once
from cotalake.functions.numbers import lenient_number, signed_log
from cotalake.operators.moments import compute_moments

RATIOS = ("pl", "pvp", "psr", "dy", "margebit", "roic", "roe", "divbrutapatrim")

_LOADING_TYPE = pa.struct(
    {
        "component": "int32",
        "ratio": "string",
        "loading": "double",
        "variance_share": "double",
    }
)


def compute_ratio_pca(listings: DataFrame, n_components: int = 3) -> DataFrame:
    """Return the loadings of the first ``n_components`` of the ratios' correlation matrix.

    Uses records with no missing ratios, after a signed log transform to compress heavy tails. Each
    component is oriented so that its largest-magnitude loading is positive. The result is empty if
    any ratio is constant.
    """
    parsed_ratios = F.struct(
        *(lenient_number(F.col(name)).alias(name) for name in RATIOS)
    )
    complete_rows = (
        listings.select(evaluate_once(parsed_ratios).alias("ratios"))
        .select("ratios.*")
        .dropna()
    )
    log_ratios = complete_rows.select(
        *(signed_log(F.col(name)).alias(name) for name in RATIOS)
    )
    moments = compute_moments(log_ratios, RATIOS)

    rows = []
    if moments.inverse_deviation.all():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        for component in range(1, n_components + 1):
            vector, variance_share = eigenvectors[:, -component], eigenvalues[
                -component
            ] / len(RATIOS)
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (component, name, loading, variance_share)
                for name, loading in zip(RATIOS, vector)
            ]
    loadings = pa.Table.from_struct_array(pa.array(rows, _LOADING_TYPE))
    return listings.sparkSession.createDataFrame(loadings)
