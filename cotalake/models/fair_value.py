"""Estimate a fund's fair price-to-book ratio from its yields, vacancy and sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.operators.joins import lookup_join
from cotalake.operators.moments import compute_moments, weighted_sum

PREDICTORS = ("dividend_yield", "ffo_yield", "vacancia_media")


def estimate_fair_price_to_book(snapshots: DataFrame) -> DataFrame:
    """Return ``mean_pvp``, the fitted ``fair_pvp`` and the ``premium`` over it per fund and sector.

    Fits a least squares regression with sector fixed effects. The shared slopes come from
    within-sector covariances and each intercept from its sector's means, which avoids one-hot
    encoding and scales to any number of sectors.
    """
    funds = materialize(
        snapshots.groupBy("papel", "segmento")
        .agg(
            F.avg("pvp").alias("mean_pvp"),
            *(F.avg(name).alias(name) for name in PREDICTORS)
        )
        .dropna()
    )
    slopes = compute_moments(
        funds, [*PREDICTORS, "mean_pvp"], within=["segmento"]
    ).slopes()
    linear_term = weighted_sum([F.col(name) for name in PREDICTORS], slopes)
    intercepts = funds.groupBy("segmento").agg(
        F.avg(F.col("mean_pvp") - linear_term).alias("intercept")
    )
    fair_pvp = F.col("intercept") + linear_term
    return lookup_join(funds, intercepts, ["segmento"], spread_by=["papel"]).select(
        "papel",
        "segmento",
        "mean_pvp",
        fair_pvp.alias("fair_pvp"),
        (F.col("mean_pvp") - fair_pvp).alias("premium"),
    )
