"""Group funds by style using k-means clustering on their standardized profiles."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.analytics.similarity import PROFILE_MEASURES
from cotalake.checkpoints import materialize
from cotalake.concurrency import run_concurrently

# k-means finds a local optimum, so try several initializations and refine the best one.
N_INITIALIZATIONS = 3
TRIAL_PASSES = 50

# A trial stops early when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.01

# Clustering has converged when this fraction of funds is assigned to the nearest centroid.
CONVERGED_FRACTION = 0.98

_AXES = range(len(PROFILE_MEASURES))


def cluster_funds(profiles: DataFrame, k: int = 8) -> DataFrame:
    """Return each fund's ``cluster_id`` and its ``distance`` from that cluster's centroid."""
    points = materialize(profiles.withColumn("features", array_to_vector("profile")))
    # If all profiles are identical, they standardize to zero and k-means cannot initialize.
    if points.where(F.exists("profile", lambda value: value != 0)).isEmpty():
        return points.select(
            "papel", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )
    estimators = (
        KMeans(k=k, seed=seed, maxIter=TRIAL_PASSES, tol=TOLERANCE)
        for seed in range(N_INITIALIZATIONS)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    centroids = dict(
        enumerate(min(models, key=lambda m: m.summary.trainingCost).clusterCenters())
    )

    # Each iteration reduces the sum of squared distances, so the loop terminates.
    stable_fraction = 0.0
    while stable_fraction < CONVERGED_FRACTION:
        assignments = points.withColumn(
            "cluster_id", _nearest_centroid(centroids)["cluster_id"]
        )
        cluster_means = assignments.groupBy("cluster_id").agg(
            *(F.avg(F.get("profile", axis)) for axis in _AXES)
        )
        centroids = {
            cluster_id: np.array(mean) for cluster_id, *mean in cluster_means.collect()
        }
        distances = (
            F.when(F.col("cluster_id") == i, _distance_to_centroid(centroid))
            for i, centroid in centroids.items()
        )
        assignments = assignments.withColumn("distance", F.coalesce(*distances))
        is_stable = F.col("distance") <= _nearest_centroid(centroids)["distance"]
        stable_fraction = assignments.agg(F.avg(is_stable.cast("int"))).first()[0]
    return assignments.select("papel", "cluster_id", "distance")


def _distance_to_centroid(centroid: np.ndarray) -> Column:
    return F.sqrt(
        sum((F.get("profile", axis) - float(centroid[axis])) ** 2 for axis in _AXES)
    )


def _nearest_centroid(centroids: dict[int, np.ndarray]) -> Column:
    candidates = (
        F.struct(
            _distance_to_centroid(centroid).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))
