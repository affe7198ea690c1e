"""Exact k-nearest neighbour search in low dimensions, without comparing all pairs.

The space is recursively partitioned at quantiles until no cell exceeds a fixed number of points.
Each point first searches its own cell to get an upper bound on the search radius, then searches the
other cells within it. The splits are DataFrames, so no step collects all points on one machine.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize, materialize_to_parquet
from cotalake.operators.joins import broadcast_if_small, lookup_join
from cotalake.operators.ranking import top_n_per_group

CELL_SIZE = 512
MAX_CELL_SPLITS = 16
_PROBE_BATCH_SIZE = 1024


def nearest_neighbours(
    points_df: DataFrame, dimensions: int, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the ``k`` nearest other points for each point, or all others if there are fewer.

    Args:
        points_df: Rows with a unique string ``id`` and a ``point`` array of finite doubles.
        dimensions: The length of the ``point`` array.
        k: The number of neighbours to find.
        cell_size: The maximum number of points per cell.

    Returns:
        ``id``, the 1-based rank ``place``, the neighbour ``peer`` and its Euclidean ``distance``.
    """
    if cell_size <= k:
        raise ValueError("a cell must hold more than k points")
    points_df = materialize(points_df)
    # Duplicate points cannot be split, but keeping k + 1 of them is enough for exact results.
    capped_df = materialize(top_n_per_group(points_df, ["point"], ["id"], k + 1))
    candidates_df = _search(capped_df.drop("place"), dimensions, k, cell_size)
    return (
        top_n_per_group(candidates_df, ["id"], ["distance", "peer"], k)
        .unionByName(_match_excess_duplicates(points_df, capped_df, k))
        .select("id", "place", "peer", "distance")
    )


def _match_excess_duplicates(
    points_df: DataFrame, capped_df: DataFrame, k: int
) -> DataFrame:
    """Match each duplicate excluded from the search to ``k`` retained copies at distance zero."""
    duplicates_df = (
        capped_df.groupBy("point")
        .agg(F.sort_array(F.collect_list("id")).alias("twins"))
        .where(F.size("twins") > k)
    )
    return (
        lookup_join(points_df, duplicates_df, ["point"], spread_by=["id"])
        .where(~F.array_contains("twins", F.col("id")))
        .select("id", F.posexplode(F.slice("twins", 1, k)).alias("place", "peer"))
        .withColumns({"place": F.col("place") + 1, "distance": F.lit(0.0)})
    )


def _search(points_df: DataFrame, dimensions: int, k: int, cell_size: int) -> DataFrame:
    """Return up to ``k`` candidates per point and nearby cell, including the true neighbours."""
    indexed_df = points_df.withColumns(
        {"cell": F.lit(""), "radius": F.lit(float("inf"))}
    )
    splits_by_level = []
    while True:
        splits_df = broadcast_if_small(
            _split_oversized_cells(indexed_df, dimensions, cell_size)
        )
        if splits_df.isEmpty():
            break
        splits_by_level.append(splits_df)
        # A cell being split has more than k points, so its diagonal bounds their search radius.
        indexed_df = _assign_child_cells(indexed_df, splits_df, F.lit(0.0))
        indexed_df = materialize_to_parquet(
            indexed_df.withColumn("radius", F.least("radius", "diagonal")).drop(
                "diagonal"
            )
        )

    radius = F.coalesce(F.get("distance", k - 1), "radius") * (1 + 1e-9)
    same_cell_df = materialize(
        _nearest_in_cells(indexed_df, indexed_df, k).withColumn("radius", radius)
    )
    probes_df = same_cell_df.select(
        "id",
        "point",
        "radius",
        F.col("cell").alias("searched"),
        F.lit("").alias("cell"),
    )
    for splits_df in splits_by_level:
        probes_df = _assign_child_cells(probes_df, splits_df, F.col("radius")).drop(
            "diagonal"
        )
    candidates_df = same_cell_df.union(
        _nearest_in_cells(probes_df.where("cell != searched"), indexed_df, k)
    )
    return (
        candidates_df.select("id", "radius", F.inline(F.arrays_zip("peer", "distance")))
        .where(F.col("distance") <= F.col("radius"))
        .drop("radius")
    )


def _split_oversized_cells(
    indexed_df: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    """Return each oversized cell's widest ``axis``, split points (``fences``) and ``diagonal``."""
    probabilities = [i / MAX_CELL_SPLITS for i in range(1, MAX_CELL_SPLITS)]
    axis_stats = [
        F.struct(
            (F.max(value) - F.min(value)).alias("extent"),
            F.lit(axis).alias("axis"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.percentile_approx(value, probabilities, 100).alias("quantiles"),
        )
        for axis, value in enumerate(F.col("point")[axis] for axis in range(dimensions))
    ]
    oversized_df = (
        indexed_df.groupBy("cell")
        .agg(F.count("*").alias("n"), F.array(*axis_stats).alias("axes"))
        .where(F.col("n") > cell_size)
    )
    widest = F.array_max("axes")
    # Subsample the quantiles so that child cells are about half full.
    stride = F.greatest(
        F.floor(MAX_CELL_SPLITS * cell_size / (2 * F.col("n"))), F.lit(1)
    )
    splits = F.filter(
        widest["quantiles"],
        lambda value, i: ((i + 1) % stride == 0) & (value < widest["high"]),
    )
    midpoint = widest["low"] / 2 + widest["high"] / 2
    fallback = F.array(
        F.when(midpoint < widest["high"], midpoint).otherwise(widest["low"])
    )
    return oversized_df.select(
        "cell",
        widest["axis"].alias("axis"),
        F.when(F.size(splits) > 0, F.array_distinct(splits))
        .otherwise(fallback)
        .alias("fences"),
        F.aggregate("axes.extent", F.lit(0.0), F.hypot).alias("diagonal"),
    )


def _assign_child_cells(
    points_df: DataFrame, splits_df: DataFrame, margin: Column
) -> DataFrame:
    """Assign each point to every child of its cell that lies within ``margin``."""
    value = F.get("point", F.col("axis"))
    first, last = (
        F.size(F.filter("fences", lambda split: split < bound))
        for bound in (value - margin, value + margin)
    )
    child_indices = F.when(F.col("fences").isNotNull(), F.sequence(first, last))
    return (
        points_df.join(splits_df, "cell", "left")
        .withColumn("part", F.explode_outer(child_indices))
        .withColumn("cell", F.concat_ws("/", "cell", "part"))
        .select(*points_df.columns, "diagonal")
    )


def _nearest_in_cells(probes_df: DataFrame, indexed_df: DataFrame, k: int) -> DataFrame:
    """Add ``peer`` and ``distance`` arrays for the nearest points in each probe's cell."""
    targets_df = indexed_df.select("cell", "id", "point").toDF(
        "home", "peer", "location"
    )
    return (
        probes_df.groupBy("cell")
        .cogroup(targets_df.groupBy("home"))
        .applyInArrow(
            lambda left, right: _nearest_in_cell(left, right, k),
            "id string, point array<double>, radius double, cell string, "
            "peer array<string>, distance array<double>",
        )
    )


def _nearest_in_cell(probes: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    probe_ids = probes["id"].to_numpy()
    target_ids = targets["peer"].to_numpy()
    peers = [target_ids[:0]]
    distances = [np.empty(0)]
    counts = np.zeros(len(probe_ids), dtype=np.int32)
    if len(probe_ids) and len(target_ids):
        probe_coords = _to_matrix(probes["point"])
        target_coords = _to_matrix(targets["location"])
        # Take k + 1 candidates, since a probe may match itself.
        n_candidates = min(k + 1, len(target_ids))
        for start in range(0, len(probe_ids), _PROBE_BATCH_SIZE):
            batch = slice(start, start + _PROBE_BATCH_SIZE)
            sq_dists = sum(
                np.subtract.outer(x, y) ** 2
                for x, y in zip(probe_coords[batch].T, target_coords.T)
            )
            nearest = np.argpartition(sq_dists, n_candidates - 1)[:, :n_candidates]
            order = np.argsort(np.take_along_axis(sq_dists, nearest, 1))
            nearest = np.take_along_axis(nearest, order, 1)
            not_self = target_ids[nearest] != probe_ids[batch, None]
            peers.append(target_ids[nearest][not_self])
            distances.append(
                np.sqrt(np.take_along_axis(sq_dists, nearest, 1))[not_self]
            )
            counts[batch] = not_self.sum(axis=1)
    offsets = pa.array(np.concatenate([[0], counts.cumsum()]), pa.int32())
    peer_lists = pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(peers), pa.string())
    )
    return (
        probes.select(["id", "point", "radius", "cell"])
        .append_column("peer", peer_lists)
        .append_column(
            "distance", pa.ListArray.from_arrays(offsets, np.concatenate(distances))
        )
    )


def _to_matrix(points: pa.ChunkedArray) -> np.ndarray:
    return points.combine_chunks().flatten().to_numpy().reshape(len(points), -1)
