"""Resolve chains and connected components in a logarithmic number of iterations.

Each iteration is checkpointed, so query plans stay short and losing an executor costs at most one
iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize_to_parquet
from cotalake.operators.joins import lookup_join


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Add the terminal node ``end`` and its distance in ``hops`` to each edge ``(node, next)``.

    Chains must not branch, merge or contain cycles. Uses pointer jumping, which doubles the
    distance covered in each iteration.
    """
    paths_df = materialize_to_parquet(
        edges.withColumns({"end": F.col("next"), "hops": F.lit(1)})
    )
    max_hops = 1
    # A path shorter than max_hops has already reached its terminal node.
    while not paths_df.where(F.col("hops") == max_hops).isEmpty():
        successors_df = paths_df.select(
            F.col("node").alias("end"),
            F.col("end").alias("far"),
            F.col("hops").alias("more"),
        )
        paths_df = materialize_to_parquet(
            paths_df.join(successors_df, "end", "left").select(
                "node",
                "next",
                F.coalesce("far", "end").alias("end"),
                (F.col("hops") + F.zeroifnull("more")).alias("hops"),
            )
        )
        max_hops *= 2
    return paths_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of undirected edges ``(a, b)`` to a ``component``, identified by a member.

    Each iteration ranks the nodes randomly, assigns each to the lowest-ranked nearby node (its
    leader), and contracts the graph to the edges between leaders. Using only direct neighbours
    would remove a constant fraction of the nodes (Łącki, Mirrokni and Włodarczyk, "Connected
    Components at Scale via Local Contractions", 2018). Traversing all edges within an Arrow batch
    avoids the long tail of iterations.
    """
    edges = materialize_to_parquet(edges.select("a", "b"))
    leader_dfs = []
    while not leader_dfs or not edges.isEmpty():
        leaders_df = materialize_to_parquet(_elect_leaders(edges, seed=len(leader_dfs)))
        leader_dfs.append(leaders_df)
        edges = materialize_to_parquet(_contract_edges(edges, leaders_df))
    labels_df = leader_dfs.pop()
    for leaders_df in reversed(leader_dfs):
        mapping_df = labels_df.toDF("component", "later")
        labels_df = lookup_join(
            leaders_df, mapping_df, ["component"], spread_by=["node"]
        ).select("node", F.coalesce("later", "component").alias("component"))
    return labels_df


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``smallest`` member and ``size`` of its connected component."""
    members_df = materialize_to_parquet(connected_components(edges))
    stats_df = members_df.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    labels_df = lookup_join(members_df, stats_df, ["component"], spread_by=["node"])
    return nodes.join(labels_df, "node", "left").select(
        "node",
        F.coalesce("smallest", "node").alias("smallest"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Map each 0-based node to the lowest node reachable through in-memory edges ``(a, b)``."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame, leaders_df: DataFrame) -> DataFrame:
    edges = lookup_join(edges, leaders_df.toDF("a", "left"), ["a"], spread_by=["b"])
    edges = lookup_join(edges, leaders_df.toDF("b", "right"), ["b"], spread_by=["a"])
    return (
        edges.where(F.col("left") != F.col("right"))
        .select(
            F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")
        )
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_df = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
            for endpoint in "ab"
        ),
    )
    dtype = edges.schema["a"].dataType.simpleString()
    candidates_df = ranked_df.mapInArrow(
        lambda batches: map(_find_local_leaders, batches),
        f"node {dtype}, rank long, leader {dtype}",
    )
    leader = F.min(F.struct("rank", "leader"))["leader"]
    return candidates_df.groupBy("node").agg(leader.alias("component"))


def _find_local_leaders(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Find the lowest-ranked node reachable from each node using only this batch's edges."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[endpoints.indices] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    order = ranks.argsort()
    roots = local_connected_components(
        len(ranks), *np.split(order.argsort()[endpoints.indices], 2)
    )
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch(
        {"node": nodes, "rank": ranks[order][roots], "leader": nodes.take(roots)}
    )
