"""Approximate nearest neighbour search by cosine similarity, using query-aware LSH (QALSH).

Follows Huang, Feng, Zhang, Fang and Ng, "Query-Aware Locality-Sensitive Hashing for Approximate
Nearest Neighbor Search", 2015. Vectors are hash-partitioned into shards of bounded size, and
queries into blocks. Each task searches one shard for one block, indexing the shard in chunks, and
the top results are merged. Shards and blocks are large because each is replicated for every
shard-block pair. Chunks are small so that their sorted arrays fit in the CPU cache.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.llm.inputs import deduplicate_by_id
from cotalake.operators.ranking import top_n_per_group

INITIAL_RADIUS = 1 / 8
RADIUS_GROWTH = 2
# Windows covering less than this fraction of the sorted arrays are scanned directly.
NARROW_SHARE = 1 / 32

# Shorter vectors count as this many values, since their index overhead is the same.
MIN_VALUES_PER_VECTOR = 64
# Below this shard count, each shard holds about one chunk so small tables also run in parallel.
FEW_SHARDS = 32
# Above this limit, each task processes multiple shard-block pairs sequentially.
MAX_TASKS = 100_000

Neighbours = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LshConfig:
    """LSH index settings.

    Attributes:
        projections: Number of random projections, each with its own sorted array.
        half_width: Half-width of the window centred on the query, per unit of search radius.
        recall: Minimum probability that a true neighbour is selected for verification.
        part_vectors: Maximum number of vectors per index chunk.
        seed: Random seed for the projections.
    """

    projections: int = 96
    half_width: float = 1.2
    recall: float = 0.97
    part_vectors: int = 2**13
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Highest collision threshold that achieves ``recall`` for vectors within the radius."""
        p = math.erf(self.half_width / math.sqrt(2))
        n = self.projections
        tail_probability = 0.0
        for count in range(n, 1, -1):
            tail_probability += math.comb(n, count) * p**count * (1 - p) ** (n - count)
            if tail_probability >= self.recall:
                return count
        return 1


class CollisionIndex:
    """An index of vectors sorted along each of several random projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        self._half_width = hashing.half_width
        self._threshold = hashing.threshold
        shape = hashing.projections, vectors.shape[1]
        self._lines = np.random.default_rng(hashing.seed).standard_normal(shape)
        projected = self._lines @ (vectors / self._norms[:, None]).T
        order = projected.argsort(axis=1)
        # Shift the sorted arrays into disjoint ranges so one binary search call covers them all.
        self._reach = 2 * np.linalg.norm(self._lines, axis=1).max() + 1
        self._shifts = 4 * self._reach * np.arange(hashing.projections)
        self._axis = (
            np.take_along_axis(projected, order, 1) + self._shifts[:, None]
        ).ravel()
        self._members = order.astype(np.min_scalar_type(len(ids)))
        self._places = np.empty_like(self._members)
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)
        self._starts = len(ids) * np.arange(hashing.projections)

    def search(
        self, query_id: int, query: np.ndarray, k: int, top_k: Neighbours
    ) -> Neighbours:
        """Return the ids and cosines of the ``k`` nearest vectors found, excluding ``query_id``.

        Windows around the query's projections widen with the radius (virtual rehashing). The search
        stops when ``k`` verified vectors lie within the radius. Results from other indexes, passed
        as ``top_k``, are merged in and set the initial radius if there are already ``k`` of them.
        """
        norm = np.linalg.norm(query)
        centres = self._lines @ (query / norm) + self._shifts
        unverified = self._ids != query_id
        ids, scores = top_k
        radius = max(
            INITIAL_RADIUS, _cosine_to_euclidean(scores[-1]) if len(ids) == k else 0
        )
        while unverified.any():
            margin = min(self._half_width * radius, self._reach)
            lows, highs = (
                self._axis.searchsorted([centres - margin, centres + margin])
                - self._starts
            )
            candidates = np.flatnonzero(
                unverified & (self.collisions(lows, highs) >= self._threshold)
            )
            unverified[candidates] = False
            dot_products = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query
            )
            cosines = dot_products / (self._norms[candidates] * norm)
            ids, scores = _select_top_k(
                np.append(ids, self._ids[candidates]), np.append(scores, cosines), k
            )
            kth_distance = (
                _cosine_to_euclidean(scores[-1]) if len(ids) == k else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * RADIUS_GROWTH, kth_distance)
        return ids, scores

    def collisions(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Count the windows containing each vector, given their bounds in the sorted arrays.

        For wide windows, range-checking each vector's positions is faster than scanning entries.
        """
        widths = highs - lows
        if widths.sum() < NARROW_SHARE * self._members.size:
            windows = [
                indices[low:high]
                for indices, low, high in zip(self._members, lows, highs)
            ]
            return np.bincount(np.concatenate(windows), minlength=len(self._ids))
        lows, widths = np.array([lows, widths], dtype=self._places.dtype)[:, :, None]
        # Positions are unsigned, so any before the window wrap around and fail the width check.
        in_window = (self._places - lows < widths).view(np.uint8)
        return in_window.sum(axis=0, dtype=np.min_scalar_type(len(in_window)))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    hashing: LshConfig = LshConfig(),
    values_per_task: int = 2**22,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity in double precision, with ties broken by smaller id. A
    query never matches its own id or a vector of another dimension, and gets all candidates if
    there are fewer than ``k``. Null, empty and zero vectors are ignored, as are those with null or
    non-finite values. Rows with a null id are dropped and the rest are deduplicated by id. Empty
    input returns no rows. Identical vectors are distributed across shards like any others.

    Args:
        vectors: Candidates with ``vec_id`` and ``embedding``. Other columns are ignored.
        queries: Query vectors with the same columns.
        k: Number of neighbours per query.
        hashing: LSH index settings.
        values_per_task: Approximate maximum number of embedding values per shard or query block.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards, n_blocks = plan_tiling(
        _count_values(vectors), _count_values(queries), values_per_task, hashing
    )
    shards = vectors.select(
        "*",
        _hash_group_id(n_shards).alias("shard"),
        _explode_group_ids(n_blocks).alias("block"),
    )
    blocks = queries.select(
        "*",
        _explode_group_ids(n_shards).alias("shard"),
        _hash_group_id(n_blocks).alias("block"),
    )
    keys = ("shard", "block", "dimensions")
    n_tasks = min(2 * n_shards * n_blocks, MAX_TASKS)
    shards, blocks = (
        df.repartition(n_tasks, *keys).groupBy(*keys) for df in (shards, blocks)
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, hashing),
        "query_id long, vec_id long, score double",
    )
    top_k = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def plan_tiling(
    vector_values: int, query_values: int, values_per_task: int, hashing: LshConfig
) -> tuple[int, int]:
    """Return the shard and block counts for the given numbers of embedding values."""
    n_chunks = math.ceil(vector_values / (MIN_VALUES_PER_VECTOR * hashing.part_vectors))
    n_shards = max(
        math.ceil(vector_values / values_per_task), min(n_chunks, FEW_SHARDS)
    )
    return n_shards, math.ceil(query_values / values_per_task)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>").alias("embedding")
    return (
        deduplicate_by_id(vectors, "vec_id", embedding)
        .where(F.forall("embedding", lambda value: F.abs(value) < math.inf))
        .where(F.exists("embedding", lambda value: value != 0))
        .withColumn("dimensions", F.size("embedding"))
    )


def _count_values(vectors: DataFrame) -> int:
    return (
        vectors.agg(
            F.sum(F.greatest("dimensions", F.lit(MIN_VALUES_PER_VECTOR)))
        ).first()[0]
        or 1
    )


def _hash_group_id(n_groups: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int")


def _explode_group_ids(n_groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, hashing: LshConfig
) -> pa.Table:
    """Update each query's top ``k`` chunk by chunk, in id order so retries are deterministic."""
    empty_result = np.empty(0, np.int64), np.empty(0)
    query_ids, results = block["vec_id"].to_numpy(), [empty_result] * len(block)
    if len(block):
        queries = _to_scaled_matrix(block)
        order = shard["vec_id"].to_numpy().argsort()
        for start in range(0, len(shard), hashing.part_vectors):
            chunk = shard.take(order[start : start + hashing.part_vectors])
            index = CollisionIndex(
                chunk["vec_id"].to_numpy(), _to_scaled_matrix(chunk), hashing
            )
            results = [
                index.search(query_id, query, k, top_k)
                for query_id, query, top_k in zip(query_ids, queries, results)
            ]
    ids, scores = map(np.concatenate, zip(empty_result, *results))
    repeated_query_ids = query_ids.repeat(
        [len(neighbours) for neighbours, _ in results]
    )
    return pa.table({"query_id": repeated_query_ids, "vec_id": ids, "score": scores})


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Scale vectors by powers of two, preserving exact cosines while keeping squares in range."""
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _cosine_to_euclidean(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(0, 2 - 2 * cosine))


def _select_top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> Neighbours:
    if len(ids) > k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[top_mask], scores[top_mask]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
