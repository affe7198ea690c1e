"""Find correlated series with locality-sensitive hashing (LSH), without comparing all pairs.

1. Spark partitions the series into blocks of bounded size and joins each block with every other.
   Each series is shuffled and stored once, regardless of the number of blocks and hash tables.
2. Each series is hashed with random hyperplanes (Charikar, "Similarity Estimation Techniques from
   Rounding Algorithms", 2002), separately for each period of about sixty days. Missing days lower
   the collision probability, so the table count is sized for the worst-case overlap they allow.
3. Each task prefilters the pairs from its two blocks that share a bucket, using only that period
   and half precision. It checks the remaining candidates on all days and emits only linked pairs.
4. Spark computes the exact correlation of those pairs.

There are no false positives, and a pair is missed only if it never shares a bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.operators.series_blocks import (
    CONSTANT_RANGE_TOLERANCE,
    MIN_PERIOD_OVERLAP,
    Block,
    Pairs,
    Tile,
)

BUCKET_SIZE = 384
PERIOD_DAYS = 60

# Target values per block (series count times calendar days). Each takes about twelve bytes.
BLOCK_VALUES = 6 * 2**20

# Probability that a pair at the threshold shares a bucket, even with worst-case overlap.
RECALL = 0.99

_BLOCK_SCHEMA = "ids array<string>, values binary, sketches binary, buckets binary"
_BLOCK_TYPES = {"values": np.float64, "sketches": np.float16, "buckets": np.int32}


@dataclass(frozen=True)
class LinkCriteria:
    """Minimum overlap (``min_days``) and correlation (``threshold``) needed to link two series."""

    min_days: int
    threshold: float


@dataclass(frozen=True)
class LshParams:
    """LSH settings: each of the ``periods`` has ``tables`` hash tables of ``2 ** bits`` buckets."""

    periods: int = 1
    tables: int = 1
    bits: int = 0


def choose_lsh_params(
    criteria: LinkCriteria,
    n_series: int,
    n_days: int,
    most_gaps: int,
    bucket_size: int = BUCKET_SIZE,
) -> LshParams:
    """Choose LSH parameters that find a linked pair with probability ``RECALL``.

    In the worst case, a pair overlaps on only ``criteria.min_days``, spread over as many periods
    as ``most_gaps`` missing days per series allow, and every remaining day in those periods is
    present in only one of the two series.
    """
    bits = max(0, math.ceil(math.log2(n_series / bucket_size)))
    if not bits:
        return LshParams()
    periods = max(1, n_days // PERIOD_DAYS)
    period_days = n_days / periods
    spanned_periods = math.ceil((criteria.min_days + 2 * most_gaps) / period_days) + 1
    max_periods = max(
        1, min(periods, spanned_periods, criteria.min_days // MIN_PERIOD_OVERLAP)
    )

    def estimate_tables(n_periods: int) -> float:
        overlap_days = min(criteria.min_days / n_periods, period_days)
        cosine = criteria.threshold * 2 * overlap_days / (period_days + overlap_days)
        return (
            math.log(1 - RECALL, 1 - (1 - math.acos(cosine) / math.pi) ** bits)
            / n_periods
        )

    return LshParams(
        periods, math.ceil(max(map(estimate_tables, range(1, max_periods + 1)))), bits
    )


def collect_series(
    df: DataFrame, key_col: str, value_col: str, min_days: int
) -> DataFrame:
    """Return one row per ``id`` with at least ``min_days`` in its day-to-value map ``points``.

    ``df`` must have one row per key and ``dt``, so map size is bounded by the number of dates.
    """
    points = F.map_from_entries(F.collect_list(F.struct(F.unix_date("dt"), value_col)))
    series_df = df.groupBy(F.col(key_col).alias("id")).agg(points.alias("points"))
    return materialize(series_df.where(F.size("points") >= min_days))


def correlate(pairs_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Compute ``n_days`` and Pearson ``correlation`` over the overlap of each pair ``(a, b)``."""
    zipped = F.map_zip_with(
        "left", "right", lambda _, x, y: F.struct(x.alias("x"), y.alias("y"))
    )
    both_vary = (
        F.least(*(F.max(side) - F.min(side) for side in "xy"))
        >= CONSTANT_RANGE_TOLERANCE
    )
    # Spark's built-in corr fails on a constant series in ANSI mode.
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (
        pairs_df.join(series_df.toDF("a", "left"), "a")
        .join(series_df.toDF("b", "right"), "b")
        .select("a", "b", F.inline(F.map_values(zipped)))
        .dropna()
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n_days"),
            F.when(both_vary, pearson).alias("correlation"),
        )
    )


def sketch_periods(
    series: pa.RecordBatch, days: np.ndarray, params: LshParams
) -> Iterator[pa.RecordBatch]:
    """Yield each period's standardized ``sketch`` and LSH ``buckets`` for non-constant series."""
    values = _to_daily_matrix(series, days)
    for period_idx, period in enumerate(np.array_split(values, params.periods, axis=1)):
        masked = np.ma.masked_invalid(period)
        masked = masked - masked.mean(axis=1, keepdims=True)
        masked /= np.maximum(
            masked.std(axis=1, keepdims=True), CONSTANT_RANGE_TOLERANCE
        )
        standardized = masked.filled(0)
        valid_rows = np.flatnonzero(standardized.any(axis=1) | (params.bits == 0))
        shape = params.tables, period.shape[1], params.bits
        bucket_ids = [
            ((period_idx * params.tables + table) << params.bits)
            + (standardized @ planes > 0) @ (1 << np.arange(params.bits))
            for table, planes in enumerate(
                np.random.default_rng(period_idx).standard_normal(shape)
            )
        ]
        sketches = masked.filled(np.nan)[valid_rows].astype(np.float16)
        yield pa.record_batch(
            {
                "id": series["id"].take(valid_rows),
                "sketch": pa.array([row.tobytes() for row in sketches], pa.binary()),
                "buckets": pa.array(
                    list(np.transpose(bucket_ids)[valid_rows]), pa.list_(pa.int64())
                ),
            }
        )


class PairSearch:
    """Similarity search over :func:`collect_series` output. Pairs ``(a, b)`` satisfy ``a < b``."""

    def __init__(
        self,
        series: DataFrame,
        bucket_size: int = BUCKET_SIZE,
        block_values: int = BLOCK_VALUES,
    ) -> None:
        self._series = series
        self._bucket_size = bucket_size
        counts_df = (
            series.select(F.explode(F.map_keys("points")).alias("day"))
            .groupBy("day")
            .count()
        )
        counts_by_day = dict(counts_df.collect())
        self._days = np.array(sorted(counts_by_day), dtype=np.int32)
        self._n_blocks = max(
            1, math.ceil(series.count() * len(self._days) / block_values)
        )
        self._most_series = math.ceil(
            max(counts_by_day.values(), default=1) / self._n_blocks
        )

    def overlapping_pairs(self, min_days: int) -> DataFrame:
        """Return the correlation of every pair that overlaps on at least ``min_days``.

        The output size is inherently quadratic. It is computed in tiles, each pair exactly once.
        """
        pairs_df = self._search(LshParams(), lambda tile: tile.overlapping(min_days))
        return correlate(pairs_df, self._series)

    def linked_pairs(self, criteria: LinkCriteria) -> DataFrame:
        """Return pairs that meet ``criteria``, with their ``n_days`` and exact ``correlation``."""
        return self._verified(
            criteria, lambda tile: tile.links(criteria.min_days, criteria.threshold)
        )

    def connecting_links(self, criteria: LinkCriteria) -> DataFrame:
        """Return a subset of :meth:`linked_pairs` with the same connected components.

        A large group of near-duplicates has quadratically many links but needs few to stay
        connected, so each task emits only a spanning forest of the links it finds.
        """
        links_df = self._verified(
            criteria, lambda tile: tile.forest(criteria.min_days, criteria.threshold)
        )
        return links_df.select("a", "b")

    def _verified(
        self, criteria: LinkCriteria, find_pairs: Callable[[Tile], Iterator[Pairs]]
    ) -> DataFrame:
        """Search all tiles, then deduplicate the pairs and verify them against the full series."""
        pairs_df = self._search(self._hashing(criteria), find_pairs)
        is_linked = (F.col("n_days") >= criteria.min_days) & (
            F.col("correlation") >= criteria.threshold
        )
        return correlate(pairs_df.distinct(), self._series).where(is_linked)

    def _hashing(self, criteria: LinkCriteria) -> LshParams:
        calendar = F.lit(self._days)
        series_days = F.map_keys("points")
        first, last = (
            F.array_position(calendar, bound(series_days))
            for bound in (F.array_min, F.array_max)
        )
        max_gaps = (
            self._series.agg(F.max(last - first + 1 - F.size("points"))).first()[0] or 0
        )
        return choose_lsh_params(
            criteria, self._most_series, len(self._days), max_gaps, self._bucket_size
        )

    def _blocks(self, params: LshParams) -> DataFrame:
        """Return one row and partition per block with its ``number`` and serialized ``content``."""
        days = self._days
        blocks_df = self._series.repartition(self._n_blocks, "id").mapInArrow(
            lambda batches: _serialize_block(batches, days, params), _BLOCK_SCHEMA
        )
        return materialize(
            blocks_df.select(
                F.spark_partition_id().alias("number"), F.struct("*").alias("content")
            )
        )

    def _tiles(self, params: LshParams, n_shards: int) -> DataFrame:
        """Return one row and task per shard (``share``) of each block pair.

        ``right`` is a later block than ``left``, or null when ``left`` is compared with itself.
        """
        blocks_df = self._blocks(params)
        shards_df = self._series.sparkSession.range(
            n_shards, numPartitions=n_shards
        ).toDF("share")
        # The hint avoids a broadcast: each task reads its blocks from where they are stored.
        left_df, right_df = (
            blocks_df.toDF(*names).hint("shuffle_replicate_nl")
            for names in (("low", "left"), ("high", "right"))
        )
        diagonal_df = shards_df.crossJoin(left_df)
        upper_df = diagonal_df.join(right_df, F.col("low") < F.col("high"))
        return upper_df.unionByName(diagonal_df, allowMissingColumns=True).select(
            "share", "left", "right"
        )

    def _search(
        self, params: LshParams, find_pairs: Callable[[Tile], Iterator[Pairs]]
    ) -> DataFrame:
        # Shard each tile across several tasks when there are too few tiles to use the cluster.
        cores = self._series.sparkSession.sparkContext.defaultParallelism
        n_tiles = self._n_blocks * (self._n_blocks + 1) / 2
        n_shards = math.ceil(
            min(2 * cores / n_tiles, self._most_series / self._bucket_size)
        )

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, *sides in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                ids, blocks = zip(
                    *(_deserialize_block(side) for side in sides if side.is_valid)
                )
                tile = Tile(
                    blocks[0], blocks[-1], params.periods, shard.as_py(), n_shards
                )
                for x, y in find_pairs(tile):
                    if len(x):
                        yield pa.record_batch(
                            {"x": ids[0].take(x), "y": ids[-1].take(y)}
                        )

        pairs_df = self._tiles(params, n_shards).mapInArrow(
            search_tiles, "x string, y string"
        )
        return pairs_df.select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
        )


def _to_daily_matrix(series: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per series, one column per day and NaN for missing days."""
    points = series["points"].cast(
        pa.list_(pa.struct([("key", "int32"), ("value", "double")]))
    )
    day, value = (field.to_numpy() for field in points.flatten().flatten())
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[points.value_parent_indices().to_numpy(), np.searchsorted(days, day)] = value
    return matrix


def _build_block(series: pa.RecordBatch, days: np.ndarray, params: LshParams) -> Block:
    values = _to_daily_matrix(series, days)
    sketches = np.full(values.shape, np.nan, _BLOCK_TYPES["sketches"])
    buckets = np.full(
        (len(series), params.periods, params.tables), -1, _BLOCK_TYPES["buckets"]
    )
    indexed_series = pa.record_batch(
        {"id": np.arange(len(series)), "points": series["points"]}
    )
    period_views = np.array_split(sketches, params.periods, axis=1)
    for period_idx, period in enumerate(sketch_periods(indexed_series, days, params)):
        rows = period["id"].to_numpy()
        period_view = period_views[period_idx]
        flat_sketches = np.frombuffer(
            b"".join(period["sketch"].to_pylist()), sketches.dtype
        )
        period_view[rows] = flat_sketches.reshape(-1, period_view.shape[1])
        buckets[rows, period_idx] = (
            period["buckets"].values.to_numpy().reshape(-1, params.tables)
        )
    return Block(values, sketches, buckets.reshape(len(series), -1))


def _serialize_block(
    batches: Iterator[pa.RecordBatch], days: np.ndarray, params: LshParams
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's series into one row, with a binary column per block matrix."""
    ids = []
    buffers = {name: bytearray() for name in Block._fields}
    for batch in filter(len, batches):
        ids += batch["id"].to_pylist()
        for name, matrix in _build_block(batch, days, params)._asdict().items():
            buffers[name] += matrix.tobytes()
    if ids:
        columns = {
            name: pa.array([buffers.pop(name)], pa.binary()) for name in Block._fields
        }
        yield pa.record_batch({"ids": [ids], **columns})


def _deserialize_block(content: pa.StructScalar) -> tuple[pa.Array, Block]:
    ids = content["ids"].values
    matrices = {
        name: np.frombuffer(content[name].as_buffer(), dtype).reshape(len(ids), -1)
        for name, dtype in _BLOCK_TYPES.items()
    }
    return ids, Block(**matrices)
