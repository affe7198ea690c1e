"""Per-task logic of the correlated pair search: compare two blocks of series by hash bucket."""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

# A series with a smaller value range is treated as constant, so its correlation is undefined.
CONSTANT_RANGE_TOLERANCE = 1e-9

# Minimum overlapping days for a pair's correlation within a period to be meaningful.
MIN_PERIOD_OVERLAP = 8

# Number of standard errors a pair's correlation may fall below the threshold within one period.
SCREEN_STANDARD_ERRORS = 2.0

# Floating-point tolerance between two ways of computing the same correlation.
ROUNDING_TOLERANCE = 1e-9

ROWS_AT_ONCE = 256
COLUMNS_AT_ONCE = 512
PAIRS_AT_ONCE = 1024

Pairs = tuple[np.ndarray, np.ndarray]


class Block(NamedTuple):
    """A block of series, stored as matrices with one row per series.

    ``values`` and ``sketches`` have one column per day, with NaN for missing values. ``buckets``
    has one column per period and hash table, with -1 where the series is constant in the period.
    """

    values: np.ndarray
    sketches: np.ndarray
    buckets: np.ndarray


class Tile:
    """A pairwise comparison of two blocks, or of one block with itself.

    Pairs ``(x, y)`` are row indices into the left and right blocks. A tile can be split across
    tasks, each processing one ``shard_index`` out of ``n_shards``.
    """

    def __init__(
        self, left: Block, right: Block, n_periods: int, shard_index: int, n_shards: int
    ) -> None:
        self._left = left
        self._right = right
        self._periods = n_periods
        self._share, self._shares = shard_index, n_shards

    def overlapping(self, min_days: int) -> Iterator[Pairs]:
        """Yield the pairs in each bucket that overlap on at least ``min_days`` of its period."""
        for days, _, rows, columns in self._own_strips():
            yield from self._screened(days, rows, columns, min_days, None)

    def links(self, min_days: int, threshold: float) -> Iterator[Pairs]:
        """Yield the correlated pairs that share a bucket, each at most once per period."""
        min_overlap = min(min_days, MIN_PERIOD_OVERLAP)
        for days, prior_tables, rows, columns in self._own_strips():
            for x, y in self._screened(days, rows, columns, min_overlap, threshold):
                is_new = (
                    self._left.buckets[x, prior_tables]
                    != self._right.buckets[y, prior_tables]
                ).all(1)
                x, y = x[is_new], y[is_new]
                is_correlated = (
                    self._correlation(x, y, min_days) >= threshold - ROUNDING_TOLERANCE
                )
                yield x[is_correlated], y[is_correlated]

    def forest(self, min_days: int, threshold: float) -> Iterator[Pairs]:
        """Yield enough edges to preserve the connected components, skipping connected pairs."""
        min_overlap = min(min_days, MIN_PERIOD_OVERLAP)
        offset = 0 if self._left is self._right else len(self._left.values)
        components = _UnionFind(offset + len(self._right.values))
        for days, _, rows, columns in self._own_strips():
            row_roots = components.of(rows)
            roots, sizes = np.unique(row_roots, return_counts=True)
            largest = roots[sizes.argmax()]
            submatrices = [(rows, columns)]
            if 2 * sizes.max() > len(rows):
                other_columns = columns[components.of(offset + columns) != largest]
                submatrices = [
                    (rows[row_roots == largest], other_columns),
                    (rows[row_roots != largest], columns),
                ]
            for submatrix in submatrices:
                for x, y in self._screened(days, *submatrix, min_overlap, threshold):
                    is_disconnected = components.of(x) != components.of(offset + y)
                    x, y = x[is_disconnected], y[is_disconnected]
                    margin = self._correlation(x, y, min_days) - threshold
                    # Pairs within rounding error of the threshold are emitted but not merged here.
                    should_emit = margin >= -ROUNDING_TOLERANCE
                    is_certain = margin >= ROUNDING_TOLERANCE
                    should_emit[is_certain] = components.join(
                        x[is_certain], offset + y[is_certain]
                    )
                    yield x[should_emit], y[should_emit]

    def _own_strips(self) -> Iterator[tuple]:
        return islice(self._strips(), self._share, None, self._shares)

    def _strips(self) -> Iterator[tuple]:
        """Yield (period days, prior hash tables, left indices, right indices) per bucket batch."""
        n_days = self._left.values.shape[1]
        n_tables = self._left.buckets.shape[1] // self._periods
        for period, day_indices in enumerate(
            np.array_split(np.arange(n_days), self._periods)
        ):
            days = slice(day_indices[0], day_indices[-1] + 1)
            first_table = period * n_tables
            for table in range(first_table, first_table + n_tables):
                left, right = (
                    _members(b.buckets[:, table]) for b in (self._left, self._right)
                )
                for bucket in sorted(left.keys() & right.keys() - {-1}):
                    for start in range(0, len(left[bucket]), ROWS_AT_ONCE):
                        rows = left[bucket][start : start + ROWS_AT_ONCE]
                        columns = right[bucket][
                            start if self._left is self._right else 0 :
                        ]
                        yield days, slice(first_table, table), rows, columns

    def _screened(
        self,
        days: slice,
        rows: np.ndarray,
        columns: np.ndarray,
        min_days: int,
        threshold: float | None,
    ) -> Iterator[Pairs]:
        """Yield batches of pairs that overlap enough in ``days`` and may reach the threshold."""
        if not len(rows):
            return
        left = _moments(self._left.sketches[rows, days])
        for start in range(0, len(columns), COLUMNS_AT_ONCE):
            column_batch = columns[start : start + COLUMNS_AT_ONCE]
            right = _moments(self._right.sketches[column_batch, days].T)
            x, y = np.divmod(
                _screen_pairs(left, right, min_days, threshold), len(column_batch)
            )
            x, y = rows[x], column_batch[y]
            if self._left is self._right:
                x, y = x[x < y], y[x < y]
            for offset in range(0, len(x), PAIRS_AT_ONCE):
                yield x[offset : offset + PAIRS_AT_ONCE], y[
                    offset : offset + PAIRS_AT_ONCE
                ]

    def _correlation(self, x: np.ndarray, y: np.ndarray, min_days: int) -> np.ndarray:
        """Compute each pair's Pearson correlation over all overlapping days.

        The result is NaN if too few days overlap or either series is constant.
        """
        values = np.stack([self._left.values[x], self._right.values[y]])
        overlap = ~np.isnan(values).any(axis=0)
        result = np.full(len(x), np.nan)
        valid_indices = np.flatnonzero(overlap.sum(axis=1) >= max(min_days, 2))
        values = values[:, valid_indices]
        overlap = overlap[valid_indices]
        values = np.where(
            overlap, values - values.mean(axis=2, where=overlap, keepdims=True), 0
        )
        has_variance = np.ptp(values, axis=2).min(axis=0) >= CONSTANT_RANGE_TOLERANCE
        values = values[:, has_variance]
        norm_product = np.linalg.norm(values, axis=2).prod(axis=0)
        result[valid_indices[has_variance]] = (
            values.prod(axis=0).sum(axis=1) / norm_product
        )
        return result


class _UnionFind:
    """Disjoint-set structure over the integers in ``range(size)``."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def of(self, nodes: np.ndarray) -> np.ndarray:
        """Find each node's root, which is the smallest member of its set."""
        roots = self._parent[nodes]
        while (self._parent[roots] != roots).any():
            roots = self._parent[roots]
        self._parent[nodes] = roots
        return roots

    def join(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Union each pair's sets in turn, returning a mask of the pairs that merged two sets."""
        merged = np.zeros(len(x), dtype=bool)
        _, unique_indices = np.unique(
            self.of(x) * len(self._parent) + self.of(y), return_index=True
        )
        for index in unique_indices:
            low, high = sorted(self.of(np.array([x[index], y[index]])))
            self._parent[high], merged[index] = low, low != high
        return merged


def _members(buckets: np.ndarray) -> dict[int, np.ndarray]:
    """Map each bucket id to its row indices, in ascending order."""
    order = buckets.argsort(kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    return dict(zip(bucket_ids.tolist(), np.split(order, starts[1:])))


def _moments(sketches: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the presence mask, values and squared values, with missing entries set to zero."""
    values = sketches.astype(np.float32)
    present = np.isfinite(values)
    values[~present] = 0
    return present.astype(np.float32), values, values**2


def _screen_pairs(
    left: tuple, right: tuple, min_days: int, threshold: float | None
) -> np.ndarray:
    """Return flat indices of the pairs that pass the overlap and optional correlation prefilter."""
    (has_x, x, squares_x), (has_y, y, squares_y) = left, right
    n = has_x @ has_y
    if threshold is None:
        return np.flatnonzero(n >= min_days)

    def compute_lower_bound(n_days: np.ndarray | int) -> np.ndarray:
        # A Fisher z-transformed correlation has a standard error of 1 / sqrt(n - 3).
        return np.tanh(
            math.atanh(threshold)
            - SCREEN_STANDARD_ERRORS / np.sqrt(np.maximum(n_days - 3, 1))
        )

    def center_products(
        products: np.ndarray, sum_a: np.ndarray, sum_b: np.ndarray
    ) -> np.ndarray:
        products *= n
        products -= sum_a * sum_b
        return products

    sum_x, sum_y = x @ has_y, has_x @ y
    var_product = center_products(squares_x @ has_y, sum_x, sum_x)
    var_product *= center_products(has_x @ squares_y, sum_y, sum_y)
    correlation = center_products(x @ y, sum_x, sum_y)
    correlation /= np.sqrt(
        np.maximum(var_product, 1e-12, out=var_product), out=var_product
    )
    candidates = np.flatnonzero(
        (correlation >= float(compute_lower_bound(min_days))) & (n >= min_days)
    )
    return candidates[
        correlation.ravel()[candidates] >= compute_lower_bound(n.ravel()[candidates])
    ]
