"""Helpers for processing a task's Arrow batches in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cotalake.llm.arrays import slice_by_weight

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2**20
# Per-row overhead added to the text size, which caps the row count of a slice of tiny texts.
ROW_BYTES = 256

# Spark's defaults suit short rows. With full documents they produce batches of tens of megabytes.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}

SUM_PART_VALUES = 2048
SUM_FAN_IN = 1024


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small batch sizes for actions run inside the context, to reduce task memory usage."""
    original_conf = {key: spark.conf.get(key) for key in SMALL_BATCH_CONFIG}
    try:
        for key, value in SMALL_BATCH_CONFIG.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def release_memory() -> None:
    """Release unused Arrow memory, since idle Spark workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``max_bytes`` of ``text``. A longer text is never split."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for row_slice in slice_by_weight(text_sizes + ROW_BYTES, max_bytes):
            yield batch[row_slice]
    release_memory()


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices with a ``text`` column, giving the columns of ``schema``."""

    def map_partition(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches, max_bytes):
            yield pa.record_batch(func(batch))

    return rows.mapInArrow(map_partition, schema)


def sum_arrays(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``func`` yields for each partition of ``rows``.

    Each task computes a partial sum. These are split into chunks and combined in a two-level tree
    aggregation, so neither a task nor the driver receives an array from every task.
    """
    size = int(np.prod(shape))
    chunk_starts = np.arange(0, size, SUM_PART_VALUES)

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size)
        for array in func(batches):
            total += array.ravel()
        if total.any():
            task_group = np.full(
                len(chunk_starts), TaskContext.get().partitionId() // SUM_FAN_IN
            )
            chunks = [chunk.tobytes() for chunk in np.split(total, chunk_starts[1:])]
            yield pa.record_batch(
                {"start": chunk_starts, "tasks": task_group, "part": chunks}
            )

    schema = "start long, tasks long, part binary"
    sums_df = rows.mapInArrow(sum_partition, schema)
    for group_keys in (["start", "tasks"], ["start"]):
        sums_df = sums_df.groupBy(*group_keys).applyInArrow(_sum_parts, schema)
    total = np.zeros(size)
    for start, _, chunk in sums_df.collect():
        total[start : start + SUM_PART_VALUES] = np.frombuffer(chunk)
    return total.reshape(shape)


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column with one serialized array per row into a single flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _sum_parts(parts: pa.Table) -> pa.Table:
    total = unpack(parts["part"], np.float64).reshape(len(parts), -1).sum(axis=0)
    return parts[:1].drop_columns("part").append_column("part", [[total.tobytes()]])
