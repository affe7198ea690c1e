"""Helpers for reading task metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes of a local-mode session."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the input row count of each scan stage in the block."""
    baseline_stage_id = next(
        (stage.stageId() for stage in _iter_latest_stages(spark)), -1
    )
    row_counts = []
    yield row_counts
    for stage in _iter_latest_stages(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        if stage.inputRecords():
            row_counts.append(stage.inputRecords())


def _iter_latest_stages(spark: SparkSession) -> Iterator:
    jvm_context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages = (
        jvm_context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()
