"""SparkSession configuration for the CLI. Library functions work with any session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression dominates planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or on ``local_cores`` threads."""
    builder = SparkSession.builder.appName("cotalake").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map=_local_settings(local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches to about ``max_bytes``, unless the current limit is already lower.

    The setting is not restored, because Spark reads it only when a DataFrame is evaluated.
    """
    size_match = re.match(
        r"(\d+)([kmg]?)", spark.conf.get(BATCH_BYTES_SETTING).strip().lower()
    )
    if not size_match or int(size_match[1]) * _BYTE_UNITS[size_match[2]] > max_bytes:
        spark.conf.set(BATCH_BYTES_SETTING, max_bytes)


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(cores),
        # Preserve parallelism: even small datasets have many date partitions to write.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Listing years of date partitions on local disk is faster than scheduling a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.hive.gatherFastStats": "false",
    }
