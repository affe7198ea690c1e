"""Streaming jobs over object store notifications: manifests, a file registry and bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotalake.checkpoints import cached
from cotalake.functions.dates import utc_day
from cotalake.functions.object_keys import extract_partition_date
from cotalake.operators.calendar import list_partition_values
from cotalake.operators.notifications import (
    MANIFEST_COLUMNS,
    READY,
    extract_notified_files,
    filter_file_notifications,
    parse_notifications,
)
from cotalake.operators.windows import series_window, cumulative_frame
from cotalake.schemas import (
    DATE,
    INT,
    LONG,
    NOTIFICATION_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from cotalake.sources.merged_table import MergedTable
from cotalake.streaming.folders import WatchedFolder

BURST_GAP_SECONDS = 300
_GAP_MICROS = BURST_GAP_SECONDS * 1_000_000

# The registry is partitioned by the date in the object key. Undated keys are hashed across this
# range of placeholder dates, so that upserting one of them does not rewrite all the others.
_UNDATED_PARTITION_COUNT = 64
_FIRST_UNDATED_DAY = "1970-01-01"

_MANIFEST_SCHEMA = build_schema(
    notification_id=LONG,
    source_bucket=STRING,
    source_keys=STRING,
    n_files=INT,
    payload=STRING,
    status=STRING,
)
_FILE_REGISTRY_SCHEMA = build_schema(
    bucket=STRING,
    object_key=STRING,
    first_received=TIMESTAMP,
    last_received=TIMESTAMP,
    n_notifications=LONG,
    key_day=DATE,
)
_BURST_SCHEMA = build_schema(
    source_bucket=STRING,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    n_notifications=LONG,
    n_files=LONG,
    end_month=DATE,
)


def start_manifests(
    spark: SparkSession, inbox: WatchedFolder, output_folder: str
) -> StreamingQuery:
    """Append the bucket and key list of each notification that should trigger a refine run.

    Manifests and rejected payloads are written to a single exactly-once file sink, partitioned
    by status.
    """
    is_ready = F.col("status") == READY
    output_df = parse_notifications(inbox.read(spark, NOTIFICATION_SCHEMA)).select(
        "notification_id",
        *(F.when(is_ready, F.col(name)).alias(name) for name in MANIFEST_COLUMNS[1:]),
        F.when(~is_ready, F.col("payload")).alias("payload"),
        "status",
    )
    return (
        inbox.writer(output_df)
        .partitionBy("status")
        .start(output_folder, format="parquet")
    )


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifests written so far."""
    df = spark.read.schema(_MANIFEST_SCHEMA).parquet(folder)
    return df.where(F.col("status") == READY).select(*MANIFEST_COLUMNS)


def read_rejected_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the notifications that produced no manifest, with their payload and ``reason``."""
    df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(folder)
        .where(F.col("status") != READY)
    )
    return df.select("notification_id", "payload", F.col("status").alias("reason"))


def start_register(
    spark: SparkSession, inbox: WatchedFolder, output_folder: str
) -> StreamingQuery:
    """Upsert one row per file with its notification count and first and last notification times.

    The partition is derived from the object key, so a batch rewrites only the affected dates.
    """
    registry = _file_registry_table(spark, output_folder)
    day_offset = F.pmod(F.xxhash64("object_key"), F.lit(_UNDATED_PARTITION_COUNT)).cast(
        "int"
    )
    partition_date = F.coalesce(
        extract_partition_date(F.col("object_key")),
        F.date_add(F.lit(_FIRST_UNDATED_DAY), day_offset),
    )
    file_events = extract_notified_files(inbox.read(spark, NOTIFICATION_SCHEMA)).select(
        "bucket",
        "object_key",
        F.col("received_at").alias("first_received"),
        F.col("received_at").alias("last_received"),
        F.lit(1).alias("n_notifications"),
        partition_date.alias("key_day"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        registry.merge(
            batch_id,
            _aggregate_by_file(batch_df),
            lambda old, new: _aggregate_by_file(old.unionByName(new)),
        )

    return inbox.merge_into(output_folder, file_events, merge_batch)


def read_file_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct Parquet files seen in notifications so far."""
    return _file_registry_table(spark, folder).read().drop("key_day")


def start_bursts(
    spark: SparkSession, inbox: WatchedFolder, output_folder: str
) -> StreamingQuery:
    """Sessionize each bucket's notifications into bursts with gaps of at most five minutes.

    A late notification may extend or bridge stored bursts, so each batch is merged with all bursts
    ending shortly before its earliest event or later. Earlier months are not rewritten.
    """
    bursts = _bursts_table(spark, output_folder)
    notifications = filter_file_notifications(
        inbox.read(spark, NOTIFICATION_SCHEMA)
    ).select(
        "source_bucket",
        F.col("received_at").alias("burst_start"),
        F.col("received_at").alias("burst_end"),
        F.lit(1).alias("n_notifications"),
        "n_files",
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        if bursts.has_applied(batch_id):
            return
        # Notifications in the same gap-sized tumbling window always belong to the same burst.
        # Pre-aggregating by window reduces even the busiest bucket to one row per five minutes.
        window_id = F.floor(F.unix_seconds("burst_start") / BURST_GAP_SECONDS)
        with cached(
            _aggregate_by_burst(batch_df.withColumn("burst", window_id))
        ) as partial_bursts:
            cutoff = F.timestamp_micros(
                F.unix_micros(F.min("burst_start")) - _GAP_MICROS
            )
            first_month = partial_bursts.agg(F.trunc(utc_day(cutoff), "month")).first()[
                0
            ]
            intervals = (
                bursts.read()
                .where(F.col("end_month") >= F.lit(first_month))
                .unionByName(partial_bursts)
            )
            bursts.replace(
                batch_id,
                list_partition_values(intervals, "end_month"),
                _merge_bursts(intervals),
            )

    return inbox.merge_into(output_folder, notifications, merge_batch)


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current bursts, including those that may still be extended."""
    return _bursts_table(spark, folder).read().drop("end_month")


def _file_registry_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, folder, _FILE_REGISTRY_SCHEMA, "key_day")


def _bursts_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, folder, _BURST_SCHEMA, "end_month")


def _aggregate_by_file(file_events: DataFrame) -> DataFrame:
    return file_events.groupBy("bucket", "object_key", "key_day").agg(
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("n_notifications").alias("n_notifications"),
    )


def _aggregate_by_burst(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy("source_bucket", "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("n_notifications").alias("n_notifications"),
            F.sum("n_files").alias("n_files"),
        )
        .withColumn("end_month", F.trunc(utc_day(F.col("burst_end")), "month"))
        .drop("burst")
    )


def _merge_bursts(intervals: DataFrame) -> DataFrame:
    """Merge each bucket's intervals that overlap or are separated by at most the burst gap."""
    bucket_window = series_window("source_bucket", ["burst_start", "burst_end"])
    prev_max_end = F.max("burst_end").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("burst_start") - F.unix_micros(prev_max_end)
    sessionized_df = intervals.withColumn("burst", gap_micros > _GAP_MICROS).withColumn(
        "burst", F.count_if("burst").over(cumulative_frame(bucket_window))
    )
    return _aggregate_by_burst(sessionized_df)
