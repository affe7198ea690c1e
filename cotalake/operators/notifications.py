"""Parse object store event notifications. All operators support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.functions.arrays import evaluate_once
from cotalake.functions.object_keys import (
    decode_key,
    is_well_formed,
    parse_payload,
    extract_records,
    string_or_null,
)

READY = "ready"
MANIFEST_COLUMNS = ("notification_id", "source_bucket", "source_keys", "n_files")


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Parse each notification payload into a status and a file manifest.

    Returns:
        The input with a ``status``, the Parquet ``files`` as ``(bucket, object_key)`` in record
        order, and the manifest columns for a refine run: ``source_bucket`` (from the last record),
        ``source_keys`` (comma-separated) and ``n_files``. The files and manifest are valid only
        when the status is ``ready``. The other statuses are ``malformed``, ``no_records``,
        ``bad_record`` and ``no_parquet``.
    """
    parsed = F.col("parsed")
    records = F.col("records")
    files = F.col("files")
    status = (
        F.when(~is_well_formed(parsed), "malformed")
        .when(F.zeroifnull(F.array_size(records)) == 0, "no_records")
        .when(F.exists(records, _is_incomplete), "bad_record")
        .when(F.size(files) == 0, "no_parquet")
        .otherwise(READY)
    )
    return (
        notifications.withColumn(
            "parsed", evaluate_once(parse_payload(F.col("payload")))
        )
        .withColumn(
            "records", evaluate_once(F.transform(extract_records(parsed), _file))
        )
        .withColumn(
            "files", F.filter(records, lambda f: f["object_key"].endswith(".parquet"))
        )
        .withColumns(
            {
                "status": status,
                "source_bucket": F.try_element_at(records, F.lit(-1))["bucket"],
                "source_keys": F.array_join(files["object_key"], ","),
                "n_files": F.array_size(files),
            }
        )
        .drop("parsed", "records")
    )


def filter_file_notifications(notifications: DataFrame) -> DataFrame:
    """Apply :func:`parse_notifications` and keep valid notifications that list a Parquet file."""
    return parse_notifications(notifications).where(F.col("status") == READY)


def extract_notified_files(notifications: DataFrame) -> DataFrame:
    """Return ``bucket``, ``object_key`` and ``received_at`` per notification and distinct file."""
    return filter_file_notifications(notifications).select(
        F.inline(F.array_distinct("files")), "received_at"
    )


def _file(record: Column) -> Column:
    return F.struct(
        string_or_null(record["s3"]["bucket"]["name"]).alias("bucket"),
        decode_key(string_or_null(record["s3"]["object"]["key"])).alias("object_key"),
    )


def _is_incomplete(file: Column) -> Column:
    return file["bucket"].isNull() | file["object_key"].isNull()
