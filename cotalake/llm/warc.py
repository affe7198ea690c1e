"""Write pages to WARC files and read WARC files with digest verification."""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.llm.batches import ROW_BYTES, Batches
from cotalake.llm.inputs import deduplicate_by_id, text_or_empty
from cotalake.llm.task_files import (
    commit_manifest,
    create_file,
    resolve_empty_output_folder,
    open_file,
    repartition_files,
    get_task_file_path,
)
from cotalake.llm.warc_records import Record, encode_record, read_records
from cotalake.operators.joins import broadcast_if_small, lookup_join

SUFFIX = ".warc.gz"
READ_AHEAD_BYTES = 4 * 2**20
BATCH_BYTES = 4 * 2**20

RECORD_SCHEMA = (
    "path string, offset long, status string, record_type string, record_id string, "
    "refers_to string, url string, date string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Write one record per page, and return the ``path``, ``n_records`` and ``n_bytes`` per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and the others as revisits. Only digests are shuffled to find duplicates.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Pages are
    never truncated. Rows with a null id are dropped, the rest are deduplicated by id, and empty
    input produces no files.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``. Other columns are ignored.
        folder: A nonexistent or empty output folder accessible to all executors.
        captured_at: Capture timestamp for all records. Defaults to the current time.
        min_revisit_bytes: Shorter payloads are stored again, since a revisit would save no space.
        archive_bytes: File size at which a task rolls over to a new file.
    """
    folder = resolve_empty_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = deduplicate_by_id(pages, "page_id", payload, F.col("url").cast("string"))
    revisits = _find_duplicate_pages(
        pages.where(F.length("payload") >= min_revisit_bytes)
    )
    # Sort so that task retries write the same records to the same files.
    records = (
        pages.join(broadcast_if_small(revisits), "page_id", "left")
        .sortWithinPartitions("page_id")
        .select(
            _format_record_id("page_id"),
            "url",
            "payload",
            _format_record_id("original"),
        )
    )
    write = partial(
        _write_partition_archives, folder=folder, date=date, archive_bytes=archive_bytes
    )
    files = records.mapInArrow(write, "path string, n_records long, n_bytes long")
    return commit_manifest(files, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every compressed WARC file, including third-party files."""
    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    return reader.format("binaryFile").load(folder).select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of the files listed in ``path``, streaming each file in a single task.

    ``payload`` is the body without HTTP headers, or null for a revisit. Corrupt data is reported
    rather than dropped. Parsed records have a ``status`` of ``ok``, ``bad_block_digest``,
    ``bad_payload_digest`` or ``unknown_digest``. Unreadable bytes produce a row with only ``path``,
    ``offset`` and a ``status`` of ``bad_gzip``, ``truncated``, ``bad_header`` or ``bad_length``.
    Duplicate paths are read once, and null paths are skipped.
    """
    paths = archives.select("path").dropna().distinct()
    return repartition_files(paths).mapInArrow(_read_partition_archives, RECORD_SCHEMA)


def compute_payload_digests(records: DataFrame) -> DataFrame:
    """Replace each ``payload`` with its ``payload_bytes`` and hex SHA-256 ``payload_digest``.

    A revisit inherits both from the valid record it references, or gets nulls if there is none.
    """
    payload_stats = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    metadata_cols = ["path", *Record._fields[:-1]]
    digests = materialize(records.select(*metadata_cols, payload_stats.alias("own")))
    originals = (
        digests.where(F.col("status") == "ok")
        .select(F.col("record_id").alias("refers_to"), "own")
        .join(digests.select("refers_to").distinct(), "refers_to", "semi")
        .groupBy("refers_to")
        .agg(F.max("own").alias("original"))
    )
    resolved_stats = F.when(
        F.col("record_type") == "revisit", F.col("original")
    ).otherwise(F.col("own"))
    joined = lookup_join(
        digests, originals, ["refers_to"], spread_by=["path", "record_id"]
    )
    return joined.withColumn("full", resolved_stats).select(*metadata_cols, "full.*")


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a :func:`write_archives` record id, or null for any other id."""
    return F.regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _format_record_id(id_col: str) -> Column:
    return F.concat(
        F.lit("<urn:page:"), F.col(id_col).cast("string"), F.lit(">")
    ).alias(id_col)


def _find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Map each duplicate ``page_id`` to its ``original``, the smallest id with the same payload."""
    digests = materialize(
        pages.select("page_id", F.sha2("payload", 256).alias("digest"))
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    joined = lookup_join(digests, originals, ["digest"], spread_by=["page_id"])
    return joined.where(F.col("page_id") > F.col("original")).select(
        "page_id", "original"
    )


def _write_partition_archives(
    batches: Batches, folder: str, date: str, archive_bytes: int
) -> Batches:
    members = (
        encode_record(
            record_id.as_py(), url.as_py(), date, payload.as_py(), refers_to.as_py()
        )
        for batch in batches
        for record_id, url, payload, refers_to in zip(*batch.columns)
    )
    for file_index, first_member in enumerate(members):
        path = get_task_file_path(folder, file_index, SUFFIX)
        n_records = 0
        n_bytes = 0
        with create_file(path) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _read_partition_archives(batches: Batches) -> Batches:
    types = [pa.int64(), *[pa.string()] * 6, pa.binary()]
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(open_file(path), READ_AHEAD_BYTES) as archive:
            for records in _batch_by_size(read_records(archive)):
                columns = map(pa.array, zip(*records), types)
                yield pa.record_batch(
                    [[path] * len(records), *columns], ["path", *Record._fields]
                )


def _batch_by_size(records: Iterator[Record]) -> Iterator[list[Record]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += ROW_BYTES + len(record.payload or b"")
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
