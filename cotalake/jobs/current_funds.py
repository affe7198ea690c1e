"""Maintain a table of each fund's latest snapshot from batches that may arrive out of order."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.operators.snapshots import filter_valid_snapshots
from cotalake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from cotalake.sources.files import validate_no_path_overlap
from cotalake.sources.merged_table import MergedTable
from cotalake.sources.raw_history import read_history

MEASURE_COLUMNS = ("cotacao", "dividend_yield", "pvp", "valor_de_mercado", "liquidez")

# Prefer the latest date, then ingestion timestamp. The rest are deterministic tie-breakers.
PRECEDENCE_COLUMNS = ("dt", "timestamp_ingestao", *MEASURE_COLUMNS, "segmento")

# Funds are hash-partitioned into this many shards so a small batch rewrites only part of the table.
# This does not limit parallelism: a large shard is written by many tasks.
N_SHARDS = 16

CURRENT_SCHEMA = build_schema(
    papel=STRING,
    segmento=STRING,
    dt=DATE,
    timestamp_ingestao=TIMESTAMP,
    **dict.fromkeys(MEASURE_COLUMNS, DOUBLE),
    first_dt=DATE,
    shard=LONG,
)


def upsert_funds(raw: DataFrame, folder: str) -> None:
    """Upsert a batch of raw rows by ticker.

    The table keeps the highest-precedence row and the earliest date per ticker, so late or
    duplicate batches are safe.
    """
    snapshots = filter_valid_snapshots(raw).withColumns(
        {"first_dt": F.col("dt"), "shard": F.pmod(F.xxhash64("papel"), F.lit(N_SHARDS))}
    )
    _table(raw.sparkSession, folder).merge(
        f"upsert-{uuid.uuid4().hex}",
        _get_latest_per_ticker(snapshots),
        lambda existing, updates: _get_latest_per_ticker(existing.unionByName(updates)),
    )


def read_current_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full latest row and first-seen date (``first_dt``) of every fund ever ingested."""
    return _table(spark, folder).read().drop("shard")


def run_upsert_funds(spark: SparkSession, batch_path: str, output_folder: str) -> None:
    """Upsert a stored batch of raw snapshots into the table of current funds."""
    validate_no_path_overlap(spark, batch_path, output_folder)
    upsert_funds(read_history(spark, batch_path), output_folder)


def _table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, folder, CURRENT_SCHEMA, "shard")


def _get_latest_per_ticker(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("shard", "papel")
        .agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("latest"),
            F.min("first_dt").alias("first_dt"),
        )
        .select("shard", "papel", "latest.*", "first_dt")
    )
