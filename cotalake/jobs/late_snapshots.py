"""Merge late-arriving snapshots into the published temporal table."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.jobs.refine import BY_DAY, RefinedTables
from cotalake.operators.calendar import partition_filter, list_partition_values
from cotalake.operators.joins import broadcast_if_small, fits_broadcast
from cotalake.operators.refined import (
    SERIES_NAMES,
    diff_rows,
    select_daily_series,
    build_daily_summary,
    temporal_indicators,
)
from cotalake.operators.snapshots import filter_valid_snapshots
from cotalake.schemas import SNAPSHOT_KEY
from cotalake.sources.catalog import (
    Table,
    evolve_table_schema,
    publish_table,
    register_external_table,
)
from cotalake.sources.files import StoragePath
from cotalake.sources.merged_table import MergedTable
from cotalake.sources.raw_history import read_catalogued_history


def is_late() -> Column:
    """Check whether a valid snapshot was ingested after its ``dt``.

    A null ingestion date counts as on time.
    """
    return (F.col("data_ingestao") > F.col("dt")).eqNullSafe(True)


def publish_on_time(snapshots: DataFrame, table: Table) -> None:
    """Publish the temporal table from on-time snapshots only."""
    indicators = temporal_indicators(
        select_daily_series(build_daily_summary(snapshots.where(~is_late())))
    )
    publish_table(indicators.withColumn("inserted", F.lit(False)), table)


def merge_late(
    snapshots: DataFrame, table: Table, loaded_since: date | None = None
) -> None:
    """Merge the late rows in ``snapshots``, the full valid history, into a temporal table.

    Indicators are recomputed only for affected tickers, using their published daily values, and
    only date partitions with changes are rewritten. ``loaded_since`` skips keys with no late rows
    ingested on or after that date, on the assumption that earlier runs merged them.
    """
    spark = snapshots.sparkSession
    join_keys = list(SNAPSHOT_KEY)
    if not StoragePath(spark, table.folder).exists():
        raise ValueError(
            f"{table.sql_name} must be published before late rows are merged into it"
        )
    updates = materialize(_recompute_late_series(snapshots, loaded_since))
    schema = temporal_indicators(updates).schema
    evolve_table_schema(spark, table, schema)
    target = MergedTable(spark, table.folder, schema, *table.partition_by)
    target.recover()

    published = target.read().fillna({"inserted": False, "papel": ""})
    affected_tickers = broadcast_if_small(updates.select("papel").distinct())
    updated_keys = broadcast_if_small(updates.select(join_keys))
    affected_rows = published.join(affected_tickers, "papel", "left_semi")
    daily_series = (
        affected_rows.join(updated_keys, join_keys, "left_anti")
        .select(updates.columns)
        .union(updates)
    )
    indicators = materialize(temporal_indicators(daily_series))

    changed_dates = list_partition_values(diff_rows(affected_rows, indicators), "dt")
    merged = published.join(affected_tickers, "papel", "left_anti").unionByName(
        indicators
    )
    target.replace(
        f"late-{uuid.uuid4().hex}",
        changed_dates,
        merged.where(partition_filter("dt", changed_dates)),
    )
    register_external_table(spark, table, schema)


def run_merge_late(
    spark: SparkSession,
    source_table: str,
    database: str,
    output_folder: str,
    loaded_since: date | None = None,
    partition_by: tuple[str, ...] = BY_DAY,
) -> None:
    """Merge late-arriving rows from the catalogued raw history into the published temporal table."""
    temporal_table = RefinedTables(database, output_folder, partition_by).temporal
    history = read_catalogued_history(spark, source_table)
    merge_late(filter_valid_snapshots(history), temporal_table, loaded_since)


def _recompute_late_series(
    snapshots: DataFrame, loaded_since: date | None
) -> DataFrame:
    """Recompute daily values for keys with late rows; ``inserted`` flags keys with only late rows.

    Values are recomputed from all of a key's rows rather than adjusted incrementally, which makes
    the merge idempotent.
    """
    late_keys = (
        snapshots.where(is_late())
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.count("*").alias("n_late"), F.max("data_ingestao").alias("last_load"))
    )
    late_keys = materialize(
        late_keys.where(F.col("last_load") >= loaded_since)
        if loaded_since
        else late_keys
    )
    candidate_rows = snapshots.where(
        partition_filter("dt", list_partition_values(late_keys, "dt"))
    )
    if fits_broadcast(late_keys):
        # Prefilter only via broadcast: a shuffle join would send a skewed ticker's rows to one task.
        candidate_rows = candidate_rows.join(
            F.broadcast(late_keys), list(SNAPSHOT_KEY), "left_semi"
        )
    return (
        build_daily_summary(candidate_rows)
        .join(late_keys, list(SNAPSHOT_KEY))
        .withColumn("inserted", F.col("qtd_registros") == F.col("n_late"))
        .select(*SNAPSHOT_KEY, *SERIES_NAMES, "inserted")
        .withColumnsRenamed(SERIES_NAMES)
    )
