"""Test catalog tables, raw history storage, merged tables and the checkpoint folder."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize, get_checkpoint_folder
from cotalake.jobs.price_bars import run_price_bars
from cotalake.plans.workspace import Workspace
from cotalake.sources.catalog import (
    Table,
    publish_days,
    publish_table,
    list_partition_dates,
    read_table,
)
from cotalake.sources.files import StoragePath, validate_no_path_overlap
from cotalake.sources.merged_table import MergedTable
from tests.builders import day, get_file_mtimes, read_rows, write_parquet_file
from tests.comparing import assert_same_rows


def make_prices(spark, *rows):
    column_names = ["dt", "papel", "price"]
    return spark.createDataFrame(
        pa.table(list(zip(*((day(n), *rest) for n, *rest in rows))), column_names)
    )


def write_daily_partition(folder, name, **columns):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.fixture
def table(database, tmp_path):
    return Table(database, "prices", str(tmp_path / "it's 100% spaced"), ("dt",))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_full_and_partition_overwrites_work_in_any_overwrite_mode(
    spark, settings, table, mode
):
    with settings({"spark.sql.sources.partitionOverwriteMode": mode}):
        publish_table(make_prices(spark, (0, "A", 1.0), (1, "A", 2.0)), table)
        publish_table(make_prices(spark, (1, "B", 3.0), (2, "B", 4.0)), table)
        publish_days(make_prices(spark, (2, "C", 5.0), (3, "C", 6.0)), table)
    assert list_partition_dates(spark, table) == [day(1), day(2), day(3)]
    expected = [("B", 3.0, day(1)), ("C", 5.0, day(2)), ("C", 6.0, day(3))]
    assert_same_rows(spark.sql("SELECT * FROM market.prices"), expected)


@pytest.mark.parametrize("layout", [(), ("dt",), ("dt", "papel")])
def test_failed_publish_preserves_old_rows_and_retry_replaces_them(
    spark, table, layout
):
    table = replace(table, partition_by=layout)
    columns = ["dt", "papel", "price"]
    old_df = make_prices(
        spark, (0, "A", 1.0), (1, "it's 9% */R", 2.0), (1, None, 2.0), (1, "B", 3.0)
    )
    new_df = make_prices(spark, (1, "B", 4.0), (2, "B", 5.0))
    publish_table(old_df, table)
    failing_df = new_df.repartition(2).where(
        F.assert_true(F.col("price") + F.rand(0) < 5).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        publish_table(failing_df, table, clustered=True)
    assert_same_rows(read_table(spark, table).select(columns), old_df.collect())

    for _ in range(2):
        publish_table(new_df, table)
    assert_same_rows(read_table(spark, table).select(columns), new_df.collect())
    assert spark.read.parquet(table.folder).count() == 2
    assert not layout or spark.sql(f"SHOW PARTITIONS {table.sql_name}").count() == 2


def test_publish_table_allows_schema_and_partitioning_changes(spark, table):
    publish_table(make_prices(spark, (0, "A", 1.0)), table)
    unpartitioned_table = Table(table.database, table.name, table.folder)
    publish_table(make_prices(spark, (1, "B", 7)), unpartitioned_table)
    assert_same_rows(read_table(spark, unpartitioned_table), [(day(1), "B", 7)])


def test_publish_days_allows_new_column_in_any_position(spark, table):
    publish_days(make_prices(spark, (0, "A", 1.0)), table)
    mtimes_before = get_file_mtimes(table.folder)
    evolved_df = make_prices(spark, (1, "B", 2.0)).select(
        F.lit(9.0).alias("volume"), "price", "dt", "papel"
    )
    for _ in range(2):
        publish_days(evolved_df, table)
    assert mtimes_before.items() < get_file_mtimes(table.folder).items()
    assert_same_rows(
        read_table(spark, table), [("A", 1.0, None, day(0)), ("B", 2.0, 9.0, day(1))]
    )


def test_publish_days_rejects_type_or_location_change(spark, table):
    publish_days(make_prices(spark, (0, "A", 1.0)), table)
    with pytest.raises(ValueError, match="must stay double"):
        publish_days(make_prices(spark, (1, "A", "text")), table)
    with pytest.raises(ValueError, match="not partitioned by day like this"):
        publish_days(
            make_prices(spark, (1, "A", 2.0)), replace(table, folder=table.folder + "2")
        )
    assert read_table(spark, table).count() == 1


def test_publish_table_does_not_overwrite_managed_table(spark, table):
    spark.sql("CREATE DATABASE market")
    spark.range(3).write.saveAsTable("market.prices")
    with pytest.raises(ValueError, match="not an external table"):
        publish_table(make_prices(spark, (0, "A", 1.0)), table)
    assert read_table(spark, table).count() == 3


def add_prices(stored, changes):
    totals = (
        stored.unionByName(changes)
        .groupBy("dt", "papel")
        .agg(F.sum("price").alias("price"))
    )
    return totals.where("price <> 0")


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    first_batch = make_prices(spark, (0, "A", 1.0), (1, "A", 2.0), (2, "A", 3.0))
    totals = MergedTable(spark, str(tmp_path / "totals"), first_batch.schema, "dt")
    totals.merge("first", first_batch, add_prices)
    mtimes_before = get_file_mtimes(tmp_path / "totals" / "dt=2024-01-01")
    for _ in range(2):
        totals.merge(
            "second", make_prices(spark, (1, "A", 5.0), (2, "A", -3.0)), add_prices
        )
    assert_same_rows(totals.read(), [(day(0), "A", 1.0), (day(1), "A", 7.0)])
    assert get_file_mtimes(tmp_path / "totals" / "dt=2024-01-01") == mtimes_before


@pytest.mark.parametrize(
    ("step", "calls"),
    [
        ("write_text", 0),
        ("write_text", 2),
        ("move_to", 0),
        ("move_to", 1),
        ("move_to", 2),
    ],
)
def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, step, calls
):
    first_batch = make_prices(spark, (0, "A", 1.0), (0, "B", 4.0))
    second_batch = make_prices(spark, (0, "A", 2.0))
    totals = MergedTable(
        spark, str(tmp_path / "totals"), first_batch.schema, "dt", "papel"
    )
    totals.merge("first", first_batch, add_prices)
    allowed_calls = iter([getattr(StoragePath, step)] * calls)

    def inject_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            StoragePath, step, lambda *args: next(allowed_calls, inject_failure)(*args)
        )
        totals.merge("second", second_batch, add_prices)
    totals.merge("second", second_batch, add_prices)
    assert_same_rows(totals.read(), [(day(0), "A", 3.0), (day(0), "B", 4.0)])
    assert len(get_file_mtimes(tmp_path)) == 2, "each row is written once"


def test_rejects_overlapping_paths(spark):
    validate_no_path_overlap(spark, "/data/raw", "/data/raw_rejected")
    for overlapping_path in ("/data/raw/", "file:/data/raw/refined", "/data"):
        with pytest.raises(ValueError, match="separate folders"):
            validate_no_path_overlap(spark, "/data/raw", overlapping_path)


def test_intermediate_results_use_checkpoint_folder(spark):
    assert materialize(spark.range(3)).count() == 3
    folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert folder in spark.sparkContext.getCheckpointDir()
    assert folder in Workspace(spark).folder("output")


def test_cluster_requires_explicit_checkpoint_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_corrupt_feed_leaves_published_price_bars_readable(
    spark, database, sample_dir, tmp_path
):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "bars")
    write_parquet_file(
        feed_dir / "a.parquet", "price_bars", read_rows(sample_dir, "price_bars")
    )
    bars_table = run_price_bars(spark, str(feed_dir), database, output_dir)
    mtimes_before = get_file_mtimes(output_dir)
    n_rows = read_table(spark, bars_table).count()
    # Add a deliberately corrupt Parquet file.
    (feed_dir / "b.parquet").write_text("not Parquet at all")
    with pytest.raises(Py4JJavaError):
        run_price_bars(spark, str(feed_dir), database, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before
    assert read_table(spark, bars_table).count() == n_rows > 0
