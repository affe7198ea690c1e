"""Tests for the refine job's scan counts and its handling of edge-case rows and files."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from cotalake.jobs.refine import RefinedTables, update_refined
from tests.builders import get_file_mtimes, make_snapshot, write_parquet_file
from tests.comparing import assert_refined_from
from tests.metrics import recorded_scans


def land(raw_dir, file_stem, rows, written_at) -> list[dict]:
    """Write one day's rows to a raw Parquet file with mtime ``written_at`` and return the rows."""
    path = raw_dir / f"dt={rows[0]['dt']}" / f"{file_stem}.parquet"
    os.utime(
        write_parquet_file(path, "fund_snapshots", rows, without=["dt"]),
        (written_at, written_at),
    )
    return rows


def make_edge_case_rows(dt) -> list[dict]:
    invalid_rows = [make_snapshot(dt, None), make_snapshot(dt, "A", segmento=None)]
    return [
        *invalid_rows,
        make_snapshot(dt, "", None, ""),
        make_snapshot(dt, "A"),
        make_snapshot(dt, "A"),
    ]


def test_update_scans_existing_partition_files_twice(spark, database, tmp_path):
    raw_dir = tmp_path / "raw"
    tables = RefinedTables(database, str(tmp_path / "refined"))
    rows = land(
        raw_dir,
        "first",
        [make_snapshot(0, f"F{n}") for n in range(500)],
        written_at=1e9,
    )
    update_refined(spark, str(raw_dir), tables)
    mtimes_before = get_file_mtimes(tables.detail.folder)
    rows += land(raw_dir, "second", make_edge_case_rows(0), written_at=1e9 + 60)
    with recorded_scans(spark) as scan_row_counts:
        update_refined(spark, str(raw_dir), tables)

    # Expected scans: existing detail, new summary, and the raw partition twice (count and aggregate).
    assert sorted(n for n in scan_row_counts if n >= 500) == [500, 502, 505, 505]
    assert mtimes_before.items() < get_file_mtimes(tables.detail.folder).items()
    assert_refined_from(spark, tables, rows, tmp_path)


def test_new_file_with_old_mtime_is_appended_once(spark, database, tmp_path):
    raw_dir = tmp_path / "raw"
    tables = RefinedTables(database, str(tmp_path / "refined"))
    rows = land(raw_dir, "first", make_edge_case_rows(0), written_at=1e9)
    update_refined(spark, str(raw_dir), tables)
    mtimes_before = get_file_mtimes(tables.detail.folder)
    rows += land(raw_dir, "copied", make_edge_case_rows(0), written_at=1e8)
    rows += land(raw_dir, "unusable", [make_snapshot(1, None)], written_at=1e9)
    update_refined(spark, str(raw_dir), tables)
    assert mtimes_before.items() < get_file_mtimes(tables.detail.folder).items()
    assert_refined_from(spark, tables, rows, tmp_path)


def test_update_accepts_new_files_with_type_drift(spark, database, tmp_path):
    raw_dir = tmp_path / "raw"
    tables = RefinedTables(database, str(tmp_path / "refined"))
    rows = land(raw_dir, "first", make_edge_case_rows(0), written_at=1e9)
    update_refined(spark, str(raw_dir), tables)
    for day_offsets in ([1], [0, 2]):
        for day_offset in day_offsets:
            rows.append(row := make_snapshot(day_offset, qtd_de_imoveis=12))
            partition_dir = raw_dir / f"dt={row['dt']}"
            partition_dir.mkdir(exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist([row]).drop_columns("dt"),
                partition_dir / "whole.parquet",
            )
        update_refined(spark, str(raw_dir), tables)
    assert_refined_from(spark, tables, rows, tmp_path)
