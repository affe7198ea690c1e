"""Tests for the jobs that ingest and refine raw history: outputs, reports, reruns and restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cotalake.analytics.sketches import estimate_active_tickers
from cotalake.jobs.current_funds import read_current_funds, upsert_funds
from cotalake.jobs.ingest import run_ingest
from cotalake.plans.refined import MERGED_INDICATORS_SQL
from cotalake.sources.catalog import read_table
from cotalake.sources.reports import RejectedInputError
from tests.builders import (
    day,
    make_dataframe,
    make_fund_page,
    page,
    make_snapshot,
    write_parquet_file,
)
from tests.comparing import assert_same_rows


def test_ingest_with_fail_on_rejects_writes_no_raw_data_on_invalid_page(
    spark, tmp_path
):
    pages_path = write_parquet_file(
        tmp_path / "pages.parquet", "fund_pages", [make_fund_page(1, "A"), page(2, "")]
    )
    with pytest.raises(RejectedInputError, match="no_table"):
        run_ingest(spark, pages_path, str(tmp_path / "raw"), fail_on_rejects=True)
    assert not (tmp_path / "raw").exists()


def test_upsert_of_late_or_replayed_batch_does_not_overwrite_newer_rows(
    spark, tmp_path
):
    newer_batch = [make_snapshot(5, "A", None)]
    older_batch = [make_snapshot(1, "A", 9.0), make_snapshot(1, "B", 7.0)]
    for batch in (newer_batch, older_batch, older_batch):
        upsert_funds(
            make_dataframe(spark, "fund_snapshots", batch), str(tmp_path / "funds")
        )
    funds_df = read_current_funds(spark, str(tmp_path / "funds"))
    expected = [("A", day(5), None, day(1)), ("B", day(1), 7.0, day(1))]
    assert_same_rows(funds_df.select("papel", "dt", "cotacao", "first_dt"), expected)
