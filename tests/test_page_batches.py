"""Spark sends pages to the parser in small Arrow batches. All pages are synthetic."""

import pytest

from cotalake.functions import html_tables
from cotalake.operators.pages import extract_html_table
from cotalake.plans.history import ingest_fund_snapshots
from cotalake.plans.listing_steps import fund_page_layouts, named_fund_rows
from cotalake.plans.listings import listing_pages_to_spreadsheets
from cotalake.plans.refined import daily_run_pages_to_indicators
from cotalake.schemas import FUNDS, STOCKS
from tests.builders import (
    STOCK_CELLS,
    make_dataframe,
    make_fund_cells,
    make_html_table,
    page,
    make_snapshot,
    write_tables,
)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

N_PAGES, PAGE_BYTES = 48, 2**18


def make_long_pages(cells, listing=FUNDS) -> list[dict]:
    html = f"<!--{'x' * PAGE_BYTES}-->{make_html_table([cells], listing)}"
    return [page(n, html, url=f"list-{n}") for n in range(N_PAGES)]


@pytest.fixture
def batch_sizes(monkeypatch, settings, tmp_path):
    """Reset the batch limit to Spark's default and yield a callable listing bytes per parsed batch."""
    log_path = tmp_path / "batches.txt"
    read_pages = html_tables._read_pages

    def read_pages_spy(pages, *args):
        with log_path.open("a") as file:
            file.write(f"{pages.nbytes}\n")
        return read_pages(pages, *args)

    monkeypatch.setattr(html_tables, "_read_pages", read_pages_spy)
    with settings({BATCH_BYTES_SETTING: "64MB"}):
        yield lambda: list(map(int, log_path.read_text().split()))


def assert_parsed_once_in_small_batches(
    sizes: list[int], n_pages: int = N_PAGES
) -> None:
    assert sum(sizes) // PAGE_BYTES == n_pages
    assert max(sizes) < 5 * 2**20


def test_daily_run_parses_in_small_batches(spark, tmp_path, batch_sizes):
    tables = {
        "fund_pages": make_long_pages(make_fund_cells()),
        "fund_snapshots": [make_snapshot(0)],
    }
    indicators_df = daily_run_pages_to_indicators(
        spark, write_tables(tmp_path, **tables)
    )
    assert sorted(
        row.cotacao_media_dia for row in indicators_df.collect()
    ) == pytest.approx([10.0, 1234.56])
    assert_parsed_once_in_small_batches(batch_sizes())


@pytest.mark.parametrize(
    ("given", "kept"),
    [("1g", "4194304"), ("67108864b", "4194304"), ("512KB", "512KB"), ("1000", "1000")],
)
def test_batch_limit_is_only_lowered_and_oversized_pages_are_not_truncated(
    spark, settings, given, kept
):
    text = "x" * 5 * 2**20
    pages_df = make_dataframe(
        spark, "fund_pages", [page(1, make_html_table([[text, "end"]]))]
    )
    with settings({BATCH_BYTES_SETTING: given}):
        (row,) = extract_html_table(pages_df, FUNDS.table_id).first().rows
        assert [cell.text for cell in row] == [text, "end"]
        assert spark.conf.get(BATCH_BYTES_SETTING) == kept


def test_layout_audit_parses_in_small_batches(spark, tmp_path, batch_sizes):
    audit_df = fund_page_layouts(
        spark, write_tables(tmp_path, fund_pages=make_long_pages(make_fund_cells()))
    )
    assert sorted(audit_df.collect()) == [(n, 1, 13, "ok") for n in range(N_PAGES)]
    assert_parsed_once_in_small_batches(batch_sizes())


def test_fund_and_stock_scrapers_parse_in_small_batches(spark, tmp_path, batch_sizes):
    fund_pages = make_long_pages(make_fund_cells())
    stock_pages = make_long_pages(STOCK_CELLS, STOCKS)
    data_dir = write_tables(tmp_path, fund_pages=fund_pages, stock_pages=stock_pages)
    rows = (
        listing_pages_to_spreadsheets(spark, data_dir)
        .select("kind", "page_id")
        .collect()
    )
    assert sorted(rows) == [
        (kind, n) for kind in ("fund", "stock") for n in range(N_PAGES)
    ]
    assert_parsed_once_in_small_batches(batch_sizes(), 2 * N_PAGES)


def test_named_fund_rows_parses_in_small_batches(spark, tmp_path, batch_sizes):
    result_df = named_fund_rows(
        spark, write_tables(tmp_path, fund_pages=make_long_pages(make_fund_cells()))
    )
    assert sorted(result_df.collect()) == [
        (n, "ok", 1, *make_fund_cells()) for n in range(N_PAGES)
    ]
    assert_parsed_once_in_small_batches(batch_sizes())


def test_ingestion_parses_in_small_batches(spark, tmp_path, batch_sizes):
    snapshots_df = ingest_fund_snapshots(
        spark, write_tables(tmp_path, fund_pages=make_long_pages(make_fund_cells()))
    )
    assert (
        snapshots_df.select("papel", "cotacao").collect()
        == [("AAAA11", 1234.56)] * N_PAGES
    )
    assert_parsed_once_in_small_batches(batch_sizes())
