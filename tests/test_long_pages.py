"""Large listings are parsed in full with low peak memory. All pages are synthetic."""

import tracemalloc

import pytest

from cotalake.functions import html_tables
from cotalake.plans import history, listing_steps, listings
from cotalake.schemas import FUNDS, STOCKS
from tests.builders import FUND_CELLS, STOCK_CELLS, make_html_table, page, write_tables

TICKERS = [f"T{n:04}" for n in range(4_000)]

# Decoding a non-ASCII page temporarily uses twice its size in memory.
MAX_BYTES_PER_BYTE = 3


def make_long_listing_html(cells=FUND_CELLS, listing=FUNDS) -> str:
    return make_html_table([[ticker, *cells[1:]] for ticker in TICKERS], listing)


@pytest.fixture
def bytes_per_byte(monkeypatch, tmp_path):
    """Return a callable reporting the parser's highest ratio of peak Python memory to batch size."""
    log_path = tmp_path / "peaks.txt"
    read_pages = html_tables._read_pages

    def traced_read_pages(pages, *args):
        # Warm up: a worker's first conversion imports modules, which should not be measured.
        read_pages(pages[:0], *args)
        tracemalloc.start()
        try:
            parsed = read_pages(pages, *args)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        with log_path.open("a") as file:
            file.write(f"{peak_bytes / pages.nbytes}\n")
        return parsed

    monkeypatch.setattr(html_tables, "_read_pages", traced_read_pages)
    return lambda: max(map(float, log_path.read_text().split()))


@pytest.mark.parametrize("layout", ["{}", "<table><tr><td>{}</td></tr></table>"])
def test_layout_audit_counts_large_listing_within_memory_limit(
    spark, tmp_path, bytes_per_byte, layout
):
    data_dir = write_tables(
        tmp_path, fund_pages=[page(1, layout.format(make_long_listing_html()))]
    )
    audit_df = listing_steps.fund_page_layouts(spark, data_dir)
    assert audit_df.collect() == [(1, len(TICKERS), 13, "ok")]
    assert bytes_per_byte() < MAX_BYTES_PER_BYTE


def test_exports_large_listings_to_spreadsheets_within_memory_limit(
    spark, tmp_path, bytes_per_byte
):
    fund_pages = [page(1, make_long_listing_html())]
    stock_pages = [page(1, make_long_listing_html(STOCK_CELLS, STOCKS))]
    data_dir = write_tables(tmp_path, fund_pages=fund_pages, stock_pages=stock_pages)
    result_df = listings.listing_pages_to_spreadsheets(spark, data_dir).select(
        "kind", "row_no", "papel"
    )
    assert sorted(result_df.collect()) == [
        (kind, n, ticker)
        for kind in ("fund", "stock")
        for n, ticker in enumerate(TICKERS, 1)
    ]
    assert bytes_per_byte() < MAX_BYTES_PER_BYTE


def test_named_rows_of_large_listing_keep_their_page_id(
    spark, tmp_path, bytes_per_byte
):
    short_html = make_html_table([FUND_CELLS])
    bodies = [
        short_html,
        None,
        make_long_listing_html(),
        make_html_table([]),
        short_html,
    ]
    data_dir = write_tables(
        tmp_path, fund_pages=[page(n, html) for n, html in enumerate(bodies)]
    )
    assert sorted(listing_steps.named_fund_rows(spark, data_dir).collect()) == [
        (0, "ok", 1, *FUND_CELLS),
        *((2, "ok", n, ticker, *FUND_CELLS[1:]) for n, ticker in enumerate(TICKERS, 1)),
        (4, "ok", 1, *FUND_CELLS),
    ]
    assert bytes_per_byte() < MAX_BYTES_PER_BYTE


def test_ingests_large_truncated_listing_within_memory_limit(
    spark, tmp_path, bytes_per_byte
):
    truncated_page = page(
        1, make_long_listing_html().removesuffix("</td></tr></table>")
    )
    snapshots_df = history.ingest_fund_snapshots(
        spark, write_tables(tmp_path, fund_pages=[truncated_page])
    )
    assert sorted(snapshots_df.select("papel", "vacancia_media").collect()) == [
        (ticker, 3.2) for ticker in TICKERS
    ]
    assert bytes_per_byte() < MAX_BYTES_PER_BYTE
