"""Builders for input test data. All tickers, pages, URLs and buckets are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cotalake.plans.inputs import TABLE_SCHEMAS, table_path
from cotalake.schemas import FUNDS, STOCKS

FUND_CELLS = (
    "AAAA11",
    "Logística",
    "1.234,56",
    "8,50%",
    "9,10%",
    "0,95",
    "1.500.000.000",
    "2.300.000",
    "12",
    "4.100,25",
    "310,40",
    "7,57%",
    "3,20%",
)
STOCK_CELLS = (
    "BBBB3",
    *("7,50%" if name in STOCKS.percents else "2,50" for name in STOCKS.measures),
)


def day(number: int) -> date:
    """Return the date ``number`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_snapshot(dt, papel="AAAA11", cotacao=10.0, segmento="S", **overrides) -> dict:
    """Build a raw row ingested on its partition date. ``dt`` is a day offset or partition value."""
    dt = str(day(dt)) if isinstance(dt, int) else dt
    metadata = {
        "data_ingestao": dt or "",
        "timestamp_ingestao": f"{dt} 21:00:00",
        "fonte": "test",
    }
    return (
        {"papel": papel, "segmento": segmento, "cotacao": cotacao, "dt": dt}
        | metadata
        | overrides
    )


def make_fund_cells(papel="AAAA11", **overrides) -> list[str]:
    return list(
        (dict(zip(FUNDS.columns, FUND_CELLS)) | {"papel": papel} | overrides).values()
    )


def make_html_row(cells, tag="td") -> str:
    return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"


def make_html_table(rows, listing=FUNDS, table_id=None, headers=None) -> str:
    """Build an HTML listing table. Each row is a list of cell values or a raw HTML string."""
    body = "".join(row if isinstance(row, str) else make_html_row(row) for row in rows)
    header = make_html_row(headers or listing.headers, "th")
    return f'<table id="{table_id or listing.table_id}">{header}{body}</table>'


def page(page_id, html, url="list-a", at="2024-01-05 12:00:00", status=200) -> dict:
    return {
        "page_id": page_id,
        "url": url,
        "fetched_at": parse_utc(at),
        "http_status": status,
        "html": html,
    }


def make_fund_page(page_id, tickers, **kwargs) -> dict:
    return page(
        page_id,
        make_html_table([make_fund_cells(ticker) for ticker in tickers]),
        **kwargs,
    )


def make_record(listing, file_id, line_no, on=0, **overrides) -> dict:
    cells = FUND_CELLS if listing is FUNDS else STOCK_CELLS
    metadata = {"file_id": file_id, "line_no": line_no, "listed_on": day(on)}
    return metadata | dict(zip(listing.columns, cells)) | overrides


def payload(*s3_objects) -> str:
    """Build an S3 event notification payload from ``(bucket, key)`` pairs."""
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}
        for bucket, key in s3_objects
    ]
    return json.dumps({"Records": records})


def make_notification(
    notification_id, body, offset_seconds=0.0, base_time="2024-01-31 23:50:00"
) -> dict:
    received_at = parse_utc(base_time) + timedelta(seconds=offset_seconds)
    return {
        "notification_id": notification_id,
        "received_at": received_at,
        "payload": body,
    }


def make_arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark, table_name: str, rows):
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_parquet_file(path: Path, table_name: str, rows, without=()) -> str:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows).drop_columns(list(without)), path)
    return str(path)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to a directory. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet_file(
            Path(table_path(str(folder), table_name)),
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def get_file_mtimes(folder) -> dict[str, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }
