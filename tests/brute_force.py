"""Naive pure-Python reference implementations for results that cannot be expressed in SQL.

They rely on the standard library's HTML, CSV, JSON and URL parsers, which cotalake does not use.
"""

import csv
import io
import json
import math
import re
from collections import defaultdict
from datetime import date
from html.parser import HTMLParser
from urllib.parse import unquote_plus
from xml.etree.ElementTree import Element, SubElement

from cotalake.schemas import FUNDS, LISTINGS


def number(text, delete=".%"):
    if text is None:
        return None
    normalized = (
        "".join(char for char in text if char not in delete).replace(",", ".").strip()
    )
    try:
        value = float(normalized)
    except ValueError:
        return None
    return (
        value
        if math.isfinite(value) and normalized.isascii() and "_" not in normalized
        else None
    )


def present(text):
    return None if text in ("", "NA", "N/A") else text


def real_day(text):
    try:
        parsed = date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed if str(parsed) == text else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("document")]

    def handle_starttag(self, tag, attrs):
        self.path.append(SubElement(self.path[-1], tag, {k: v or "" for k, v in attrs}))

    def handle_endtag(self, tag):
        if tag in (element.tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "text").text = data


def _parse_cell(td):
    return "".join(td.itertext()).strip(), " ".join(td.get("class", "").split())


def parse_table_rows(html, table_id):
    """Return the ``(text, classes)`` cells of each data row, or None if the table is missing."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    for table in builder.path[0].iter("table"):
        if table.get("id") == table_id:
            rows = [list(row.iter("td")) for row in list(table.iter("tr"))[1:]]
            return [list(map(_parse_cell, row)) for row in rows if row]
    return None


def audit_page(page, listing):
    """Return the visible cell text of each row and the page's layout validation status."""
    rows = parse_table_rows(page["html"], listing.table_id)
    if rows is None:
        return [], "no_table"
    texts = [
        [text for text, css in row if listing.hidden_class not in css.split()]
        for row in rows
    ]
    return texts, (
        "bad_width" if texts and max(map(len, texts)) != len(listing.columns) else "ok"
    )


def is_http_error(page):
    return 400 <= page["http_status"] <= 599


def pad_cells(cells, listing):
    return [*cells, *[None] * (len(listing.columns) - len(cells))]


def expected_scraped_rows(pages, listing):
    rows = []
    for page in pages:
        texts, status = audit_page(page, listing)
        if status == "ok":
            rows += [
                (page["page_id"], n, *pad_cells(row, listing))
                for n, row in enumerate(texts, 1)
            ]
    return rows


def expected_ingested_rows(pages):
    """Return the expected raw rows, each prefixed with its URL and row number."""
    latest_pages = {}
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        if not is_http_error(page) and audit_page(page, FUNDS)[1] == "ok":
            latest_pages[page["url"], page["fetched_at"].date()] = page
    rows = []
    for (url, day), page in latest_pages.items():
        metadata = (
            str(day),
            f"{page['fetched_at']:%Y-%m-%d %H:%M:%S}",
            "listing_site",
            str(day),
        )
        for _, row_no, ticker, sector, *measures in expected_scraped_rows(
            [page], FUNDS
        ):
            rows.append(
                (url, row_no, ticker, sector, *map(number, measures), *metadata)
            )
    return rows


def clean_record(cells, listing):
    """Return a record's parsed values keyed by column, or None if any cell is malformed."""
    values = dict(zip(listing.columns, map(present, cells)))
    for name in listing.measures:
        if values[name] is None:
            continue
        is_percent = name in listing.percents
        chars_to_remove = (
            "." if not is_percent else ".%" if listing.grouped_percents else "%"
        )
        value = number(values[name], chars_to_remove)
        if value is None or (name in listing.counts and value % 1):
            return None
        values[name] = value / 100 if is_percent else value
    return values


def audit_file(file):
    """Return a CSV file's records, excluding the header, and its validation status."""
    text = (file["csv_text"] or "").removeprefix("\ufeff")
    records = [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]
    listing = LISTINGS.get(file["kind"])
    if not records:
        return [], "empty"
    if not listing or tuple(name.lower() for name in records[0]) != listing.columns:
        return [], "bad_header"
    if text.count('"') % 2:
        return [], "open_quote"
    if max(map(len, records)) > len(listing.columns):
        return [], "too_wide"
    return records[1:], "ok"


def parse_notification(notification):
    """Return the last record's bucket and a ``(bucket, key)`` pair for each Parquet file."""
    try:
        records = json.loads(notification["payload"])["Records"]
        files = [(r["s3"]["bucket"]["name"], r["s3"]["object"]["key"]) for r in records]
    except (TypeError, KeyError, ValueError):
        return None, []
    if not files or not all(isinstance(part, str) for file in files for part in file):
        return None, []
    decoded = [(bucket, unquote_plus(key)) for bucket, key in files]
    return files[-1][0], [file for file in decoded if file[1].endswith(".parquet")]


def expected_manifests(notifications):
    rows = []
    for notification in notifications:
        bucket, files = parse_notification(notification)
        if files:
            keys = ",".join(key for _, key in files)
            rows.append((notification["notification_id"], bucket, keys, len(files)))
    return rows


def expected_file_registry(notifications):
    times_by_file = defaultdict(list)
    for notification in notifications:
        for file in set(parse_notification(notification)[1]):
            times_by_file[file].append(notification["received_at"])
    return [
        (*file, min(times), max(times), len(times))
        for file, times in times_by_file.items()
    ]


def expected_bursts(notifications):
    bursts = defaultdict(list)
    for notification in sorted(notifications, key=lambda row: row["received_at"]):
        (bucket, files), received_at = (
            parse_notification(notification),
            notification["received_at"],
        )
        if not files:
            continue
        if (
            not bursts[bucket]
            or (received_at - bursts[bucket][-1][1]).total_seconds() > 300
        ):
            bursts[bucket].append((received_at, received_at, 0, 0))
        start, _, n_notifications, n_files = bursts[bucket].pop()
        bursts[bucket].append(
            (start, received_at, n_notifications + 1, n_files + len(files))
        )
    return [
        (bucket, *burst) for bucket, intervals in bursts.items() for burst in intervals
    ]


def parse_key_date(key):
    date_match = re.search(r"(?:^|/)dt=([^/]*)", key)
    return date_match and real_day(date_match[1])
