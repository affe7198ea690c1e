"""Tests that WARC archives round-trip and report corruption without losing valid records."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from cotalake.llm import queries, warc
from cotalake.llm.warc_records import encode_record, read_records
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def member(payload):
    return encode_record(
        "<urn:test:1>", "http://example.org/", "2024-01-01T00:00:00Z", payload
    )


def make_corrupted_record(old, new):
    """Return a deliberately corrupted WARC record inside a valid gzip member."""
    return gzip.compress(gzip.decompress(member(b"middle")).replace(old, new, 1))


def read_statuses_and_payloads(data):
    return [
        (record.status, record.payload) for record in read_records(io.BytesIO(data))
    ]


def test_record_like_payloads_do_not_break_framing():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        member(b"inner"),
        random.Random(0).randbytes(10**6),
    ]
    members = list(map(member, payloads))
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.status, record.payload) for record in records] == [
        ("ok", p) for p in payloads
    ]
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(4)
    ]


# Synthetic corrupted records and their expected payloads, keyed by expected status.
CORRUPTION_CASES = {
    "bad_block_digest": (make_corrupted_record(b"middle", b"muddle"), b"muddle"),
    "bad_payload_digest": (
        make_corrupted_record(b"Payload-Digest: sha256:", b"Payload-Digest: sha256:0"),
        b"middle",
    ),
    "unknown_digest": (make_corrupted_record(b"sha256", b"other"), b"middle"),
    "bad_length": (
        make_corrupted_record(b"Content-Length: ", b"Content-Length: 9999999999"),
        None,
    ),
    "bad_header": (make_corrupted_record(b"WARC/1.1", b"HTML"), None),
    "bad_gzip": (member(b"middle")[:-8] + bytes(8), None),
}


@pytest.mark.parametrize("status", CORRUPTION_CASES)
def test_reader_continues_after_corrupted_record(status):
    corrupted_record, payload = CORRUPTION_CASES[status]
    actual = read_statuses_and_payloads(
        member(b"first") + corrupted_record + member(b"last")
    )
    assert actual == [("ok", b"first"), (status, payload), ("ok", b"last")]


def test_truncated_file_preserves_earlier_records():
    truncated = member(b"first") + member(b"last")[:-20]
    assert read_statuses_and_payloads(truncated) == [
        ("ok", b"first"),
        ("truncated", None),
    ]
    assert read_statuses_and_payloads(b"") == []


def test_lists_and_reads_third_party_archives(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://example.org/a\r\n"
        b"WARC-Block-Digest: SHA-1:%s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n" % digest
    )
    folder = tmp_path / "crawl 100%"
    folder.mkdir()
    (folder / "whole.warc.gz").write_bytes(gzip.compress(2 * record))
    (folder / "notes.txt").write_text("no archive")
    actual = warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()
    expected = 2 * [("ok", "http://example.org/a", b"body")]
    assert [(row.status, row.url, row.payload) for row in actual] == expected


def test_edge_case_pages_round_trip(spark, tmp_path):
    threshold_text = "é" * 50
    long_text = generate_text(400_000, seed=0)
    pages = {
        9: threshold_text,
        -3: threshold_text,
        4: threshold_text,
        5: "x" * 99,
        6: "x" * 99,
        7: None,
        8: "",
        1: long_text,
        2: long_text,
    }
    rows = [
        (n, [None, "http://a/\r\nWARC-Type: é"][n % 2], html)
        for n, html in pages.items()
    ]
    pages_df = spark.createDataFrame(
        [*rows, rows[1], (None, None, threshold_text)], PAGE_SCHEMA
    )
    with_conflicting_columns(pages_df).write.parquet(str(tmp_path / "pages.parquet"))
    actual = collect_by_id(queries.warc_round_trip(spark, str(tmp_path)), "page_id")
    assert actual.keys() == pages.keys()
    for page_id, html in pages.items():
        payload = (html or "").encode()
        original_id = {9: -3, 4: -3, 2: 1}.get(page_id)
        record_type = "revisit" if original_id else "response"
        assert actual[page_id][1:] == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
            "ok",
        )


def test_archives_are_standard_gzip_files_of_bounded_size(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", generate_text(200, n)) for n in range(30)], PAGE_SCHEMA
    )
    manifest = warc.write_archives(
        pages_df.coalesce(1), str(tmp_path), archive_bytes=4000
    ).collect()
    files = sorted(tmp_path.glob("*.warc.gz"))
    assert len(files) == len(manifest) > 3 and all(
        file.stat().st_size < 6000 for file in files
    )
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files)
        == 30
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_empty_table_produces_no_digests(spark, tmp_path):
    archives = warc.write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path)
    )
    assert warc.compute_payload_digests(warc.read_archives(archives)).count() == 0
