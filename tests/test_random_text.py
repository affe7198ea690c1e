"""Fuzz tests comparing Spark-native parsing with the Python standard library.

All inputs are synthetic, and most are deliberately malformed.
"""

import csv
import io
import random
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cotalake.functions.dates import parse_day, parse_utc_time
from cotalake.operators.listing_files import validate_files, extract_file_records
from cotalake.operators.notifications import MANIFEST_COLUMNS, filter_file_notifications
from cotalake.schemas import FUNDS
from tests import brute_force
from tests.builders import make_dataframe, make_notification, payload
from tests.comparing import assert_same_rows


@pytest.fixture
def draw():
    return random.Random(11)


def mutated_text(rng, text, tokens):
    """Return ``text`` with up to three random insertions, replacements or deletions."""
    characters = list(text)
    for _ in range(rng.randint(0, 3)):
        pos = rng.randrange(len(characters) + 1)
        characters[pos : pos + rng.randint(0, 1)] = rng.choices(
            tokens, k=rng.randint(0, 1)
        )
    return "".join(characters)


def real_time(text):
    try:
        parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if str(parsed) == text else None


@pytest.mark.parametrize(
    ("sound", "native", "in_python"),
    [
        ("2024-02-29", parse_day, brute_force.real_day),
        ("2024-02-29 23:59:50", parse_utc_time, real_time),
    ],
)
def test_date_and_timestamp_parsing_matches_reference(
    spark, draw, sound, native, in_python
):
    texts = [mutated_text(draw, sound, "0123456789-+ T:.Z\n") for _ in range(5000)]
    parsed_df = spark.createDataFrame(pa.table({"text": texts})).select(
        "text", native(F.col("text"))
    )
    assert_same_rows(parsed_df, [(text, in_python(text)) for text in texts])


def test_payload_parsing_and_key_decoding_match_reference(spark, draw):
    escapes = [
        f"%{byte}" for byte in "C3 A3 E2 82 F0 9F ED A0 80 F4 90 E0 C0 25 2B ff".split()
    ]
    escapes += ["%", "%2", "+", "é", "$1", "\\"]
    valid_payload = payload(("a", "x.parquet"), ("b", "y.parquet"))
    payloads = [
        payload(("a", "".join(draw.choices(escapes, k=5)) + ".parquet"))
        for _ in range(3000)
    ]
    payloads += [
        mutated_text(draw, valid_payload, [*'{}[]",: 1\\\n/', "null"])
        for _ in range(10_000)
    ]
    rows = [make_notification(n, text) for n, text in enumerate(payloads)]
    manifests_df = filter_file_notifications(
        make_dataframe(spark, "arrival_notifications", rows)
    ).select(*MANIFEST_COLUMNS)
    assert_same_rows(manifests_df, brute_force.expected_manifests(rows))


def test_complete_and_truncated_csv_parsing_matches_reference(spark, draw):
    tokens = [*'ab,;"\\\n\r \t#', "\r\n", "\ufeff", "\x85", "é", "NA"]

    def make_random_csv():
        field_counts = draw.choices([1, 2, 13, 13, 13, 14], k=3)
        records = [
            ["".join(draw.choices(tokens, k=draw.randint(0, 2))) for _ in range(n)]
            for n in field_counts
        ]
        buffer = io.StringIO(newline="")
        line_ending = draw.choice(["\n", "\r\n", "\n\n"])
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [FUNDS.headers, *records]
        )
        return buffer.getvalue()[: draw.randrange(500)].rstrip("\r")

    files = [
        {"file_id": n, "kind": "fund", "csv_text": make_random_csv()}
        for n in range(1500)
    ]
    expected_audits = [brute_force.audit_file(file) for file in files]
    validated_df = validate_files(make_dataframe(spark, "listing_files", files))
    assert_same_rows(
        validated_df.select("file_id", "status"),
        enumerate(status for _, status in expected_audits),
    )
    assert_same_rows(
        extract_file_records(validated_df, FUNDS),
        [
            (
                file_id,
                line_no,
                *map(brute_force.present, brute_force.pad_cells(fields, FUNDS)),
            )
            for file_id, (records, _) in enumerate(expected_audits)
            for line_no, fields in enumerate(records, 1)
        ],
    )
