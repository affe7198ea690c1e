"""Test that the license scan matches a substring search for the license notices."""

import re

import pytest

from cotalake.llm import licenses, queries
from cotalake.llm.license_notices import NOTICES
from cotalake.llm.licenses import LshConfig, scan_licenses
from tests.llm.corpus import (
    make_documents,
    generate_words,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

TEMPLATE_SCHEMA = "license string, text string"


def matches(df):
    return sorted(
        (row.doc_id, row.license, round(row.containment, 3)) for row in df.collect()
    )


def normalize_text(text):
    return " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "


def test_query_matches_substring_search(spark, larger_dir):
    texts = (
        queries.read_table(spark, larger_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, name, 1.0)
        for doc_id, text in ((doc_id, normalize_text(text)) for doc_id, text in texts)
        for name, notice in NOTICES
        if normalize_text(notice) in text
    }
    result_df = queries.license_scan(spark, larger_dir)
    assert len(expected) > 20 and matches(result_df) == sorted(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_each_notice_matches_only_its_own_license_at_every_offset(spark):
    cases = [
        (name, notice, offset)
        for name, notice in NOTICES
        for offset in range(LshConfig().stride)
    ]
    texts = {
        doc_id: f"{generate_text(offset, doc_id)} {notice.upper()}\n{generate_text(doc_id % 3 * 7, -doc_id)}"
        for doc_id, (_, notice, offset) in enumerate(cases)
    }
    expected = [(doc_id, name, 1.0) for doc_id, (name, _, _) in enumerate(cases)]
    assert matches(scan_licenses(make_documents(spark, texts))) == expected


@pytest.mark.parametrize(
    "banding", [LshConfig(), LshConfig(window=12, stride=4, rows=2)]
)
def test_containment_is_exact_and_local(spark, monkeypatch, banding):
    monkeypatch.setattr(licenses, "MAX_INDEX_ROWS", 300)
    words = generate_words(42, seed=5)
    rows = [
        ("Made-Up", " ".join(words)),
        ("Other", generate_text(20, 6)),
        (None, "a b c"),
        ("Short", "a"),
    ]
    templates_df = with_conflicting_columns(
        spark.createDataFrame([*rows, *rows], TEMPLATE_SCHEMA)
    )
    texts = {
        1: " ".join([*words[:20], "changed", *words[21:]]),
        2: " ".join(words[:34]),
        3: " ".join(words[:33]),
        4: " ".join([*words[:21], generate_text(300, seed=7), *words[21:]]),
        5: "a b c",
    }
    result_df = scan_licenses(
        make_documents(spark, texts), templates_df, banding=banding
    )
    assert matches(result_df) == [(1, "Made-Up", 37 / 40), (2, "Made-Up", 32 / 40)]


def test_band_count_meets_miss_probability_bound():
    lsh_config = LshConfig(rows=2, miss_probability=1e-3)
    assert lsh_config.least_similarity(1, 0.8) == 1 / 8
    assert lsh_config.least_similarity(40, 0.6) == 2 / 9
    n_bands = lsh_config.bands_for(0.25)
    assert (1 - 0.25**2) ** n_bands <= 1e-3 < (1 - 0.25**2) ** (n_bands - 1)


def test_handles_edge_case_rows(spark, odd_documents, odd_texts):
    notice_text = (
        "All rights reserved. Released under the MIT License. All rights reserved."
    )
    extra_df = make_documents(
        spark,
        [
            (20, f"{odd_texts[7]} {notice_text}"),
            (21, notice_text),
            (21, notice_text),
            (None, notice_text),
        ],
    )
    result_df = scan_licenses(odd_documents.union(with_conflicting_columns(extra_df)))
    license_names = ("LicenseRef-All-Rights-Reserved", "MIT")
    assert matches(result_df) == [
        (doc_id, name, 1.0) for doc_id in (20, 21) for name in license_names
    ]


def test_handles_empty_input(spark, no_documents):
    assert scan_licenses(no_documents).count() == 0
    empty_templates_df = spark.createDataFrame([], TEMPLATE_SCHEMA)
    assert (
        scan_licenses(
            make_documents(spark, {1: "All rights reserved"}), empty_templates_df
        ).count()
        == 0
    )
