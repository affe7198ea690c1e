"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_texts():
    """Return the edge-case texts in ``odd_documents``, keyed by document ID."""
    return {
        -5: generate_text(40, seed=1),
        1: None,
        2: "",
        3: " \t\r\n\x0b\x0c",
        4: "One",
        5: "Ünï code 語 \x00 é İ ΣΑΣ <|endoftext|>",
        6: generate_text(40, seed=1),
        7: generate_text(250_000, seed=2),
        8: "x" * 100_000,
        2**40: generate_text(60, seed=3),
    }


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts, tmp_path_factory):
    """Return a DataFrame of edge-case documents.

    Covers null, blank, identical and very long texts, duplicate rows, a null ID and conflicting
    column names.
    """
    rows = [
        (doc_id, text, None, [None, "a"][doc_id % 2], None)
        for doc_id, text in odd_texts.items()
    ]
    rows += [rows[1], rows[-1], (None, generate_text(30, seed=4), "en", "a", 1)]
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    documents_df.coalesce(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("doc_id = 99")
