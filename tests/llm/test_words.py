"""Tests that vectorized word operations match pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cotalake.llm import batches
from cotalake.llm.arrays import slice_by_weight, deduplicate_segments
from cotalake.llm.inputs import get_document_texts
from cotalake.llm.words import (
    split_alphanumeric_words,
    split_lowercase_words,
    split_words_with_terminators,
)
from tests.llm.corpus import make_documents, words_of

TEXTS = st.lists(
    st.text("aAbé語\x00\x1c\xa0 \t\n\x0b", max_size=40), min_size=1, max_size=6
)


def decode_words(words):
    decoded = [
        bytes(words.data[offset : offset + n]).decode()
        for offset, n in zip(words.starts, words.lengths)
    ]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_lowercase_words(pa.array(["skipped", *texts])[1:])
    assert decode_words(words) == list(map(words_of, texts))
    all_words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


@given(TEXTS)
def test_each_text_ends_with_one_empty_terminator(texts):
    words, bounds = split_words_with_terminators(pa.array(texts))
    actual = [words[start:end].to_pylist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [[*re.findall(r"[^\x20\x09-\x0D]+", text), ""] for text in texts]


@given(TEXTS, st.integers(1, 5))
def test_distinct_shingle_counts_match_reference(texts, width):
    _, bounds = deduplicate_segments(
        *split_lowercase_words(pa.array(texts)).shingles(width)
    )
    expected = [
        len(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            - {()}
        )
        for words in map(words_of, texts)
    ]
    assert np.diff(bounds).tolist() == expected


def test_alphanumeric_split_ignores_case_and_punctuation():
    texts = pa.array(["“ÉTÉ”—c'est 2024!", "", "..."])
    assert decode_words(split_alphanumeric_words(texts)) == [
        ["été", "c", "est", "2024"],
        [],
        [],
    ]


def test_oversized_element_gets_its_own_slice():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in slice_by_weight(np.array([2, 3, 9, 1, 1]), 5)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5)]


def test_deduplicates_documents_by_id(spark):
    documents_df = make_documents(
        spark, [(1, "a"), (1, "b"), (2, None), (2, None), (None, "c")]
    )
    assert sorted(map(tuple, get_document_texts(documents_df).collect())) == [
        (1, "b"),
        (2, ""),
    ]


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    documents_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert get_document_texts(documents_df).toArrow()["text"].to_pylist() == [
        "a\ufffdb"
    ]


def test_sums_arrays_across_task_groups(spark, monkeypatch):
    monkeypatch.setattr(batches, "SUM_FAN_IN", 2)
    matrix = np.arange(5000.0).reshape(50, 100)
    total = batches.sum_arrays(
        spark.range(10, numPartitions=5),
        lambda batch_iter: (
            row_id * matrix
            for batch in batch_iter
            for row_id in batch["id"].to_pylist()
        ),
        matrix.shape,
    )
    assert np.array_equal(total, 45 * matrix)
