"""Tests that token shards round-trip the tokenizer's output exactly."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cotalake.llm import queries, token_shards, tokenizing
from cotalake.llm.task_files import read_manifest
from cotalake.llm.tokenizing import TextEncoder, WordEncoder, create_encoder
from cotalake.llm.wavelet import WaveletMatrix
from tests.llm.corpus import make_documents, generate_text

TEXT_FRAGMENTS = [*"aZé語😀İΣJ7.'s \t\n\x0b\x1c\x85\xa0 ́̌\x00", "<|endoftext|>", "'ll"]


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def expected_digests(tokenizer, rows):
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize(
    ("length", "n_ids"), [(1, 1), (512, 2), (3000, 256), (200_000, 100_000)]
)
def test_wavelet_matrix_queries_match_numpy(length, n_ids):
    rng = np.random.default_rng(length)
    ids = (3 * rng.integers(0, n_ids, length)).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)), ids)
    for token in [1, *ids[:10]]:
        start, end = sorted(rng.integers(0, length + 1, 2))
        assert matrix.count(token, start, end) == np.count_nonzero(
            ids[start:end] == token
        )
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_text_encoder(tokenizer, texts):
    by_word, by_text = (
        encoder_cls(tokenizer, 1).encode(pa.array(texts))
        for encoder_cls in (WordEncoder, TextEncoder)
    )
    assert all(map(np.array_equal, by_word, by_text))


def test_full_word_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_BYTES", 2000)
    encoder = WordEncoder(tokenizer, 1)
    for seed in range(5):
        texts = pa.array([generate_text(300, seed), ""])
        assert np.array_equal(
            encoder.encode(texts)[0], TextEncoder(tokenizer, 1).encode(texts)[0]
        )


def test_whitespace_preserving_tokenizer_uses_text_encoder():
    names = (queries.TOKENIZER_NAME, "byte_bpe_50k.json")
    encoders = [
        create_encoder(Path(tokenizer_file(name)).read_text(), 1) for name in names
    ]
    assert list(map(type, encoders)) == [WordEncoder, TextEncoder]


def test_shard_digests_match_tokenizer_output(spark, larger_dir, tokenizer):
    rows = (
        queries.read_table(spark, larger_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.token_shard_digests(spark, larger_dir).collect()
    assert sorted(actual) == list(expected_digests(tokenizer, rows))


def test_reads_counts_and_searches_across_shards(
    spark, tmp_path, tokenizer, monkeypatch
):
    monkeypatch.setattr(token_shards, "SLICE_BYTES", 3000)
    texts = {7 * i % 60: generate_text(10 * i, i) for i in range(60)}
    token_shards.write_token_shards(
        make_documents(spark, texts), str(tmp_path), tokenizer_file(), 1, 1000
    )
    manifest = read_manifest(spark, str(tmp_path))
    token_stream = [
        (doc_id, offset, token)
        for doc_id in sorted(texts)
        for offset, token in enumerate([*tokenizer.encode(texts[doc_id]).ids, 1])
    ]
    assert (
        manifest.count() > 20
        and manifest.where("n_tokens > 1000 and n_documents > 1").isEmpty()
    )

    stored_bytes = b"".join(
        row.ids
        for row in token_shards.read_documents(manifest).orderBy("start").collect()
    )
    assert np.frombuffer(stored_bytes, "<u4").tolist() == [
        token for _, _, token in token_stream
    ]
    expected_span = [
        (pos, doc_id, token) for pos, (doc_id, _, token) in enumerate(token_stream)
    ][900:3100]
    assert (
        sorted(token_shards.read_span(manifest, 900, 3100).collect()) == expected_span
    )
    target_token = token_stream[500][2]
    occurrences = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(token_stream)
        if token == target_token
    ]
    assert (
        sorted(token_shards.find_token(manifest, target_token).collect()) == occurrences
    )
    counts = dict(
        token_shards.count_tokens(manifest, [1, target_token, 49_000]).collect()
    )
    assert counts == {1: 60, target_token: len(occurrences), 49_000: 0}


def test_edge_case_documents_round_trip(odd_documents, odd_texts, tmp_path, tokenizer):
    rows = [*odd_texts.items(), (1, None), (2**40, odd_texts[2**40])]
    actual = queries.write_and_digest_tokens(odd_documents, str(tmp_path)).collect()
    assert sorted(actual) == list(expected_digests(tokenizer, rows))


def test_empty_table_produces_no_digests(no_documents, tmp_path):
    assert queries.write_and_digest_tokens(no_documents, str(tmp_path)).count() == 0
