"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cotalake.llm.arrays import lengths_to_offsets, slice_by_weight
from cotalake.llm.words import split_words_with_terminators

MAX_MEMO_BYTES = 40 * 2**20
ENCODE_BATCH_BYTES = 2**16
LINE_CHARACTERS = 1024

# Covers a variety of word types, separated by every ASCII whitespace character.
_WHITESPACE_PROBE_TEXT = (
    " It's\tA  test,\nof 1234 naïve\r\nwords... \x0b (so)\x0cthey say. 語 ́x\n\n"
)


class TextEncoder:
    """Tokenizes each text as a whole. Works with any vocabulary."""

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self._tokenizer, self._end_id = tokenizer, end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        encoded_texts = [
            np.array([*encoding.ids, self._end_id], dtype=np.uint32)
            for rows in slice_by_weight(
                pc.binary_length(texts).to_numpy() + 1, ENCODE_BATCH_BYTES
            )
            for encoding in self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
        ]
        return np.concatenate(encoded_texts), np.array(list(map(len, encoded_texts)))


class WordEncoder:
    """Equivalent to :class:`TextEncoder` if no token spans whitespace, and several times faster.

    Each distinct word is tokenized once and cached, with eviction above ``MAX_MEMO_BYTES``.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([""])
        self._ids = pa.array([[end_id]], pa.list_(_token_id_type(tokenizer, end_id)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        if self._words.nbytes + self._ids.nbytes > MAX_MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            older_half = slice(len(self._words) // 2 + 1)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        words, text_offsets = split_words_with_terminators(texts)
        words = words.dictionary_encode()
        cache_indices = self._places(words.dictionary)
        token_ids = self._ids.take(cache_indices).take(words.indices)
        return token_ids.values.to_numpy(), np.diff(
            token_ids.offsets.to_numpy()[text_offsets]
        )

    def _places(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        input_indices = pc.index_in(self._words, value_set=unique_words).fill_null(
            len(unique_words)
        )
        cache_indices = np.full(len(unique_words) + 1, -1)
        cache_indices[input_indices.to_numpy()] = np.arange(len(self._words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = unique_words.take(cache_misses)
        widths = pc.utf8_length(new_words).to_numpy() + 1
        encoded_lines = [
            self._encode_line(new_words[rows], widths[rows])
            for rows in slice_by_weight(widths, LINE_CHARACTERS)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded_lines])
        return cache_indices[:-1]

    def _encode_line(self, words: pa.Array, widths: np.ndarray) -> pa.Array:
        """Encode words as one line, then group the token ids by word using their start offsets."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_starts = np.fromiter(
            chain.from_iterable(encoding.offsets), np.int64, 2 * len(encoding)
        )[::2]
        offsets = np.searchsorted(token_starts, lengths_to_offsets(widths)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(encoding.ids, self._ids.type.value_type)
        )


def create_encoder(definition: str, end_id: int) -> TextEncoder | WordEncoder:
    """Create the fastest compatible encoder from tokenizer JSON, with truncation and padding off."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (WordEncoder if _supports_word_encoding(tokenizer) else TextEncoder)(
        tokenizer, end_id
    )


def _token_id_type(tokenizer: Tokenizer, end_id: int) -> pa.DataType:
    return (
        pa.uint16() if max(tokenizer.get_vocab_size(), end_id) < 2**16 else pa.uint32()
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe_texts = pa.array([_WHITESPACE_PROBE_TEXT, *added_tokens])
    word_encoded, text_encoded = (
        encoder_cls(tokenizer, 0).encode(probe_texts)[0]
        for encoder_cls in (WordEncoder, TextEncoder)
    )
    return np.array_equal(word_encoded, text_encoded)
