"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotalake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
)

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([256**n - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Tokenized texts, where word ``i`` spans ``lengths[i]`` bytes of ``data`` from ``starts[i]``.

    Text ``t`` contains the words with indices in ``[bounds[t], bounds[t + 1])``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def heads(self, n_bytes: int) -> np.ndarray:
        """Pack the first ``n_bytes`` bytes (at most eight) of each word into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = splitmix64(self.heads(8))
        hashes += self.lengths.view(np.uint64) * _GOLDEN_RATIO
        long_word_ids = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_chunks)
        offsets = 8 * concat_ranges(1, n_chunks)
        chunks = self._read(
            self.starts[word_ids] + offsets,
            np.minimum(self.lengths[word_ids] - offsets, 8),
        )
        np.add.at(
            hashes, word_ids, splitmix64(splitmix64(chunks) + offsets.view(np.uint64))
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``width``-word shingle, and the bounds of each text's hashes.

        A shorter text produces one shingle of all its words. A text with no words produces none.
        """
        counts, n_words = self.counts, len(self.starts)
        padded_bounds = lengths_to_offsets(counts + width)
        padded = np.zeros(padded_bounds[-1] + width, dtype=np.uint64)
        padded[np.arange(n_words) + width * offsets_to_segment_ids(self.bounds)] = (
            self.hashes()
        )
        shingle_hashes = padded[:-width].copy()
        for offset in range(1, width):
            shingle_hashes *= _GOLDEN_RATIO
            shingle_hashes += padded[offset : offset - width]
        n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return splitmix64(
            shingle_hashes[concat_ranges(padded_bounds[:-1], n_shingles)]
        ), lengths_to_offsets(n_shingles)

    def _read(self, positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTES[n_bytes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    data, text_starts = _concat_texts(texts)
    return _runs(
        data, text_starts, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then tokenize with :func:`split_words`."""
    return split_words(pc.ascii_lower(texts))


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words for punctuation-insensitive matching."""
    data, text_starts = _concat_texts(pc.utf8_lower(texts))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # UTF-8 lead bytes of U+0080-U+00BF and U+2000-U+2FFF: spaces, quotes, dashes and symbols.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = (
            False
        )
    return _runs(data, text_starts, word_mask)


def split_words_with_terminators(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize like :func:`split_words`, returning word strings and per-text bounds.

    Each text's words are terminated by an empty string.
    """
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    words = pc.ascii_split_whitespace(padded)
    return words.values, words.offsets.to_numpy().astype(np.int64)


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into a byte array, with a space before each and eight trailing spaces."""
    prefixed = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, " ")
    _, offsets, content = prefixed.buffers()
    text_starts = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.full(text_starts[-1] + 8, ord(" "), dtype=np.uint8)
    data[:-8] = np.frombuffer(content, np.uint8, text_starts[-1])
    return data, text_starts


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _runs(data: np.ndarray, text_starts: np.ndarray, word_mask: np.ndarray) -> Words:
    edges = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = edges[::2] + 1
    return Words(
        data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_starts)
    )
