"""An exact-match index of word n-grams for finding overlap between texts."""

from collections.abc import Iterator

import numpy as np

from cotalake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_weight,
    concat_ranges,
)
from cotalake.llm.key_table import KeyTable
from cotalake.llm.words import Words

MATCH_BATCH_SIZE = 2**18

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class NgramIndex:
    """An index of all ``widths[i]``-word n-grams in each source ``i``. A width of 0 skips it."""

    def __init__(self, sources: Words, widths: np.ndarray) -> None:
        word_hashes = sources.hashes()
        source_ids = offsets_to_segment_ids(sources.bounds)
        offsets = concat_ranges(0, sources.counts)
        in_bounds = offsets + widths[source_ids] <= sources.counts[source_ids]
        self._tables = {}
        for width in np.unique(widths[widths > 0]).tolist():
            starts = np.flatnonzero(in_bounds & (widths[source_ids] == width))
            ngram_hashes = _hash_ngrams(word_hashes, width)[starts]
            starts = starts[ngram_hashes.argsort()]
            keys, counts = np.unique(ngram_hashes, return_counts=True)
            self._tables[width] = (
                KeyTable(keys),
                lengths_to_offsets(counts),
                source_ids[starts],
                offsets[starts],
            )

    def matches(self, word_hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield the text id, source id and alignment offset of each matching n-gram.

        The alignment offset is the word position in the text at which the source would start.
        Texts are passed as ``word_hashes``, and matches are yielded in batches of bounded size.
        """
        for width, (keys, key_bounds, source_ids, offsets) in self._tables.items():
            starts, key_indices = keys.find(_hash_ngrams(word_hashes, width))
            text_ids = np.searchsorted(bounds, starts, "right") - 1
            in_bounds = starts + width <= bounds[text_ids + 1]
            starts = starts[in_bounds]
            text_ids = text_ids[in_bounds]
            key_indices = key_indices[in_bounds]
            text_positions = starts - bounds[text_ids]
            posting_starts = key_bounds[key_indices]
            counts = key_bounds[key_indices + 1] - posting_starts
            for batch in slice_by_weight(counts, MATCH_BATCH_SIZE):
                postings = concat_ranges(posting_starts[batch], counts[batch])
                alignments = (
                    np.repeat(text_positions[batch], counts[batch]) - offsets[postings]
                )
                yield np.repeat(text_ids[batch], counts[batch]), source_ids[
                    postings
                ], alignments


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, ignoring text boundaries."""
    ngram_hashes = word_hashes[: max(0, len(word_hashes) - width + 1)].copy()
    for offset in range(1, width):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes
