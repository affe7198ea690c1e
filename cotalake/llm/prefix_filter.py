"""Per-tile similarity join: prefix, length, positional and suffix filters, then verification.

The filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008. None of them produces false negatives.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cotalake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
)

SUFFIX_PARTS = 8


class Candidates(NamedTuple):
    """Documents that share a prefix shingle with a probe document.

    ``overlap`` counts the shared shingles so far, and ``needed`` is the overlap required to match.
    The remaining shingles start at offset ``mine`` for the probe and ``theirs`` for the candidate.
    """

    others: np.ndarray
    overlap: np.ndarray
    needed: np.ndarray
    mine: np.ndarray
    theirs: np.ndarray

    def where(self, mask: np.ndarray) -> "Candidates":
        """Return the candidates selected by a boolean mask."""
        return Candidates(*(values[mask] for values in self))


class Tile:
    """The documents in two blocks of one region, or in a single block for a self-join.

    In each row, ``n_shingles`` is the size of the full shingle set. ``shingles`` contains only
    those shared with another document, rarest first, with their ``frequencies``. ``regions`` gives
    the region of each prefix shingle.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self.doc_ids = rows["doc_id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        self._blocks = rows["block"].to_numpy()
        self._left = rows["left"][0].as_py()
        self._right = rows["right"][0].as_py()
        self._numerator, self._denominator = threshold.as_integer_ratio()

        shingles, self._bounds = _flatten_lists(rows["shingles"])
        self._ranks = _rank_shingles_by_frequency(
            shingles, _flatten_lists(rows["frequencies"])[0]
        )
        self._owners = offsets_to_segment_ids(self._bounds)
        self._keys = self._owners * len(shingles) + self._ranks
        self._marks = np.zeros(len(shingles), dtype=bool)

        regions, prefix_offsets = _flatten_lists(rows["regions"])
        self._prefix_ends = self._bounds[:-1] + np.diff(prefix_offsets)
        prefixes = concat_ranges(self._bounds[:-1], np.diff(prefix_offsets))
        self._is_local = np.zeros(len(shingles), dtype=bool)
        self._is_local[prefixes] = regions == rows["region"][0].as_py()
        indexed = prefixes[self._blocks[self._owners[prefixes]] == self._right]
        self._postings = indexed[self._ranks[indexed].argsort()]
        self._posting_bounds = lengths_to_offsets(
            np.bincount(self._ranks[indexed], minlength=len(shingles))
        )

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both row indices and the exact overlap of each match assigned to this tile."""
        pairs = [(np.empty(0, dtype=np.int64),) * 3]
        for probe in np.flatnonzero(self._blocks == self._left):
            matches = self._prefix_matches(probe)
            for predicate in (
                self._length_filter,
                self._positional_filter,
                self._suffix_filter,
            ):
                matches = (
                    matches.where(predicate(probe, matches))
                    if len(matches.others)
                    else matches
                )
            if len(matches.others):
                matches = self._verified(probe, matches)
                pairs.append(
                    (
                        np.full(len(matches.others), probe),
                        matches.others,
                        matches.overlap,
                    )
                )
        return tuple(map(np.concatenate, zip(*pairs)))

    def _prefix_matches(self, probe: int) -> Candidates:
        """Join on prefix shingles, keeping a pair only in its rarest shared shingle's region."""
        prefix = np.arange(self._bounds[probe], self._prefix_ends[probe])
        starts = self._posting_bounds[self._ranks[prefix]]
        n_hits = self._posting_bounds[self._ranks[prefix] + 1] - starts
        probe_pos = np.repeat(prefix, n_hits)
        candidate_pos = self._postings[concat_ranges(starts, n_hits)]
        hit_rows = self._owners[candidate_pos]

        overlap = np.bincount(hit_rows, minlength=len(self.sizes))
        probe_first = np.full_like(overlap, len(self._ranks))
        probe_last = np.zeros_like(overlap)
        candidate_last = np.zeros_like(overlap)
        np.minimum.at(probe_first, hit_rows, probe_pos)
        np.maximum.at(probe_last, hit_rows, probe_pos)
        np.maximum.at(candidate_last, hit_rows, candidate_pos)
        rows = np.flatnonzero(overlap)
        rows = rows[
            self._is_local[probe_first[rows]]
            & ((self._left < self._right) | (rows > probe))
        ]

        size_sum = self.sizes[probe] + self.sizes[rows]
        min_overlap = -(
            -self._numerator * size_sum // (self._numerator + self._denominator)
        )
        return Candidates(
            rows,
            overlap[rows],
            min_overlap,
            probe_last[rows] + 1,
            candidate_last[rows] + 1,
        )

    def _length_filter(self, probe: int, candidates: Candidates) -> np.ndarray:
        sizes = self.sizes[probe], self.sizes[candidates.others]
        return self._denominator * np.minimum(*sizes) >= self._numerator * np.maximum(
            *sizes
        )

    def _positional_filter(self, probe: int, candidates: Candidates) -> np.ndarray:
        """Bound the additional overlap by the length of the shorter remaining suffix."""
        remaining = (
            self._bounds[probe + 1] - candidates.mine,
            self._bounds[candidates.others + 1] - candidates.theirs,
        )
        return candidates.overlap + np.minimum(*remaining) >= candidates.needed

    def _suffix_filter(self, probe: int, candidates: Candidates) -> np.ndarray:
        """Split both suffixes at shared pivots and bound each part's overlap by its shorter side."""
        start = self._prefix_ends[probe]
        end = self._bounds[probe + 1]
        pivots = np.arange(start, end, (end - start) // SUFFIX_PARTS + 1)
        pivot_pos = self._keys.searchsorted(
            candidates.others[:, None] * len(self._keys) + self._ranks[pivots]
        )
        probe_splits = np.column_stack(
            [candidates.mine, np.tile(np.append(pivots, end), (len(pivot_pos), 1))]
        )
        candidate_splits = np.column_stack(
            [candidates.theirs, pivot_pos, self._bounds[candidates.others + 1]]
        )
        upper_bound = np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(
            axis=1
        )
        return candidates.overlap + upper_bound >= candidates.needed

    def _verified(self, probe: int, candidates: Candidates) -> Candidates:
        probe_ranks = self._ranks[self._bounds[probe] : self._bounds[probe + 1]]
        lengths = self._bounds[candidates.others + 1] - candidates.theirs
        self._marks[probe_ranks] = True
        is_shared = self._marks[self._ranks[concat_ranges(candidates.theirs, lengths)]]
        self._marks[probe_ranks] = False
        candidates = candidates._replace(
            overlap=candidates.overlap
            + sum_segments(is_shared, lengths_to_offsets(lengths))
        )
        return candidates.where(candidates.overlap >= candidates.needed)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _rank_shingles_by_frequency(
    shingles: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Return each shingle's dense rank, ordered by frequency and then by hash."""
    _, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    return frequencies[first_indices].argsort(kind="stable").argsort()[inverse]
