"""Latent semantic analysis of short passages, using a randomised SVD distributed over Spark tasks.

The factorisation follows Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cotalake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    concat_ranges,
)
from cotalake.llm.batches import Batches, sum_arrays, iter_text_slices
from cotalake.llm.words import split_alphanumeric_words

# Passages are sliding windows of 2 * STRIDE words that start STRIDE words apart.
STRIDE = 16
OVERSAMPLING = 8
CHUNK_PASSAGES = 4096

# Number of row sums accumulated at once, chosen to fit in the CPU cache.
SUMS_PER_BATCH = 256


class Passages(NamedTuple):
    """Consecutive passages as rows of the sparse TF-IDF matrix, with terms deduplicated per stride.

    ``strides`` holds term ids, with the vocabulary size as the padding id. Passage ``n`` spans
    stride ``firsts[n]`` and the next, starting at word ``offsets[n]`` of text ``texts[n]``.
    """

    strides: np.ndarray
    firsts: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the term counts by ``term_matrix``: one row per term, then a row of zeros."""
        sums = _sum_selected_rows(term_matrix, self.strides)
        return (sums[:-1] + sums[1:]).take(self.firsts, axis=0)

    def transposed_times(
        self, passage_matrix: np.ndarray, n_terms: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the terms present and their rows of ``counts.T @ passage_matrix``."""
        stride_matrix = np.zeros(
            (len(self.strides), passage_matrix.shape[1]), dtype=passage_matrix.dtype
        )
        stride_matrix[self.firsts] = passage_matrix
        stride_matrix[self.firsts + 1] += passage_matrix
        flat_term_ids = self.strides.ravel()
        order = flat_term_ids.argsort(kind="stable")[
            : np.count_nonzero(flat_term_ids < n_terms)
        ]
        term_ids, starts = np.unique(flat_term_ids[order], return_index=True)
        stride_ids = order // STRIDE
        columns = [
            np.add.reduceat(column.take(stride_ids), starts)
            for column in stride_matrix.T.copy()
        ]
        return term_ids, np.transpose(columns)


class LatentSpace(NamedTuple):
    """A fitted LSA model: a vocabulary of word hashes with their ``idf`` and weighted coordinates.

    ``n_passages`` is the number of passages used to fit the model.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    coordinates: np.ndarray
    n_passages: int

    def directions(self, passages: Passages) -> np.ndarray:
        """Embed passages as unit vectors, or zero vectors if they contain no vocabulary terms."""
        embeddings = passages.times(self.coordinates)
        return (
            embeddings
            / np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings) + 1e-12)[:, None]
        )


def iter_passages(
    term_ids: np.ndarray, offsets: np.ndarray, n_terms: int
) -> Iterator[Passages]:
    """Yield all passages of texts encoded as term ids, in chunks of bounded size."""
    counts = np.diff(offsets)
    n_passages = np.maximum((counts - 1) // STRIDE, counts > 0)
    stride_offsets = lengths_to_offsets(n_passages + (counts > 0))
    strides = np.full(
        (stride_offsets[-1], STRIDE), n_terms, dtype=np.min_scalar_type(n_terms)
    )
    strides.ravel()[concat_ranges(STRIDE * stride_offsets[:-1], counts)] = term_ids
    strides.sort(axis=1)
    strides[:, 1:][strides[:, 1:] == strides[:, :-1]] = n_terms

    text_ids = offsets_to_segment_ids(lengths_to_offsets(n_passages))
    positions = concat_ranges(0, n_passages)
    for start in range(0, len(text_ids), CHUNK_PASSAGES):
        chunk = slice(start, start + CHUNK_PASSAGES)
        first_strides = stride_offsets[text_ids[chunk]] + positions[chunk]
        chunk_strides = strides[first_strides[0] : first_strides[-1] + 2]
        yield Passages(
            chunk_strides,
            first_strides - first_strides[0],
            text_ids[chunk],
            STRIDE * positions[chunk],
        )


def fit_latent_space(
    corpus: DataFrame, targets: DataFrame, vocabulary: np.ndarray, rank: int, seed: int
) -> LatentSpace:
    """Fit a latent space from the leading right singular vectors of the passage TF-IDF matrix.

    The matrix has one row per passage in the ``text`` column of either input. The small ``targets``
    set is scaled to the same total weight as ``corpus``, since the space could not otherwise
    distinguish the targets. A cheap initial power iteration aligns the random sketch with the
    targets, so a single product with the full matrix is enough.
    """
    n_terms = len(vocabulary)
    corpus_counts, target_counts = (
        _count_terms(df, vocabulary) for df in (corpus, targets)
    )
    counts = corpus_counts + target_counts
    idf = np.append(np.log((2 * counts[-1] + 1) / counts[:-1]), 0).astype(np.float32)

    sketch_size = min(n_terms, rank + OVERSAMPLING)
    sketch = np.random.default_rng(seed).standard_normal((n_terms, sketch_size))
    basis, _ = np.linalg.qr(_compute_gram_product(targets, vocabulary, idf, sketch))
    product = sum(
        _compute_gram_product(df, vocabulary, idf, basis)
        / max(1.0, term_counts @ idf**2)
        for df, term_counts in ((corpus, corpus_counts), (targets, target_counts))
    )
    vectors = _compute_nystrom_eigenvectors(basis, product)[:, :rank]
    coordinates = idf[:, None] * np.pad(vectors, ((0, 1), (0, 0)))
    coordinates = np.ascontiguousarray(coordinates, dtype=np.float32)
    return LatentSpace(vocabulary, idf, coordinates, int(counts[-1]))


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), matrix.shape[1]), dtype=matrix.dtype)
    for start in range(0, len(indices), SUMS_PER_BATCH):
        batch_sums = sums[start : start + SUMS_PER_BATCH]
        for rows in indices[start : start + SUMS_PER_BATCH].T.astype(
            np.intp, order="C"
        ):
            batch_sums += matrix.take(rows, axis=0)
    return sums


def _iter_partition_passages(
    batches: Batches, vocabulary: np.ndarray
) -> Iterator[Passages]:
    for batch in iter_text_slices(batches):
        words = split_alphanumeric_words(batch["text"])
        yield from iter_passages(
            lookup_indices(words.hashes(), vocabulary), words.bounds, len(vocabulary)
        )


def _count_terms(df: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Return each term's total count across passages, followed by the number of passages."""

    def count_partition_terms(batches: Batches) -> Iterator[np.ndarray]:
        for passages in _iter_partition_passages(batches, vocabulary):
            passage_strides = passages.strides[
                np.append(passages.firsts, passages.firsts + 1)
            ]
            chunk_counts = np.bincount(
                passage_strides.ravel(), minlength=len(vocabulary) + 1
            )
            chunk_counts[-1] = len(passages.firsts)
            yield chunk_counts

    return sum_arrays(df.select("text"), count_partition_terms, (len(vocabulary) + 1,))


def _compute_gram_product(
    df: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` in one pass, where ``A`` is the TF-IDF matrix of ``df``."""
    weighted_basis = np.pad(idf[:-1, None] * basis, ((0, 1), (0, 0))).astype(
        np.float32, order="C"
    )

    def multiply_partition(batches: Batches) -> Iterator[np.ndarray]:
        total = np.zeros((len(vocabulary), weighted_basis.shape[1]))
        for passages in _iter_partition_passages(batches, vocabulary):
            term_ids, rows = passages.transposed_times(
                passages.times(weighted_basis), len(vocabulary)
            )
            total[term_ids] += rows
        yield total

    return idf[:-1, None] * sum_arrays(
        df.select("text"), multiply_partition, basis.shape
    )


def _compute_nystrom_eigenvectors(basis: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Approximate a Gram matrix's leading eigenvectors from its ``product`` with ``basis``."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    above_cutoff = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = product @ (
        eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    )
    return np.linalg.svd(factor, full_matrices=False)[0]
