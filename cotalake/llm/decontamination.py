"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each corpus passage is compared with the benchmark passages by cosine similarity in a latent space.
Surrounding text can dilute a short item's similarity, so exact n-gram matches also generate
candidates. Each candidate span is verified by its word-level longest common subsequence (LCS) with
the item and by the presence of the item's answer.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cotalake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_weight,
    lookup_indices,
    concat_ranges,
)
from cotalake.llm.batches import Batches, iter_text_slices
from cotalake.llm.inputs import get_document_texts, text_or_empty
from cotalake.llm.key_table import KeyTable
from cotalake.llm.latent import (
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    iter_passages,
)
from cotalake.llm.word_runs import NgramIndex
from cotalake.llm.words import Words, split_alphanumeric_words

BLOCK_BYTES = 2**20
COSINES_PER_BATCH = 2**21
WINDOW_WORDS_PER_BATCH = 2**20

# Seed n-gram sizes for items shorter than a passage and for all other items. An item of six or more
# words still has an intact n-gram even if a fifth of its words are changed.
SHORT_SEED_WORDS = 3
SEED_WORDS = 4

LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection.

    Attributes:
        min_cosine: Minimum latent cosine similarity for a passage pair to be a candidate.
        min_weight: Minimum fraction of an item's IDF weight that a span must cover, so common
            words alone never count as a leak. Exact quotes are exempt.
        min_overlap: Minimum fraction of an item's words, matched in order, to count as a leak.
        min_overlap_with_answer: Minimum overlap when the span also contains the answer.
        closing_words: Number of trailing words used as the answer for an item that has none.
        min_item_words: Shorter items can match by chance, so they leak only as a full, rare phrase.
            Answer words count towards the length if the span also contains the answer.
        quote_words: Number of consecutive item words that counts as a leak regardless of overlap.
        max_chance_passages: A phrase is rare if, based on IDF weights, its words are expected to
            co-occur by chance in at most this many passages of the corpus.
    """

    min_cosine: float = 0.45
    min_weight: float = 0.4
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.4
    closing_words: int = 4
    min_item_words: int = 8
    quote_words: int = 13
    max_chance_passages: float = 0.01


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_column: str | None = None,
    rank: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains or quotes the item.

    ``overlap`` is the LCS length as a fraction of the item's word count, ``answer_found`` indicates
    whether the answer is present, and the leak lies within the word span from ``first_word`` to
    ``end_word`` (exclusive). Case and punctuation are ignored. Ties go to the earliest span.

    Null and empty texts never match on either side, and long texts are not truncated. Rows with a
    null ID are dropped, and duplicate rows count once. If either input is empty, the result is
    empty. Other columns are ignored.

    Args:
        documents_df: Corpus with ``doc_id`` and ``text``. Scanned three times and never shuffled.
        benchmark_df: Items with ``item_id`` and ``text``. Processed in blocks of ``BLOCK_BYTES``.
        rules: Detection thresholds.
        answer_column: Name of the benchmark's answer column, if any.
        rank: Number of dimensions of the latent space.
        seed: Random seed for the sketch.
    """
    texts_df = get_document_texts(documents_df)
    answer = text_or_empty(answer_column) if answer_column else F.lit("")
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), text_or_empty(), answer.alias("answer")
    )
    items_df = items_df.dropna(subset="item_id").distinct()
    n_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat("text", "answer")) + 8)
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / BLOCK_BYTES)
    block_id = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    leak_dfs = (
        _search(texts_df, items_df.where(block_id == i), rules, rank, seed)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, leak_dfs)


def compute_lcs_length(left: Sequence, right: Sequence) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm."""
    position_masks = {}
    for position, value in enumerate(left):
        position_masks[value] = position_masks.get(value, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for value in right:
        if matches := row & position_masks.get(value, 0):
            row = ((row + matches) | (row - matches)) & full_mask
    return len(left) - row.bit_count()


def _search(
    texts_df: DataFrame, items_df: DataFrame, rules: LeakRules, rank: int, seed: int
) -> DataFrame:
    schema = from_arrow_schema(LEAK_SCHEMA)
    block = items_df.toArrow()
    vocabulary = np.unique(
        split_alphanumeric_words(block["text"].combine_chunks()).hashes()
    )
    if not len(vocabulary):
        return texts_df.sparkSession.createDataFrame([], schema)
    index = _ItemIndex(
        block, fit_latent_space(texts_df, items_df, vocabulary, rank, seed), rules
    )
    return texts_df.mapInArrow(index.leaks, schema)


class _CandidateEvidence(Enum):
    """The type of match that produced a candidate span."""

    CLOSE_PASSAGE = auto()
    SEED = auto()
    QUOTE = auto()


class _ItemIndex:
    """Search index over the passage embeddings and word n-grams of one benchmark block."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules) -> None:
        self._space = space
        self._rules = rules
        self._ids = items["item_id"].to_numpy()
        words, answers = (
            split_alphanumeric_words(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        self._lengths = words.counts
        self._answer_lengths = answers.counts
        self._words = np.split(words.hashes(), words.bounds[1:-1])
        self._answers = np.split(answers.hashes(), answers.bounds[1:-1])

        terms = lookup_indices(words.hashes(), space.vocabulary)
        chunks = list(iter_passages(terms, words.bounds, len(space.vocabulary)))
        self._directions = np.concatenate(list(map(space.directions, chunks)))
        self._items = np.concatenate([chunk.texts for chunk in chunks])
        self._offsets = np.concatenate([chunk.offsets for chunk in chunks])

        item_term_keys = np.unique(
            offsets_to_segment_ids(words.bounds) * len(space.idf) + terms
        )
        self._item_terms = KeyTable(item_term_keys)
        item_indices, term_indices = np.divmod(item_term_keys, len(space.idf))
        item_weights = np.bincount(item_indices, space.idf[term_indices], len(items))
        self._term_shares = space.idf[term_indices] / item_weights[item_indices]

        self._long_enough = self._lengths + self._answer_lengths >= rules.min_item_words
        seed_sizes = np.where(self._lengths < 2 * STRIDE, SHORT_SEED_WORDS, SEED_WORDS)
        seed_sizes = np.minimum(seed_sizes, self._lengths) * self._long_enough
        is_rare = space.n_passages * np.exp(-item_weights) <= rules.max_chance_passages
        phrase_sizes = self._lengths * (
            is_rare & (self._lengths < rules.min_item_words)
        )
        quote_sizes = np.where(
            self._lengths >= rules.quote_words, rules.quote_words, phrase_sizes
        )
        self._runs = {
            _CandidateEvidence.SEED: NgramIndex(words, seed_sizes),
            _CandidateEvidence.QUOTE: NgramIndex(words, quote_sizes),
        }

    def leaks(self, batches: Batches) -> Batches:
        """Yield batches with the best-matching span for each document and leaked item."""
        for batch in iter_text_slices(batches):
            best_matches, matches = {}, self._verified(
                split_alphanumeric_words(batch["text"])
            )
            for doc, item, *details in sorted(matches, key=_leak_sort_key):
                best_matches.setdefault(
                    (batch["doc_id"][doc].as_py(), self._ids[item]), details
                )
            if best_matches:
                columns = zip(
                    *((*key, *details) for key, details in best_matches.items())
                )
                yield pa.record_batch(list(columns), schema=LEAK_SCHEMA)

    def _verified(self, words: Words) -> Iterator[tuple]:
        hashes = words.hashes()
        terms = lookup_indices(hashes, self._space.vocabulary)
        for evidence, spans in self._candidates(words, hashes, terms):
            for batch_slice in slice_by_weight(
                spans[:, 3] - spans[:, 2], WINDOW_WORDS_PER_BATCH
            ):
                batch_spans = spans[batch_slice]
                if evidence is not _CandidateEvidence.QUOTE:
                    batch_spans = self._weighty(batch_spans, terms, words.bounds)
                for doc, item, start, end in set(map(tuple, batch_spans.tolist())):
                    span = hashes[words.bounds[doc] :][start:end]
                    overlap, answer_found = self._compare(item, span)
                    if self._is_leak(item, span, evidence, overlap, answer_found):
                        yield doc, item, overlap, answer_found, start, end

    def _candidates(
        self, words: Words, hashes: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple]:
        """Yield chunks of candidate spans, each with its evidence type."""
        for passages in iter_passages(terms, words.bounds, len(self._space.vocabulary)):
            for docs, items, item_starts in self._close_passages(passages):
                spans = self._stretches(words, docs, items, item_starts, STRIDE)
                yield _CandidateEvidence.CLOSE_PASSAGE, spans[self._long_enough[items]]
        for evidence, ngram_index in self._runs.items():
            for docs, items, item_starts in ngram_index.matches(hashes, words.bounds):
                # Round offsets down so the n-gram matches of one occurrence produce few spans.
                step = 1 + self._lengths[items] // 8
                padding = step + STRIDE * (self._answer_lengths[items] > 0)
                spans = self._stretches(
                    words, docs, items, item_starts - item_starts % step, padding
                )
                yield evidence, np.unique(spans, axis=0)

    def _close_passages(self, passages: Passages) -> Iterator[tuple]:
        """Yield document indices, item indices and estimated item starts for similar passages."""
        embeddings = self._space.directions(passages)
        batch_size = max(1, COSINES_PER_BATCH // len(self._directions))
        for start in range(0, len(embeddings), batch_size):
            similarities = embeddings[start : start + batch_size] @ self._directions.T
            matches = np.flatnonzero(similarities >= self._rules.min_cosine)
            doc_passages, item_passages = np.divmod(matches, len(self._directions))
            item_starts = (
                passages.offsets[start + doc_passages] - self._offsets[item_passages]
            )
            yield passages.texts[start + doc_passages], self._items[
                item_passages
            ], item_starts

    def _stretches(
        self,
        words: Words,
        docs: np.ndarray,
        items: np.ndarray,
        item_starts: np.ndarray,
        padding: np.ndarray | int,
    ) -> np.ndarray:
        """Build candidate spans as rows of (document index, item index, start word, end word)."""
        lengths = self._lengths[items]
        margin = padding + lengths // 2
        starts = np.maximum(item_starts - margin, 0)
        answer_ends = item_starts + lengths + self._answer_lengths[items]
        ends = np.minimum(answer_ends + margin, words.counts[docs])
        return np.column_stack([docs, items, starts, ends])

    def _weighty(
        self, spans: np.ndarray, terms: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the spans that cover at least ``min_weight`` of their item's IDF weight."""
        docs, items, starts, ends = spans.T
        weights = self._weights(terms, items, offsets[docs] + starts, ends - starts)
        return spans[weights >= self._rules.min_weight]

    def _weights(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of the item's IDF weight covered by each span of ``terms``."""
        keys = np.repeat(items * len(self._space.idf), lengths)
        keys += terms.take(concat_ranges(starts, lengths))
        match_positions, entries = self._item_terms.find(keys)
        span_ids = offsets_to_segment_ids(
            np.searchsorted(match_positions, lengths_to_offsets(lengths))
        )
        # Sort within each span so that duplicate terms are adjacent and can be counted once.
        base_keys = span_ids * len(self._item_terms)
        n_pairs = len(items) * len(self._item_terms)
        pair_keys = np.sort(
            (base_keys + entries).astype(np.int32 if n_pairs < 2**31 else np.int64)
        )
        term_shares = self._term_shares.take(pair_keys - base_keys)
        term_shares[1:] *= pair_keys[1:] != pair_keys[:-1]
        return np.bincount(span_ids, term_shares, len(items))

    def _compare(self, item: int, span: np.ndarray) -> tuple[float, bool]:
        words = self._words[item]
        answer = self._answers[item]
        if not len(answer):
            answer = words[-self._rules.closing_words :]
        overlap = compute_lcs_length(words.tolist(), span.tolist()) / len(words)
        return overlap, answer.tobytes() in span.tobytes()

    def _is_leak(
        self,
        item: int,
        span: np.ndarray,
        evidence: _CandidateEvidence,
        overlap: float,
        answer_found: bool,
    ) -> bool:
        if evidence is _CandidateEvidence.QUOTE:
            return True
        n_answer_words = self._answer_lengths[item] if answer_found else 0
        if self._lengths[item] < self._rules.min_item_words:
            if not n_answer_words:
                return False
            # A short question must precede its answer, or the answer's own words could match it.
            question_and_answer = np.append(self._words[item], self._answers[item])
            lcs_length = compute_lcs_length(question_and_answer.tolist(), span.tolist())
            overlap = (lcs_length - n_answer_words) / self._lengths[item]
        # Trailing words are also a seed n-gram, so they count as an answer only in a passage match.
        if n_answer_words or (
            answer_found and evidence is _CandidateEvidence.CLOSE_PASSAGE
        ):
            return overlap >= self._rules.min_overlap_with_answer
        return overlap >= self._rules.min_overlap


def _leak_sort_key(leak: tuple) -> tuple:
    _, _, overlap, answer_found, start, end = leak
    return -overlap, not answer_found, start, end
