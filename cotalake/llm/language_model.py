"""Train a log-bilinear language model on a full corpus and score documents with it.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The network
predicts symbols: each frequent token has its own, and the rest are hashed into spelling classes.
Within a class, probability is proportional to add-one smoothed counts, with one extra count
reserved for all unseen tokens. Every corpus token therefore has its own probability, and the
distribution sums to one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize_to_parquet
from cotalake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    sum_segments,
    splitmix64,
)
from cotalake.llm.batches import Batches, map_texts, sum_arrays, iter_text_slices
from cotalake.llm.inputs import get_document_texts
from cotalake.llm.log_bilinear import LogBilinear, Trainer, build_trigrams
from cotalake.llm.words import split_words_with_terminators

END_SYMBOL = 0
SLICE_BYTES = 4 * 2**20
TOKENS_PER_BATCH = 2**14
MAX_LEXICON_TOKEN_BYTES = 64


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    Attributes:
        n_words: Number of most frequent tokens that get their own symbol.
        n_classes: Number of spelling classes shared by all other tokens.
        dimensions: Size of the symbol embeddings.
        n_listed: Number of token counts sent to each task. The rest are looked up with a join.
        rounds: Number of model averaging rounds in the single pass over the corpus.
        rate: Learning rate of the first round.
        seed: Random seed for the initial weights and noise samples.
    """

    n_words: int = 2048
    n_classes: int = 512
    dimensions: int = 16
    n_listed: int = 2**18
    rounds: int = 3
    rate: float = 0.1
    seed: int = 0


class Lexicon(NamedTuple):
    """The end token and the most frequent ``tokens``, with their ``counts`` and ``symbols``.

    ``masses`` holds each symbol's add-one count. The last ``n_classes`` are spelling classes.
    """

    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    n_classes: int

    def trigrams(self, tokens: pa.Array, token_ids: np.ndarray) -> np.ndarray:
        """Build symbol trigrams from ``tokens`` and their lexicon indices, ``token_ids``."""
        symbols = self.symbols.take(token_ids, mode="clip")
        oov_indices = np.flatnonzero(token_ids == len(self.tokens))
        class_offset = len(self.masses) - self.n_classes
        symbols[oov_indices] = class_offset + _assign_spelling_classes(
            tokens.take(oov_indices), self.n_classes
        )
        return build_trigrams(symbols, END_SYMBOL)


class LanguageModel(NamedTuple):
    """A trained model, with the materialized ``count`` of every ``token`` in its training data."""

    network: LogBilinear
    lexicon: Lexicon
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_language_model(
    documents: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Train a model on every token of ``documents``, which must have ``doc_id`` and ``text``.

    In each round, every task trains a copy of the model on a subset of its documents, and the
    copies are averaged. Edge cases are handled as in :func:`score_documents`. An empty corpus
    yields a uniform distribution over symbols.
    """
    texts = get_document_texts(documents)
    counts = materialize_to_parquet(
        map_texts(
            texts,
            partial(_count_tokens, n_classes=config.n_classes),
            "token string, spelling long, count long",
            SLICE_BYTES,
        )
        .groupBy("token", "spelling")
        .agg(F.sum("count").alias("count"))
    )
    class_stats = counts.groupBy("spelling").agg(F.sum("count"), F.count("*")).collect()
    lexicon = _build_lexicon(
        counts,
        {class_id: n + distinct for class_id, n, distinct in class_stats},
        config,
    )
    network = LogBilinear.untrained(
        lexicon.masses / lexicon.masses.sum(), config.dimensions, config.seed
    )
    for round_index in range(config.rounds):
        round_texts = texts.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(config.rounds)) == round_index
        )
        network = _train_round(
            round_texts,
            network,
            lexicon,
            config.rate / (1 + round_index),
            [config.seed, round_index],
        )
    n_tokens, n_distinct = (
        sum(row[column] for row in class_stats) for column in (1, 2)
    )
    return LanguageModel(network, lexicon, counts, n_tokens, n_distinct)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log probability and perplexity of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the model's log10 probability of the untruncated text, and ``base_score`` is the
    add-one smoothed unigram baseline. ``n_known`` counts the tokens seen during training.

    Null or blank texts contain only the end token. Rows with a null id are dropped, duplicate ids
    count once, identical texts get the same score, and empty input returns no rows. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    texts = get_document_texts(documents)
    lexicon = model.lexicon
    network = model.network
    score_batch = partial(
        _score_batch,
        lexicon=lexicon,
        network=network,
        normalisers=network.log_normalisers(),
    )
    partial_scores = map_texts(
        texts,
        score_batch,
        "doc_id long, n_tokens long, n_known long, log_counts double, log_symbols double",
        SLICE_BYTES,
    )
    # Each token has one row per batch here, so even very common tokens do not skew the join.
    oov_stats = (
        map_texts(
            texts,
            partial(_extract_oov_tokens, listed=lexicon.tokens),
            "token string, doc_ids array<long>",
            SLICE_BYTES,
        )
        .join(model.counts, "token")
        .select(F.explode("doc_ids").alias("doc_id"), "count")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log1p("count")).alias("more_counts"),
        )
    )
    log_counts = (F.col("log_counts") + F.zeroifnull("more_counts")) / math.log(10)
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    scores = partial_scores.join(oov_stats, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_symbols") / math.log(10)).alias("score"),
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokenize(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words_with_terminators(pc.ascii_lower(batch["text"]))


def _assign_spelling_classes(tokens: pa.Array, n_classes: int) -> np.ndarray:
    """Hash tokens to classes by their first two bytes, plus the last if a digit or punctuation."""
    padded = pc.binary_join_element_wise(tokens, " ", " ")
    _, offsets, data_buffer = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(tokens) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    first = data[offsets[:-1]]
    second = data[offsets[:-1] + 1]
    last = data.take(offsets[1:] - 3, mode="clip")
    suffix = np.where((np.diff(offsets) > 2) & (last < ord("A")), last, 0)
    keys = first.astype(np.uint64) << 16 | second.astype(np.uint64) << 8 | suffix
    return (splitmix64(keys) % n_classes).astype(np.int64)


def _count_tokens(batch: pa.RecordBatch, n_classes: int) -> dict:
    tokens, counts = _tokenize(batch)[0].value_counts().flatten()
    return {
        "token": tokens,
        "spelling": _assign_spelling_classes(tokens, n_classes),
        "count": counts,
    }


def _build_lexicon(
    counts: DataFrame, class_masses: dict[int, int], config: ModelConfig
) -> Lexicon:
    """Build a lexicon of the end token followed by the most frequent tokens.

    Tokens that get their own symbol are subtracted from the mass of their spelling class.
    """
    top_tokens = (
        counts.where(F.octet_length("token") <= MAX_LEXICON_TOKEN_BYTES)
        .orderBy(F.col("token") != "", F.desc("count"), "token")
        .limit(max(config.n_listed, config.n_words))
        .select("token", "count")
        .toArrow()
    )
    if not len(top_tokens):
        top_tokens = pa.table({"token": [""], "count": [0]})
    tokens = top_tokens["token"].combine_chunks()
    token_counts = top_tokens["count"].to_numpy()
    class_ids = _assign_spelling_classes(tokens, config.n_classes)
    word_masses = token_counts[: config.n_words] + 1
    class_totals = np.array(
        [class_masses.get(class_id, 0) for class_id in range(config.n_classes)]
    )
    remaining_masses = class_totals - np.bincount(
        class_ids[: config.n_words], word_masses, config.n_classes
    )
    symbols = len(word_masses) + class_ids
    symbols[: config.n_words] = np.arange(len(word_masses))
    masses = np.append(word_masses, np.maximum(remaining_masses, 0) + 1)
    return Lexicon(tokens, token_counts, symbols, masses, config.n_classes)


def _train_round(
    texts: DataFrame,
    network: LogBilinear,
    lexicon: Lexicon,
    learning_rate: float,
    seed: list[int],
) -> LogBilinear:
    """Train one model per partition and return their average, weighted by token count."""

    def train_partition(batches: Batches) -> Iterator[np.ndarray]:
        trainer = Trainer(
            network, learning_rate, [*seed, TaskContext.get().partitionId()]
        )
        for batch in iter_text_slices(batches, SLICE_BYTES):
            tokens, _ = _tokenize(batch)
            trainer.learn(
                lexicon.trigrams(tokens, lookup_indices(tokens, lexicon.tokens))
            )
        yield np.append(trainer.model.weights, 1.0) * trainer.n_examples

    total = sum_arrays(
        texts.select("text"), train_partition, (len(network.weights) + 1,)
    )
    return network.with_weights(total[:-1] / total[-1]) if total[-1] else network


def _score_batch(
    batch: pa.RecordBatch,
    lexicon: Lexicon,
    network: LogBilinear,
    normalisers: np.ndarray,
) -> dict:
    """Compute each text's partial scores as natural logs, using only the lexicon's counts."""
    tokens, offsets = _tokenize(batch)
    token_ids = lookup_indices(tokens, lexicon.tokens)
    trigrams = lexicon.trigrams(tokens, token_ids)
    chunks = np.array_split(trigrams, len(token_ids) // TOKENS_PER_BATCH + 1, axis=1)
    symbol_log_probs = np.concatenate(
        [network.log_probabilities(chunk, normalisers) for chunk in chunks]
    )
    counts = np.append(lexicon.counts, 0)
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": sum_segments((counts > 0)[token_ids], offsets),
        "log_counts": sum_segments(np.log1p(counts)[token_ids], offsets),
        "log_symbols": sum_segments(
            symbol_log_probs - np.log(lexicon.masses)[trigrams[2]], offsets
        ),
    }


def _extract_oov_tokens(batch: pa.RecordBatch, listed: pa.Array) -> dict:
    """Return each token missing from ``listed``, with the document id of every occurrence."""
    tokens, text_offsets = _tokenize(batch)
    oov_indices = np.flatnonzero(lookup_indices(tokens, listed) == len(listed))
    tokens = tokens.take(oov_indices).dictionary_encode()
    codes = tokens.indices.to_numpy()
    doc_ids = batch["doc_id"].to_numpy()[
        offsets_to_segment_ids(text_offsets)[oov_indices[codes.argsort()]]
    ]
    offsets = lengths_to_offsets(np.bincount(codes)).astype(np.int32)
    return {
        "token": tokens.dictionary,
        "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
    }
