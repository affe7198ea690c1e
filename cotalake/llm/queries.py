"""Named queries that run each operator with production settings on a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.checkpoints import create_run_folder
from cotalake.llm import (
    decontamination,
    jaccard,
    language_model,
    licenses,
    mixing,
    neighbours,
    quality,
    token_shards,
    toxicity,
    warc,
)
from cotalake.llm.inputs import deduplicate_by_id
from cotalake.operators.joins import broadcast_if_small

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find verbatim or paraphrased benchmark items in each document."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, with duplicate payloads as revisit records, and read them back."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), create_run_folder(spark)
    )
    return warc.compute_payload_digests(warc.read_archives(archives)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "status",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weakly supervised quality classifier and score each document."""
    documents = read_table(spark, data_dir, "documents")
    return quality.score_quality(documents, quality.train_quality_model(documents))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=7)
    model = language_model.train_language_model(documents.where(~is_held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of every fiftieth embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 50 == 0)
    )


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through token shards and return their offsets and token checksums."""
    return write_and_digest_tokens(
        read_table(spark, data_dir, "documents"), create_run_folder(spark)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words selected from each document for a mix the same size as the corpus."""
    return count_mixed_words(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard.find_similar_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on confirmed positives from three of four folds."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        documents, train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out(folds=4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train on all but the held-out fold. Negative labels are only used for the class prior."""
    is_training = ~_is_held_out(folds=4)
    documents = read_table(spark, data_dir, "documents").where(is_training)
    labels = deduplicate_by_id(
        read_table(spark, data_dir, "labels").where(is_training), "doc_id", "toxic"
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    toxic_ids = broadcast_if_small(labels.where(F.col("toxic") == 1).select("doc_id"))
    return toxicity.train_toxicity_model(
        documents.join(toxic_ids, "doc_id", "semi"), documents, prior
    )


def count_mixed_words(documents: DataFrame) -> DataFrame:
    """Count the words selected per document, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    sizes = mixing.compute_document_sizes(documents)
    mix = mixing.mix_sources(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixing.count_selected_words(sizes, mix)


def write_and_digest_tokens(
    documents: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read them back. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    ).absolute()
    manifest = token_shards.write_token_shards(
        documents, folder, f"file:{tokenizer_path}", END_ID
    )
    return token_shards.read_documents(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out(folds: int) -> Column:
    """Flag the held-out fold by CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
