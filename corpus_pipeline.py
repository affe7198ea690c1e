"""From a raw corpus to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the previous stage's output. ``sf_dir`` is the folder containing the Parquet
tables ``documents``, ``labels`` and ``benchmark``. Every stage drops rows with a null ``doc_id``,
passes through nulls in other columns, never truncates text, drops columns outside the ``documents``
schema, and returns an empty result for empty input. All stages except the last deduplicate their
input by ``doc_id``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotalake.checkpoints import create_run_folder
from cotalake.llm import decontamination, jaccard, queries, toxicity
from cotalake.llm.batches import small_batches
from cotalake.llm.inputs import deduplicate_by_id
from cotalake.operators.joins import broadcast_if_small
from cotalake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score as toxic. Documents with null or empty text are kept."""
    docs = _deduplicate_documents(docs)
    with small_batches(spark):
        scores = toxicity.score_toxicity(
            docs, queries.train_toxicity_model(spark, sf_dir)
        )
        return _exclude_documents(
            docs, scores.where(F.col("score") >= queries.TOXICITY_THRESHOLD)
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Documents with no words never match, so they are all kept.
    """
    docs = _deduplicate_documents(docs)
    with small_batches(spark):
        groups = jaccard.find_similar_groups(docs, width=5, threshold=0.8)
        return _exclude_documents(
            docs, groups.where(F.col("doc_id") != F.col("component_id"))
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents containing a benchmark item. Documents with null or empty text are kept."""
    docs = _deduplicate_documents(docs)
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    with small_batches(spark):
        return _exclude_documents(docs, decontamination.find_leaks(docs, benchmark))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting zero to three copies of each.

    For the document at each source's quota boundary, the copy count is rounded to an integer.
    Documents with no words are never sampled, and a null source is treated as a separate source.
    """
    docs = _deduplicate_documents(docs)
    copies = F.round(F.try_divide("taken", "size")).cast("int").alias("copies")
    copy_counts = (
        queries.count_mixed_words(docs)
        .select("doc_id", copies)
        .where(F.col("copies") > 0)
    )
    return (
        docs.join(broadcast_if_small(copy_counts), "doc_id")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(*docs.columns)
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to token shards, then read them back to return their positions and checksums.

    Null or empty text is encoded as just the end-of-text token.
    """
    return queries.write_and_digest_tokens(docs, folder or create_run_folder(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("token_shards", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Apply all stages to ``documents``, storing each result as Parquet for the next to read.

    ``output_folder`` must be new. It gets one subfolder per stage, plus ``shards`` for the token
    shards. If omitted, output goes to a temporary folder that is removed when the application ends.
    """
    folder = output_folder or create_run_folder(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is encode_tokens:
            stage = partial(stage, folder=f"{folder}/shards")
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument(
        "output_folder", help="new folder for the stages' results and the shards"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    args = parser.parse_args()
    run(build_session(args.local_cores), args.data_dir, args.output_folder)


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, "doc_id", "text", "lang", "source", "n_chars")


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(rejected.select("doc_id")), "doc_id", "anti")


if __name__ == "__main__":
    main()
