"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

The steps are :func:`compute_document_sizes`, :func:`compute_source_targets`,
:func:`allocate_shard_quotas` and :func:`select_blocks`; :func:`mix_sources` runs the last three.
All use built-in Spark expressions over word counts, so no text is shuffled. The only table
processed in a single task has one row per source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.llm.inputs import deduplicate_by_id, text_or_empty
from cotalake.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source is split into 2 ** LANE_BITS parallel buckets (lanes). This does not affect results.
LANE_BITS = 10


class MixPlan(NamedTuple):
    """The source targets, shard quotas and document spans returned by :func:`mix_sources`."""

    targets: DataFrame
    quotas: DataFrame
    spans: DataFrame


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize and return each document's ``doc_id``, ``source`` and ``size`` in words.

    Null text has size 0, and null is treated as a separate source. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the largest. Other columns are ignored.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = materialize(
        documents.select("doc_id", F.col("source").cast("string"), size)
    )
    return deduplicate_by_id(sizes, "doc_id", "size", "source")


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(value) for value in cycle]), source_index % len(cycle))
    return sizes.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    shard_blocks: int = 2**16,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix in which every shard contains the sources in their target proportions.

    Each source is within about one block of its target, and no word is selected more than
    ``max_epochs`` times. The plan is deterministic given the rows and the seed. Empty documents are
    never selected, long documents span multiple blocks, and empty input produces an empty plan.

    Args:
        sizes: Output of :func:`compute_document_sizes`.
        weights: DataFrame with ``source`` and ``weight``.
        budget_share: Size of the mix as a multiple of the total corpus size.
        max_epochs: Maximum number of passes over a source.
        block_words: Number of words per block.
        shard_blocks: Number of blocks per shard.
        seed: Random seed for document selection.
    """
    targets = materialize(
        compute_source_targets(sizes, weights, budget_share, max_epochs)
    )
    quotas = materialize(allocate_shard_quotas(targets, block_words, shard_blocks))
    return MixPlan(
        targets, quotas, select_blocks(sizes, quotas, block_words, max_epochs, seed)
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` word counts for each ``source``.

    The budget is allocated by weight. Targets are capped at ``max_epochs`` times the source size,
    and the excess is redistributed until none exceeds its cap. Missing, null and negative weights
    are treated as 0. If a source has multiple weights, the maximum is used.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = _join_by_source(source_sizes, weights, how="left").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "cap": F.col("source_size") * max_epochs,
        }
    )
    # Water-filling: sources reach their caps in this order. Each row computes a level (words per
    # unit of weight) assuming all earlier sources are capped. The true level is the maximum.
    cap_per_weight = F.try_divide("cap", "weight")
    asc_window = Window.orderBy(cap_per_weight.asc_nulls_last(), F.asc("source"))
    desc_window = Window.orderBy(cap_per_weight.desc_nulls_first(), F.desc("source"))
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * float(budget_share)
    capped_words = F.sum("cap").over(asc_window) - F.col("cap")
    uncapped_weight = F.sum("weight").over(desc_window)
    return (
        sources.withColumn(
            "level", F.try_divide(budget - capped_words, uncapped_weight)
        )
        .withColumn(
            "share", F.zeroifnull(F.max("level").over(full_window)) * F.col("weight")
        )
        .select("source", "source_size", F.least("cap", "share").alias("target"))
    )


def allocate_shard_quotas(
    targets: DataFrame, block_words: int, shard_blocks: int
) -> DataFrame:
    """Allocate a ``quota`` of blocks per ``shard`` and ``source``, starting at ``first_block``.

    Each block goes to the source with the highest quotient ``target / (2 * allocated + 1)``, with
    ties broken by source in code point order. Shards are filled in that sequence, so rounding error
    does not accumulate across them. Each shard's cumulative allocation is computed independently.
    """
    targets = targets.where(F.col("target") > 0).select("source", "target")
    n_sources, total = targets.agg(F.count("*"), F.round(F.sum("target"), 3)).first()
    n_blocks = max(1, round((total or 0) / block_words))
    shard_ids = F.sequence(F.lit(0).cast("long"), F.lit((n_blocks - 1) // shard_blocks))
    shard_targets = (
        targets.withColumn("shard", F.explode(shard_ids))
        .repartition("shard")
        .withColumn(
            "seats", F.least((F.col("shard") + 1) * shard_blocks, F.lit(n_blocks))
        )
    )
    allocations = _apportion_by_highest_quotient(
        shard_targets, F.col("target") / F.lit(total or 1.0), n_sources
    )
    first_block = F.lag("won", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return (
        allocations.withColumn("first_block", first_block)
        .withColumn("quota", F.col("won") - F.col("first_block"))
        .where(F.col("quota") > 0)
        .select("shard", "source", "first_block", "quota")
    )


def select_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, max_epochs: int, seed: int
) -> DataFrame:
    """Return the document spans in each ``block`` of a ``source``, with the block's ``shard``.

    A source's documents are concatenated in seeded random order, once per ``epoch``, and split into
    blocks that its quotas consume sequentially. No document repeats until all have been selected,
    and at most one per source is truncated. A span covers ``n_words`` of ``doc_id`` from the
    zero-based ``first_word``. Only a source's last block can be partial, when it reaches its cap.
    """
    epoch_docs = (
        _assign_document_offsets(
            sizes.where(F.col("size") > 0), quotas, block_words, seed
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("start", F.col("start") + F.col("epoch") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), "drawn"))
        .where(F.col("start") < F.col("end"))
    )
    doc_blocks = F.sequence(
        F.expr(f"start div {block_words}"), F.expr(f"(end - 1) div {block_words}")
    )
    quota_blocks = F.sequence("first_block", F.col("first_block") + F.col("quota") - 1)
    blocks = quotas.repartition(
        _get_shuffle_partitions(quotas), "shard", "source"
    ).select("shard", "source", F.explode(quota_blocks).alias("block"))
    span_start = F.greatest("start", F.col("block") * block_words)
    span_end = F.least("end", (F.col("block") + 1) * block_words)
    # Force a sort-merge join: Spark would size blocks from the small quotas table and broadcast it.
    spans = epoch_docs.withColumn("block", F.explode(doc_blocks))
    return _join_by_source(spans, blocks.hint("merge"), "block").select(
        "shard",
        "source",
        "block",
        "doc_id",
        "epoch",
        (span_start - F.col("start")).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )


def count_selected_words(sizes: DataFrame, mix: MixPlan) -> DataFrame:
    """Return every document with its source's size and target, and words ``taken`` over epochs."""
    word_counts = mix.spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    targets = mix.targets.select(_null_safe_source_key(), "source_size", "target")
    enriched = lookup_join(
        sizes.select("*", _null_safe_source_key()), targets, ["source_key"], ["doc_id"]
    )
    return enriched.join(word_counts, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _join_by_source(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    left, right = (df.select("*", _null_safe_source_key()) for df in (left, right))
    return left.join(right.drop("source"), ["source_key", *keys], how).drop(
        "source_key"
    )


def _apportion_by_highest_quotient(
    shard_targets: DataFrame, share: Column, n_sources: int
) -> DataFrame:
    """Apportion each shard's cumulative block count, ``seats``, among the sources as ``won``.

    This is equivalent to rounding ``share * x`` for some ``x`` within ``n_sources / 2`` of
    ``seats``. That bound leaves only about three quotients per source to rank.
    """
    lower_bound = F.greatest(
        F.floor(share * (F.col("seats") - n_sources / 2)), F.lit(0)
    )
    upper_bound = F.floor(share * (F.col("seats") + n_sources / 2)) + 1
    shard_window = Window.partitionBy("shard")
    quotient = F.col("target") / (2 * F.col("held") + 1)
    rank = F.row_number().over(
        shard_window.orderBy(quotient.desc(), F.asc_nulls_last("source"))
    )
    return (
        shard_targets.withColumn("sure", lower_bound)
        .withColumn("contested", F.col("seats") - F.sum("sure").over(shard_window))
        .withColumn("held", F.explode(F.sequence("sure", upper_bound)))
        .withColumn("wins", rank <= F.col("contested"))
        .groupBy("shard", "source")
        .agg((F.max("sure") + F.count_if("wins")).alias("won"))
    )


def _assign_document_offsets(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Add each document's ``start`` offset, its ``source_size`` and the word quota ``drawn``.

    Rows are bucketed by the sort key's leading bits to parallelise a large source's running sum.
    """
    hashed = sizes.withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
    hashed = hashed.withColumn("lane", F.shiftright("order", 64 - LANE_BITS))
    source_window = Window.partitionBy("source")
    word_quotas = quotas.groupBy("source").agg(
        (F.sum("quota") * block_words).alias("drawn")
    )
    buckets = hashed.groupBy("source", "lane").agg(F.sum("size").alias("words"))
    buckets = _join_by_source(buckets, word_quotas).select(
        "source",
        "lane",
        "drawn",
        F.sum("words").over(source_window).alias("source_size"),
        (F.sum("words").over(source_window.orderBy("lane")) - F.col("words")).alias(
            "lane_start"
        ),
    )
    bucket_window = Window.partitionBy("source", "lane").orderBy("order", "doc_id")
    start = F.col("lane_start") + F.sum("size").over(bucket_window) - F.col("size")
    return _join_by_source(hashed, buckets, "lane").withColumn("start", start)
