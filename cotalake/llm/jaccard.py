"""Exact Jaccard similarity self-join on word shingles, using prefix filtering.

1. Group documents with identical shingle sets, using the smallest id as the representative.
2. Prune documents whose prefix contains only shingles unique to that document. Unique shingles
   sort first and can never match, so this eliminates most documents.
3. Count the shingles of the remaining documents and sort each set by ascending frequency.
4. Join prefix shingles by region, the group of shingles that first occur in the same document.
   Near-duplicates share few regions, so a set is shuffled a few times rather than once per prefix
   shingle. Large regions are split into tiles to spread near-duplicate clusters across tasks.
5. Filter and verify each tile's candidate pairs (see :mod:`cotalake.llm.prefix_filter`).

Shingles are compared by 64-bit hashes, and whole sets by 128-bit fingerprints.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize_to_parquet
from cotalake.llm.arrays import (
    lengths_to_offsets,
    deduplicate_segments,
    sum_segments,
    splitmix64,
)
from cotalake.llm.batches import map_texts, release_memory, unpack
from cotalake.llm.inputs import get_document_texts
from cotalake.llm.prefix_filter import Tile
from cotalake.llm.words import split_lowercase_words
from cotalake.operators.graphs import label_components, local_connected_components
from cotalake.operators.joins import broadcast_if_small, lookup_join

# Unique shingle detection: minimum bucket count and target number of shingles per bucket.
MIN_BUCKETS = 64
BUCKET_SHINGLES = 2**21
CLAIM_SLICE_BYTES = 4 * 2**20

# Approximate maximum number of documents and shingles in each block of a region.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2**19

_TILE_KEY = ("region", "left", "right")


class SimilarPairs(NamedTuple):
    """Similar ``pairs`` of representatives, and ``members`` mapping each document to its own."""

    pairs: DataFrame
    members: DataFrame


def find_similar_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Text is split on ASCII whitespace and ASCII-lowercased. Each document is represented by its
    distinct shingles of ``width`` words, or by a single shingle if it has fewer words. Two
    documents are linked if their similarity is greater than or equal to ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its component) and ``n_links`` (its number of neighbours, including exact duplicates).

    Null or blank texts have no shingles and no links. Texts are never truncated. Rows with a null
    id are dropped, duplicate ids count once, and empty input returns no rows. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    members, tiles, ratio = _build_members_and_tiles(documents, width, threshold)
    forests = materialize_to_parquet(
        tiles.groupBy(*_TILE_KEY).applyInArrow(
            lambda rows: _build_spanning_forest(Tile(rows, ratio)),
            "a long, b long, n_links long",
        )
    )
    degrees = forests.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = label_components(degrees, forests.where("a != b")).join(
        degrees, "node"
    )
    components = components.select(
        F.col("node").alias("representative"), "smallest", "n_links"
    )
    return lookup_join(
        members, components, ["representative"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "representative").alias("component_id"),
        (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
    )


def find_similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return the pairs linked by :func:`find_similar_groups`, with the same edge case handling.

    ``pairs`` has one row per link between distinct shingle sets, with ``doc_id``, a greater
    ``other_id`` and their ``similarity``. ``members`` maps each ``doc_id`` to the
    ``representative`` of its set. The number of pairs is quadratic in the size of a near-duplicate
    cluster, whereas :func:`find_similar_groups` never outputs individual pairs.
    """
    members, tiles, ratio = _build_members_and_tiles(documents, width, threshold)
    pairs = tiles.groupBy(*_TILE_KEY).applyInArrow(
        lambda rows: _find_tile_pairs(Tile(rows, ratio)),
        "doc_id long, other_id long, similarity double",
    )
    return SimilarPairs(pairs, members.select("doc_id", "representative"))


def _build_members_and_tiles(
    documents: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, DataFrame, Fraction]:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator()
    texts = get_document_texts(documents)
    members = materialize_to_parquet(_group_identical_sets(texts, width))
    candidates = _filter_candidate_documents(texts, members, width, ratio)
    shingle_sets = map_texts(
        texts.join(broadcast_if_small(candidates), "doc_id", "semi"),
        partial(_build_shingle_columns, width=width),
        "doc_id long, shingles array<long>",
    )
    sorted_sets = materialize_to_parquet(
        _order_shingles_by_frequency(
            materialize_to_parquet(shingle_sets), members, ratio
        )
    )
    return members, _tiles(sorted_sets), ratio


def _min_overlap(ratio: Fraction) -> Column:
    """Return the minimum number of shingles a document must share with any match."""
    return F.expr(
        f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles``, ``representative`` and group size (``copies``)."""
    schema = "doc_id long, n_shingles long, high long, low long"
    fingerprints = materialize_to_parquet(
        map_texts(texts, partial(_compute_fingerprints, width=width), schema)
    )
    duplicates = (
        fingerprints.where(F.col("n_shingles") > 0)
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("representative"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return lookup_join(
        fingerprints, duplicates, ["high", "low"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("representative", "doc_id").alias("representative"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def _filter_candidate_documents(
    texts: DataFrame, members: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Return the representatives whose prefix contains at least one non-unique shingle."""
    n_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(MIN_BUCKETS, n_shingles // BUCKET_SHINGLES)
    unique_counts = (
        map_texts(
            texts,
            partial(_bucket_shingles, width=width, n_buckets=n_buckets),
            "bucket long, claimed binary, claimants binary, shared binary",
            CLAIM_SLICE_BYTES,
        )
        .groupBy("bucket")
        .applyInArrow(_count_unique_shingles, "doc_id long, n_unique long")
        .groupBy("doc_id")
        .agg(F.sum("n_unique").alias("n_unique"))
    )
    return (
        members.where(
            (F.col("doc_id") == F.col("representative")) & (F.col("n_shingles") > 0)
        )
        .join(unique_counts, "doc_id", "left")
        .where(F.col("n_shingles") - F.zeroifnull("n_unique") >= _min_overlap(ratio))
        .select("doc_id")
    )


def _order_shingles_by_frequency(
    shingle_sets: DataFrame, members: DataFrame, ratio: Fraction
) -> DataFrame:
    """Sort shared shingles rarest first for :class:`Tile`, dropping sets with an empty prefix."""
    postings = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    # Materialize the counts as a plain join input so Spark can split skewed shingle keys.
    shared_shingles = materialize_to_parquet(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"), F.min("doc_id").alias("region"))
        .where(F.col("frequency") > 1)
    )
    entries = F.sort_array(F.collect_list(F.struct("frequency", "shingle", "region")))
    prefix_length = (F.size("entries") - _min_overlap(ratio) + 1).cast("int")
    return (
        postings.join(shared_shingles, "shingle")
        .groupBy("doc_id")
        .agg(entries.alias("entries"))
        .join(members, "doc_id")
        .where(prefix_length > 0)
        .select(
            "doc_id",
            "n_shingles",
            "copies",
            F.col("entries.shingle").alias("shingles"),
            F.col("entries.frequency").alias("frequencies"),
            F.slice("entries.region", 1, prefix_length).alias("regions"),
        )
    )


def _tiles(sorted_sets: DataFrame) -> DataFrame:
    """Replicate each set to every tile containing its block, in each region of its prefix."""
    sets_by_region = sorted_sets.withColumn(
        "region", F.explode(F.array_distinct("regions"))
    )
    required_blocks = F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    regions = (
        sets_by_region.groupBy("region")
        .agg(
            F.count("*").alias("n_documents"), F.ceil(required_blocks).alias("n_blocks")
        )
        .where(F.col("n_documents") > 1)
    )
    return (
        lookup_join(sets_by_region, regions, ["region"], spread_by=["doc_id"])
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", *sorted_sets.columns)
    )


def _compute_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return deduplicate_segments(*split_lowercase_words(batch["text"]).shingles(width))


def _build_shingle_columns(batch: pa.RecordBatch, width: int) -> dict:
    shingles, offsets = _compute_shingle_sets(batch, width)
    shingle_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), shingles.view(np.int64)
    )
    return {"doc_id": batch["doc_id"], "shingles": shingle_lists}


def _compute_fingerprints(batch: pa.RecordBatch, width: int) -> dict:
    shingles, offsets = _compute_shingle_sets(batch, width)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "high": sum_segments(shingles, offsets).view(np.int64),
        "low": sum_segments(splitmix64(shingles), offsets).view(np.int64),
    }


def _bucket_shingles(batch: pa.RecordBatch, width: int, n_buckets: int) -> dict:
    """Pack shingles by bucket, as ``claimed`` if unique within the batch and ``shared`` otherwise.

    A shared shingle is emitted once per batch, however many documents contain it. Within a bucket,
    hashes are truncated to 32 bits. A collision can only make a unique shingle appear shared, so
    it causes no false negatives.
    """
    shingles, offsets = _compute_shingle_sets(batch, width)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    is_unique = _occurs_once(shingles)
    singletons = shingles[is_unique]
    doc_ids = doc_ids[is_unique]
    shared = np.unique(shingles[~is_unique])
    buckets = np.flatnonzero(np.bincount(_assign_buckets(shingles, n_buckets)))

    def pack_by_bucket(values: np.ndarray, shingle_keys: np.ndarray) -> pa.Array:
        bucket_ids = _assign_buckets(shingle_keys, n_buckets)
        values = values[bucket_ids.argsort(kind="stable")]
        byte_offsets = (
            lengths_to_offsets(np.bincount(bucket_ids, minlength=n_buckets)[buckets])
            * values.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(buckets), buffers)

    return {
        "bucket": buckets,
        "claimed": pack_by_bucket(singletons.astype(np.uint32), singletons),
        "claimants": pack_by_bucket(doc_ids, singletons),
        "shared": pack_by_bucket(shared.astype(np.uint32), shared),
    }


def _assign_buckets(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    return (((shingles >> 32) * n_buckets) >> 32).astype(np.min_scalar_type(n_buckets))


def _count_unique_shingles(bucket: pa.Table) -> pa.Table:
    release_memory()
    singletons = unpack(bucket["claimed"], np.uint32)
    shared = unpack(bucket["shared"], np.uint32)
    is_unique = _occurs_once(np.concatenate([singletons, shared]))[: len(singletons)]
    doc_ids, n_unique = np.unique(
        unpack(bucket["claimants"], np.int64)[is_unique], return_counts=True
    )
    return pa.table({"doc_id": doc_ids, "n_unique": n_unique})


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = values.argsort()
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_unique = np.ones(len(values), dtype=bool)
    is_unique[order[duplicate_indices]] = is_unique[order[duplicate_indices + 1]] = (
        False
    )
    return is_unique


def _build_spanning_forest(tile: Tile) -> pa.Table:
    """Return each linked document ``a`` with its component root ``b`` and link count in a tile."""
    a, b, _ = tile.links()
    n_links = np.zeros(len(tile.doc_ids), dtype=np.int64)
    np.add.at(n_links, np.append(a, b), tile.copies[np.append(b, a)])
    roots = tile.doc_ids[local_connected_components(len(n_links), a, b)]
    return pa.table({"a": tile.doc_ids, "b": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_tile_pairs(tile: Tile) -> pa.Table:
    a, b, overlap = tile.links()
    return pa.table(
        {
            "doc_id": np.minimum(tile.doc_ids[a], tile.doc_ids[b]),
            "other_id": np.maximum(tile.doc_ids[a], tile.doc_ids[b]),
            "similarity": overlap / (tile.sizes[a] + tile.sizes[b] - overlap),
        }
    )
