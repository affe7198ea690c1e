"""Binary token shards that support random access, counting and search without full decoding.

A shard is one Zstandard-compressed Arrow file with a single row: the ``doc_ids`` and ``lengths`` of
its documents, and the ``alphabet`` and ``planes`` of a wavelet matrix over their token ids. The
reader functions take the manifest that :func:`write_token_shards` stores and returns.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.llm.arrays import lengths_to_offsets, slice_by_weight
from cotalake.llm.batches import (
    ROW_BYTES,
    Batches,
    release_memory,
    small_batches,
    iter_text_slices,
)
from cotalake.llm.inputs import text_or_empty
from cotalake.llm.task_files import (
    commit_manifest,
    create_file,
    resolve_empty_output_folder,
    open_file,
    repartition_files,
    get_task_file_path,
)
from cotalake.llm.tokenizing import create_encoder
from cotalake.llm.wavelet import BitPlane, WaveletMatrix
from cotalake.sources.files import StoragePath

SUFFIX = ".tokens"

# Use large tasks because the encoder speeds up as its word cache warms.
TASK_BYTES = 80 * 2**20
SLICE_BYTES = 2 * 2**20
BATCH_TOKENS = 2**19


class Shard(NamedTuple):
    """A loaded shard. Document ``n`` spans token positions ``[bounds[n], bounds[n + 1])``."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    tokens: WaveletMatrix

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each token position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**21,
) -> DataFrame:
    """Tokenize all texts into shards, in ascending ``doc_id`` order, and return the manifest.

    The manifest lists each shard's ``path``, ``n_documents``, ``n_tokens`` and global ``start``
    offset. Null or empty texts encode to just ``end_id``. Documents are never split, so an oversized
    one gets its own, larger shard. Rows with a null id are dropped. Rows with duplicate ids are all
    written consecutively, since source mixing oversamples on purpose. Empty input writes no shards.

    Args:
        documents: A DataFrame with ``doc_id`` and ``text``. Other columns are ignored.
        folder: A missing or empty folder accessible to all executors.
        tokenizer_file: The URI of a ``tokenizers`` JSON file. Its contents are sent to the
            executors, so they need no local copy.
        end_id: The end-of-document token id, appended to each document.
        shard_tokens: The maximum number of tokens per shard.
    """
    spark = documents.sparkSession
    folder = resolve_empty_output_folder(spark, folder)
    write_partition = partial(
        _write_partition_shards,
        folder=folder,
        definition=StoragePath(spark, tokenizer_file).read_text(),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty()).dropna(
        subset="doc_id"
    )
    shards = _sort_globally(texts).mapInArrow(
        write_partition, "path string, n_documents long, n_tokens long"
    )
    with small_batches(spark):
        shards = materialize(shards.withColumn("task", F.spark_partition_id()))
    return commit_manifest(_with_start_offsets(shards), folder)


def open_shard(path: str) -> Shard:
    """Load one shard. This needs no Spark session, so a training job can call it too."""
    with open_file(path) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    doc_ids, lengths, alphabet, planes = (column[0].values for column in batch.columns)
    offsets = lengths_to_offsets(lengths.to_numpy())
    planes = [
        BitPlane(np.frombuffer(bits.as_buffer(), np.uint8), int(offsets[-1]))
        for bits in planes
    ]
    return Shard(
        doc_ids.to_numpy(), offsets, WaveletMatrix(alphabet.to_numpy(), planes)
    )


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def decode_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
        token_ids = shard.tokens.decode().astype("<u4", copy=False)
        lengths = np.diff(shard.bounds)
        offsets = shard.bounds[:-1]
        for rows in slice_by_weight(lengths, BATCH_TOKENS):
            yield {
                "doc_id": shard.doc_ids[rows],
                "start": shard_start + offsets[rows],
                "n_tokens": lengths[rows],
                "ids": [
                    token_ids[offset : offset + n].tobytes()
                    for offset, n in zip(offsets[rows], lengths[rows])
                ],
            }

    return _map_shards(
        manifest, decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_span(manifest: DataFrame, start: int, end: int) -> DataFrame:
    """Read the ``token`` and ``doc_id`` at each ``position`` in ``[start, end)``.

    Only shards that overlap the range are opened.
    """

    def read_tokens(shard: Shard, shard_start: int) -> Iterator[dict]:
        stop = min(end - shard_start, len(shard.tokens))
        for offset in range(max(start - shard_start, 0), stop, BATCH_TOKENS):
            positions = np.arange(offset, min(offset + BATCH_TOKENS, stop))
            yield {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids[shard.documents_at(positions)],
                "token": shard.tokens.access(positions).astype(np.int64),
            }

    overlapping_shards = manifest.where(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    )
    return _map_shards(
        overlapping_shards, read_tokens, "position long, doc_id long, token long"
    )


def count_tokens(manifest: DataFrame, tokens: Sequence[int]) -> DataFrame:
    """Return ``n_occurrences`` for each given ``token``, using rank queries instead of decoding."""
    unique_tokens = np.unique(np.array(tokens, dtype=np.int64))

    def count_in_shard(shard: Shard, _: int) -> Iterator[dict]:
        yield {
            "token": unique_tokens,
            "n": np.fromiter(map(shard.tokens.count, unique_tokens), np.int64),
        }

    shard_counts = _map_shards(manifest, count_in_shard, "token long, n long")
    return shard_counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))


def find_token(manifest: DataFrame, token: int) -> DataFrame:
    """Find every occurrence of a token id using wavelet matrix select queries.

    Each row has the global ``position``, the ``doc_id`` and the ``offset`` within that document.
    """

    def find_in_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
        positions = shard.tokens.occurrences(token)
        doc_indices = shard.documents_at(positions)
        yield {
            "position": shard_start + positions,
            "doc_id": shard.doc_ids[doc_indices],
            "offset": positions - shard.bounds[doc_indices],
        }

    return _map_shards(
        manifest, find_in_shard, "position long, doc_id long, offset long"
    )


def _sort_globally(texts: DataFrame) -> DataFrame:
    """Range-partition and sort rows. The input partition id lets duplicates span partitions."""
    n_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 0
    )
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = (
        max(n_bytes // TASK_BYTES, min(n_bytes // SLICE_BYTES, n_cores - 1)) + 1
    )
    sort_keys = ["doc_id", "version", "origin"]
    keyed_texts = texts.withColumns(
        {"version": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_texts = keyed_texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_texts.select("doc_id", "text")


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global token offset: its task's offset plus its offset within the task."""
    task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy("path")
    ) - F.col("n_tokens")
    return shards.join(task_totals.withColumn("before", task_offset), "task").select(
        "path",
        (F.col("before") + local_offset).alias("start"),
        "n_documents",
        "n_tokens",
    )


def _write_partition_shards(
    batches: Batches, folder: str, definition: str, end_id: int, shard_tokens: int
) -> Batches:
    encoder = create_encoder(definition, end_id)
    encoded_batches = (
        (batch["doc_id"].to_numpy().copy(), *encoder.encode(batch["text"]))
        for batch in iter_text_slices(batches, SLICE_BYTES)
    )
    for shard_index, (doc_ids, token_ids, lengths) in enumerate(
        _pack_shards(encoded_batches, shard_tokens)
    ):
        path = get_task_file_path(folder, shard_index, SUFFIX)
        _write_shard(path, doc_ids, lengths, WaveletMatrix.of(token_ids))
        release_memory()
        yield pa.record_batch(
            {
                "path": [path],
                "n_documents": [len(doc_ids)],
                "n_tokens": [len(token_ids)],
            }
        )


def _pack_shards(
    encoded_batches: Iterable[tuple], shard_tokens: int
) -> Iterator[tuple]:
    """Repack ``(doc_ids, token_ids, lengths)`` batches into shard-sized batches."""
    pending = None
    for batch in encoded_batches:
        doc_ids, token_ids, lengths = (
            map(np.concatenate, zip(pending, batch)) if pending else batch
        )
        offsets = lengths_to_offsets(lengths)
        *full_shards, pending = (
            (
                doc_ids[rows],
                token_ids[offsets[rows.start] : offsets[rows.stop]],
                lengths[rows],
            )
            for rows in slice_by_weight(lengths, shard_tokens)
        )
        yield from full_shards
    if pending:
        yield pending


def _write_shard(
    path: str, doc_ids: np.ndarray, lengths: np.ndarray, tokens: WaveletMatrix
) -> None:
    batch = pa.record_batch(
        {
            "doc_ids": [doc_ids],
            "lengths": [lengths.astype(np.int64)],
            "alphabet": [tokens.alphabet],
            "planes": [[plane.packed.tobytes() for plane in tokens.planes]],
        }
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with create_file(path) as file, pa.ipc.new_file(
        file, batch.schema, options=options
    ) as writer:
        writer.write(batch)


def _map_shards(
    manifest: DataFrame,
    process_shard: Callable[[Shard, int], Iterable[dict]],
    schema: str,
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from map(
                    pa.record_batch,
                    process_shard(open_shard(entry["path"]), entry["start"]),
                )

    return repartition_files(manifest.select("path", "start")).mapInArrow(
        process_partition, schema
    )
