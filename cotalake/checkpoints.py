"""Reliable checkpointing, so that intermediate results survive executor loss.

Checkpoints are stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cotalake.sources.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, setting it on the context if needed.

    It may be left unset only in local mode, which falls back to a temporary folder that is
    removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = f"{tempfile.gettempdir()}/cotalake-{uuid.uuid4().hex}"
        StoragePath(spark, folder).create_temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_run_folder(spark: SparkSession) -> str:
    """Create a subfolder of the checkpoint folder, to be removed when the application ends."""
    folder = (
        StoragePath(spark, get_checkpoint_folder(spark)) / f"run_{uuid.uuid4().hex}"
    )
    folder.create_temporary_folder()
    return str(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet and read it back, for iterative algorithms.

    A checkpoint keeps its plan's size estimate, and joins multiply estimates. After a dozen
    iterations they have millions of digits and planning stalls. Parquet resets to the actual size.
    """
    folder = f"{create_run_folder(df.sparkSession)}/pass"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
