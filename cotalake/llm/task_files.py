"""Direct binary file I/O from Spark tasks, on local disk, HDFS or an object store.

Files are renamed to their final path only once complete, and a retried task rewrites the same
files. Spark commits the manifest after all tasks finish, so its presence marks a complete write.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cotalake.sources.files import StoragePath

MANIFEST = "manifest"
FILES_PER_TASK = 4


def resolve_empty_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder, which must be missing or empty."""
    path = StoragePath(spark, folder)
    if path.child_names():
        raise FileExistsError(f"{path} is not empty")
    return str(path)


def get_task_file_path(folder: str, file_index: int, suffix: str) -> str:
    """Return an output path for the current task. Paths sort by partition id, then file index."""
    return f"{folder}/{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing, and rename it to ``path`` on success."""
    filesystem, target_path = _resolve_filesystem(path)
    folder = target_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Write ``files`` as the manifest of ``folder`` and return the stored manifest."""
    files.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed write to ``folder``."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing by file count, since row size does not reflect the work per file."""
    n_files = files.count()
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(1, min(n_files, n_cores), n_files // FILES_PER_TASK))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    # Map Hadoop's s3a and s3n URI schemes to the s3 scheme that Arrow expects.
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", quote(path, safe=":/@")))
