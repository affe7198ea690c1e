"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they work on any path that Spark can read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """An absolute path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def contains(self, other: StoragePath) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{str(self).rstrip('/')}/")

    def child_names(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._files.listStatus(self._path)
        )

    def write_text(self, text: str = "") -> None:
        """Write a small text file, creating parent folders as needed."""
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename a file or folder, creating the target's parent folders as needed."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def create_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. The path must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def validate_no_path_overlap(spark: SparkSession, *folders: str) -> None:
    """Raise if any two folders are equal or nested, as overwriting one would replace the other."""
    paths = [StoragePath(spark, folder) for folder in folders]
    for index, path in enumerate(paths):
        for other in paths[index + 1 :]:
            if path.contains(other) or other.contains(path):
                raise ValueError(f"{path} and {other} must be separate folders")
