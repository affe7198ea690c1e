"""Temporary output locations for named queries."""

from functools import cached_property

from pyspark.sql import SparkSession

from cotalake.checkpoints import create_run_folder
from cotalake.sources.catalog import Table, create_database


class Workspace:
    """A temporary folder and database for one run. Files are deleted when the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = create_run_folder(spark)

    def folder(self, name: str) -> str:
        """Return the path of a folder inside the workspace."""
        return f"{self._root}/{name}"

    @cached_property
    def database(self) -> str:
        """The workspace database, created on first access and named after the root folder."""
        name = self._root.rpartition("/")[2]
        create_database(self._spark, name, self.folder("database"))
        return name

    def table(self, name: str, partition_by: tuple[str, ...] = ()) -> Table:
        """Return a table definition in this workspace without creating the table."""
        return Table(self.database, name, self.folder(name), partition_by)
