"""Source, trigger and checkpoint settings for streaming from a folder of Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cotalake.sources.files import StoragePath, validate_no_path_overlap
from cotalake.sources.parquet import DATA_FILE_GLOB


@dataclass(frozen=True)
class WatchedFolder:
    """An input folder and its streaming configuration.

    Attributes:
        folder: The input folder. Only files ending in ``.parquet`` are read.
        state_folder: The checkpoint location, used to resume after a restart.
        interval: The trigger interval, such as ``"5 minutes"``. If unset, the job processes all
            available files and stops.
        max_files_per_batch: The file limit per micro-batch, used to split up a backlog.
        max_file_age: Spark tracks file names in memory until they are this much older than the
            newest file, and skips older files. Copied files may have old timestamps, so by default
            nothing expires. Set a duration such as ``"30d"`` to bound memory usage.
    """

    folder: str
    state_folder: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    max_file_age: str = "36500d"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read new files as a streaming DataFrame with an explicit schema."""
        reader = spark.readStream.schema(schema).option(
            "pathGlobFilter", DATA_FILE_GLOB
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.option("maxFileAge", self.max_file_age).parquet(self.folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """A writer with this folder's restart state and pace."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option(
            "checkpointLocation", self.state_folder
        ).trigger(**trigger)

    def merge_into(
        self,
        output_folder: str,
        stream: DataFrame,
        merge_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Call ``merge_batch`` with each micro-batch and a batch ID that is stable across retries.

        The output is the job's only state. These jobs accept arbitrarily late data, so a state
        store could never evict entries and would grow without bound.
        """
        spark = stream.sparkSession
        validate_no_path_overlap(spark, self.folder, self.state_folder, output_folder)
        checkpoint = StoragePath(spark, self.state_folder)
        output = StoragePath(spark, output_folder)
        if output.child_names() and not (checkpoint / "metadata").exists():
            raise ValueError(
                f"{output} was not written with the restart state in {checkpoint}"
            )
        return (
            self.writer(stream)
            .foreachBatch(
                lambda batch_df, batch_id: merge_batch(batch_df, f"batch-{batch_id}")
            )
            .start()
        )
