"""Backfill an incremental job by replaying a stored table in batches."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotalake.streaming.folders import WatchedFolder

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame,
    group_keys: Sequence[Column | str],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Iterator[DataFrame]:
    """Assign every row to exactly one batch by hash. Batches are not in chronological order.

    Rows with the same ``group_keys``, such as those from one load, go to the same batch.
    """
    batch_index = F.pmod(F.xxhash64(*group_keys), F.lit(num_batches))
    return (df.where(batch_index == index) for index in range(num_batches))


def append_files(rows: DataFrame, folder: str) -> None:
    """Append rows to a folder as new Parquet files."""
    rows.write.parquet(folder, mode="append")


def replay(
    batches: Iterator[DataFrame],
    inbox: WatchedFolder,
    start_job: Callable[[], StreamingQuery],
    land: Callable[[DataFrame, str], None] = append_files,
) -> None:
    """Write each batch to the inbox and run the job to completion, restarting it for each batch."""
    for batch_df in batches:
        land(batch_df, inbox.folder)
        start_job().awaitTermination()
