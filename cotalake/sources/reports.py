"""Reports of the input records that a job rejected."""

import logging

from pyspark.sql import DataFrame

from cotalake.sources.parquet import overwrite_folder

logger = logging.getLogger(__name__)


class RejectedInputError(ValueError):
    """Raised when a job rejects input and ``fail_on_rejects`` is enabled."""


def default_report_folder(output_folder: str) -> str:
    """Return a sibling of the output folder, so that readers of the output never load reports."""
    return f"{output_folder.rstrip('/')}_rejected"


def write_reject_report(
    rejected_df: DataFrame, folder: str, subject: str, fail_on_rejects: bool = False
) -> dict[str, int]:
    """Overwrite the report with all rejected records and log the count per ``reason``.

    Rejects can be as large as the input, so they are written to Parquet. Only the counts are
    collected and returned, since each job has a small, fixed set of reasons.
    """
    overwrite_folder(rejected_df, folder)
    report_df = rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(folder)
    counts = dict(sorted(report_df.groupBy("reason").count().collect()))
    if counts:
        message = f"rejected {subject}: {counts}; listed in {folder}"
        if fail_on_rejects:
            raise RejectedInputError(message)
        logger.warning(message)
    return counts
