"""End-to-end daily pipeline, from newly stored pages to queryable indicators."""

from pyspark.sql import SparkSession

from cotalake.jobs.ingest import run_ingest
from cotalake.jobs.refine import BY_DAY, RefinedTables, update_refined
from cotalake.operators.snapshots import DEFAULT_SOURCE
from cotalake.sources.files import validate_no_path_overlap
from cotalake.sources.raw_history import register_history


def run_daily(
    spark: SparkSession,
    pages_path: str,
    raw_folder: str,
    database: str,
    output_folder: str,
    source: str = DEFAULT_SOURCE,
    partition_by: tuple[str, ...] = BY_DAY,
) -> RefinedTables:
    """Ingest fund pages, register the new date partitions in the catalog and refine them.

    Only the first run refines the full history. Each stage overwrites its output, and partitions
    are marked as refined only at the very end, so a run interrupted at any point can be retried.
    """
    validate_no_path_overlap(spark, raw_folder, output_folder)
    run_ingest(spark, pages_path, raw_folder, source)
    register_history(spark, raw_folder, database)
    tables = RefinedTables(database, output_folder, partition_by)
    update_refined(spark, raw_folder, tables)
    return tables
