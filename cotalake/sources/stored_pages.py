"""Reader for stored HTTP responses from the listing site."""

from pyspark.sql import DataFrame, SparkSession

from cotalake.schemas import PAGE_SCHEMA


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the URL, fetch time, status and body of each listing capture."""
    return spark.read.schema(PAGE_SCHEMA).parquet(path)
