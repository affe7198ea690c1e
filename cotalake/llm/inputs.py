"""Shared input normalization, so all operators handle null, invalid and duplicate data alike."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.operators.ranking import max_row_per_group


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Return one row per ID, with the ID cast to long and the given columns.

    Rows with a null ID are dropped, since results could not reference them. For duplicate IDs, the
    row with the greatest values is kept. Only the IDs are shuffled unless duplicates exist.
    """
    df = df.select(F.col(id_column).cast("long"), *columns).dropna(subset=id_column)
    if df.groupBy(id_column).count().where(F.col("count") > 1).isEmpty():
        return df
    return max_row_per_group(df, [id_column], df.columns)


def get_document_texts(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ID, with null texts as empty strings."""
    return deduplicate_by_id(documents_df, "doc_id", text_or_empty())


def sample_ids(documents_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``size`` values of ``doc_id``, independent of partitioning."""
    return (
        documents_df.select("doc_id")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(size)
    )
