"""Table inspection helpers: column profiles, previews and latest rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.operators.ranking import top_n_per_group


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ``position``, name, type, non-null count and total row count."""
    counts_df = df.agg(
        F.count("*").alias("n_rows"), F.array(*map(F.count, df.columns)).alias("counts")
    )
    names, dtypes = zip(*df.dtypes, strict=True)
    return counts_df.select(
        F.posexplode("counts").alias("index", "non_null"), "n_rows"
    ).select(
        (F.col("index") + 1).alias("position"),
        F.get(F.lit(list(names)), "index").alias("column_name"),
        F.get(F.lit(list(dtypes)), "index").alias("dtype"),
        "non_null",
        "n_rows",
    )


def preview(
    df: DataFrame, order_by: Sequence[str], n: int = 5, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of a table, or of each group if ``per`` is given."""
    if per:
        return top_n_per_group(df, per, order_by, n).drop("place")
    return df.orderBy(*order_by).limit(n)


def latest_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Return the latest ``n`` rows of a summary or temporal table.

    Ties are broken by ticker and sector.
    """
    return df.orderBy(F.desc("dt"), "papel", "segmento").limit(n)
