"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from cotalake.checkpoints import materialize
from cotalake.operators.windows import series_window, cumulative_frame

# A table is broadcast only if its measured size is within both limits.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20

MIN_SALTS = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast."""
    n_rows, n_bytes = df.agg(
        F.count("*"), F.sum(sum(map(_estimate_bytes, df.schema)))
    ).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits. Otherwise joins will shuffle it."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join a lookup table, by broadcast if it is small or else with :func:`salted_join`."""
    lookup_df = materialize(lookup_df)
    if not fits_broadcast(lookup_df):
        return salted_join(rows, lookup_df, join_keys, spread_by)
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    return rows.join(F.broadcast(lookup_df), list(join_keys), "left").select(
        *rows.columns, *value_cols
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting to spread hot keys across tasks.

    Spark's skew join optimization applies only between two plain shuffles, which excludes a table
    that was just aggregated on the join keys. Here each row gets a salt, and a lookup row is
    replicated only for the salts that occur with its key, so rare keys are not multiplied.

    Args:
        rows: The large side. It is read twice, so should be a scan, cached or checkpointed.
        lookup_df: The lookup table with the columns to add. It may be of any size.
        join_keys: The columns to join on. Null keys never match.
        spread_by: Columns of ``rows`` hashed to derive the salt. They should vary within a hot key.
    """
    n_salts = max(
        MIN_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(n_salts)))
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").select(
        *rows.columns, *value_cols
    )


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    key: str,
    event_date_col: str,
    state_date_col: str,
) -> DataFrame:
    """Join each event to its key's latest state on or before the event date, or to nulls if none.

    The inputs are unioned and sorted once, so each event matches at most one state. Both should
    have at most one row per key and date, which bounds a window partition by the number of dates.
    """
    state_cols = [name for name in states_df.columns if name != key]
    tagged_events_df = events_df.withColumns(
        {"_day": F.col(event_date_col), "_is_event": F.lit(True)}
    )
    tagged_states_df = states_df.where(F.col(key).isNotNull()).select(
        key,
        F.col(state_date_col).alias("_day"),
        F.lit(False).alias("_is_event"),
        F.struct(*state_cols).alias("_state"),
    )
    latest_state = F.last("_state", ignorenulls=True).over(
        cumulative_frame(series_window(key, ["_day", "_is_event"]))
    )
    return (
        tagged_events_df.unionByName(tagged_states_df, allowMissingColumns=True)
        .withColumn("_state", latest_state)
        .where("_is_event")
        .select(*events_df.columns, "_state.*")
    )


def _estimate_bytes(column: StructField) -> Column:
    """Estimate a value's size in bytes: one fixed-width slot plus any variable-length data."""
    value = F.col(column.name)
    if isinstance(column.dataType, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(value))
    if isinstance(column.dataType, AtomicType):
        return F.lit(8)
    return 8 + F.zeroifnull(F.octet_length(F.to_json(value)))
