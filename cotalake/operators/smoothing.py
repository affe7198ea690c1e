"""Exponential moving averages (EMAs), which are recursive and cannot use a window frame."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from cotalake.schemas import DOUBLE, build_schema


def with_macd(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    fast: int,
    slow: int,
    signal: int,
) -> DataFrame:
    """Add ``ema_<fast>``, ``ema_<slow>``, their difference ``macd`` and its EMA ``macd_signal``.

    An EMA of span ``s`` is seeded with the first value of the series and uses a smoothing factor
    of ``2 / (s + 1)``. Keys and values must not be null.

    Spark sorts the series, and pandas processes many of them per batch. Only the latest EMA state
    is carried between batches, so memory usage does not depend on the length of a series.
    """
    fast_col, slow_col = f"ema_{fast}", f"ema_{slow}"

    def compute_macd(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            state = (
                last_row
                if last_row is not None and last_row[key] == batch[key].iloc[0]
                else {}
            )
            series_ids = pd.factorize(batch[key])[0]
            for name, span in ((fast_col, fast), (slow_col, slow)):
                batch[name] = _compute_ema(
                    batch[value_col], series_ids, span, state.get(name)
                )
            batch["macd"] = batch[fast_col] - batch[slow_col]
            batch["macd_signal"] = _compute_ema(
                batch["macd"], series_ids, signal, state.get("macd_signal")
            )
            last_row = batch.iloc[-1]
            yield batch

    new_fields = dict.fromkeys((fast_col, slow_col, "macd", "macd_signal"), DOUBLE)
    schema = build_schema(
        **{field.name: field.dataType for field in df.schema}, **new_fields
    )
    return (
        df.repartition(key)
        .sortWithinPartitions(key, order_col)
        .mapInPandas(compute_macd, schema)
    )


def _compute_ema(
    values: pd.Series, series_ids, span: int, previous_ema: float | None
) -> pd.Series:
    if previous_ema is not None:
        values = values.copy()
        values.iloc[0] = previous_ema + (values.iloc[0] - previous_ema) * 2 / (span + 1)
    return values.groupby(series_ids).ewm(span=span, adjust=False).mean().droplevel(0)
