"""Build the refined detail, summary and temporal tables from valid snapshots."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from cotalake.operators.windows import (
    change_from_previous,
    days_since_first,
    moving_average,
    period_extremes,
    series_window,
)
from cotalake.schemas import SNAPSHOT_KEY

MOVING_AVERAGE_ROWS = 7

# Floating-point sums are order-dependent, so recomputed values are compared with these tolerances.
ABSOLUTE_NOISE, RELATIVE_NOISE = 1e-6, 1e-9

# Summary table measures in column order, as (output column, aggregate function, raw measure).
SUMMARY_MEASURES = (
    ("cotacao_media", "avg", "cotacao"),
    ("valor_mercado_total", "sum", "valor_de_mercado"),
    ("ffo_yield_medio", "avg", "ffo_yield"),
    ("dividend_yield_medio", "avg", "dividend_yield"),
    ("pvp_medio", "avg", "pvp"),
    ("liquidez_total", "sum", "liquidez"),
    ("cap_rate_medio", "avg", "cap_rate"),
    ("vacancia_media_max", "max", "vacancia_media"),
    ("preco_m2_medio", "avg", "preco_m2"),
    ("aluguel_m2_medio", "avg", "aluguel_m2"),
)

# Column name mappings: raw to detail table, and summary to temporal table.
DETAIL_NAMES = {"cotacao": "preco_cota", "liquidez": "liquidez_diaria"}
SERIES_NAMES = {
    "cotacao_media": "cotacao_media_dia",
    "valor_mercado_total": "valor_mercado_total_dia",
    "dividend_yield_medio": "dividend_yield_medio_dia",
}


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order. Unlike Spark, raise if a source column is missing."""
    missing = sorted(set(column_mapping) - set(df.columns))
    if missing:
        raise ValueError(f"cannot rename missing columns: {', '.join(missing)}")
    return df.withColumnsRenamed(dict(column_mapping))


def build_fund_detail(snapshots: DataFrame) -> DataFrame:
    """Rename price and liquidity to their published names, keeping all rows including duplicates."""
    return rename_columns(snapshots, DETAIL_NAMES)


def build_daily_summary(
    snapshots: DataFrame, *, mergeable: bool = False, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the row count and measures by day, ticker and sector, including duplicate rows.

    With ``mergeable``, each mean also gets its non-null count as ``n_<measure>``, which
    :func:`merge_summaries` requires.

    ``dealt_by`` lists columns that the input is already partitioned by, which avoids a shuffle.
    They must be constant within each group.
    """
    measures = [
        F.call_function(aggregate, F.col(measure)).alias(name)
        for name, aggregate, measure in SUMMARY_MEASURES
    ]
    weights = [
        F.count(measure).alias(f"n_{measure}")
        for _, aggregate, measure in SUMMARY_MEASURES
        if mergeable and aggregate == "avg"
    ]
    grouped = snapshots.groupBy(*SNAPSHOT_KEY, *dealt_by)
    return grouped.agg(F.count("*").alias("qtd_registros"), *measures, *weights).drop(
        *dealt_by
    )


def merge_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two mergeable summaries into the summary of the union of their source rows."""
    measures = [F.sum("qtd_registros").alias("qtd_registros")]
    weights = []
    for name, aggregate, measure in SUMMARY_MEASURES:
        if aggregate == "avg":
            weight = f"n_{measure}"
            merged = F.try_divide(F.sum(F.col(name) * F.col(weight)), F.sum(weight))
            weights.append(F.sum(weight).alias(weight))
        else:
            merged = F.call_function(aggregate, F.col(name))
        measures.append(merged.alias(name))
    return left.unionByName(right).groupBy(*SNAPSHOT_KEY).agg(*measures, *weights)


def select_daily_series(summary: DataFrame) -> DataFrame:
    """Select the daily price, market value and yield used as input to the temporal indicators.

    All three are summary columns, so using a published summary avoids scanning the raw rows.
    For an unpublished summary, Catalyst prunes the other aggregates down to the scan.
    """
    return rename_columns(summary.select(*SNAPSHOT_KEY, *SERIES_NAMES), SERIES_NAMES)


def ticker_window() -> WindowSpec:
    """Return a per-ticker window ordered by day, then sector. Two sectors on a day are two rows."""
    return series_window(order=["dt", "segmento"])


def temporal_indicators(daily_df: DataFrame) -> DataFrame:
    """Add the moving average, price change, all-time high and low, and days since the first row.

    Periods are counted in rows, not days: gaps are not filled.
    """
    price_col = "cotacao_media_dia"
    window = ticker_window()
    max_price, min_price = period_extremes(price_col, window)
    return daily_df.withColumns(
        {
            "media_movel_7d_cotacao": moving_average(
                price_col, window, MOVING_AVERAGE_ROWS
            ),
            "diferenca_vs_dia_anterior": change_from_previous(price_col, window),
            "cotacao_max_periodo": max_price,
            "cotacao_min_periodo": min_price,
            "dias_desde_primeiro_registro": days_since_first("dt", window),
        }
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed keys with their ``change`` type: ``insert``, ``update`` or ``delete``.

    The non-key columns of ``after`` are compared and returned with their new values, or with their
    previous values for deletes.
    """
    value_cols = [name for name in after.columns if name not in SNAPSHOT_KEY]

    def has_changed(name: str) -> Column:
        old, new = (F.col(f"{side}.{name}").cast("double") for side in ("old", "new"))
        tolerance = ABSOLUTE_NOISE + RELATIVE_NOISE * F.greatest(F.abs(old), F.abs(new))
        return ~old.eqNullSafe(new) & ~(F.abs(old - new) < tolerance).eqNullSafe(True)

    old_df, new_df = (
        df.select(*SNAPSHOT_KEY, F.struct(*value_cols).alias(side))
        for side, df in (("old", before), ("new", after))
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(reduce(operator.or_, map(has_changed, value_cols)), "update")
    )
    return (
        old_df.join(new_df, list(SNAPSHOT_KEY), "full")
        .withColumns({"change": change_type, "last": F.coalesce("new", "old")})
        .where(F.col("change").isNotNull())
        .select(*SNAPSHOT_KEY, "change", "last.*")
    )
