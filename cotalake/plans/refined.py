"""Publishing and querying the refined tables."""

from pyspark.sql import DataFrame, SparkSession

from cotalake.jobs.daily_run import run_daily
from cotalake.jobs.late_snapshots import merge_late, publish_on_time
from cotalake.jobs.refine import BY_DAY, RefinedTables, read_refined, run_refine
from cotalake.jobs.refined_queries import (
    read_all_rows,
    preview_rows,
    compute_control_totals,
    read_latest_rows,
)
from cotalake.operators.refined import (
    select_daily_series,
    build_daily_summary,
    build_fund_detail,
    temporal_indicators,
)
from cotalake.plans.inputs import load_fund_history, write_raw_history, table_path
from cotalake.plans.sql_parts import USABLE_CTE
from cotalake.plans.workspace import Workspace
from cotalake.sources.catalog import Table, publish_table
from cotalake.sources.raw_history import register_history

Layout = tuple[str, ...]


def publish_daily_summary(
    spark: SparkSession, data_dir: str, layout: Layout = BY_DAY
) -> DataFrame:
    """Publish counts, averages and totals by date, ticker and sector."""
    return read_all_rows(spark, _publish_summary(spark, data_dir, layout))


DAILY_SUMMARY_SQL = f"""
WITH {USABLE_CTE}
SELECT dt, papel, segmento, count(*) AS qtd_registros, avg(cotacao) AS cotacao_media,
       sum(valor_de_mercado) AS valor_mercado_total, avg(ffo_yield) AS ffo_yield_medio,
       avg(dividend_yield) AS dividend_yield_medio, avg(pvp) AS pvp_medio,
       sum(liquidez) AS liquidez_total, avg(cap_rate) AS cap_rate_medio,
       max(vacancia_media) AS vacancia_media_max, avg(preco_m2) AS preco_m2_medio,
       avg(aluguel_m2) AS aluguel_m2_medio
FROM usable GROUP BY dt, papel, segmento
"""


def publish_fund_detail(
    spark: SparkSession, data_dir: str, layout: Layout = BY_DAY
) -> DataFrame:
    """Publish all valid raw rows, casting types and renaming the price and liquidity columns."""
    return read_refined(spark, _publish_detail(spark, data_dir, layout))


FUND_DETAIL_SQL = f"""
WITH {USABLE_CTE}
SELECT * RENAME (cotacao AS preco_cota, liquidez AS liquidez_diaria) FROM usable
"""


def publish_temporal_indicators(
    spark: SparkSession, data_dir: str, layout: Layout = BY_DAY
) -> DataFrame:
    """Publish each ticker's moving average, daily change, all-time high and low, and age."""
    return read_all_rows(spark, _publish_indicators(spark, data_dir, layout))


DAILY_SERIES_SQL = f"""
WITH {USABLE_CTE}
SELECT dt, papel, segmento, avg(cotacao) AS cotacao_media_dia,
       sum(valor_de_mercado) AS valor_mercado_total_dia,
       avg(dividend_yield) AS dividend_yield_medio_dia
FROM usable GROUP BY dt, papel, segmento
"""

TEMPORAL_INDICATORS_SQL = f"""
SELECT *, avg(cotacao_media_dia) OVER (days ROWS 6 PRECEDING) AS media_movel_7d_cotacao,
       cotacao_media_dia - lag(cotacao_media_dia) OVER days AS diferenca_vs_dia_anterior,
       max(cotacao_media_dia) OVER ticker AS cotacao_max_periodo,
       min(cotacao_media_dia) OVER ticker AS cotacao_min_periodo,
       (dt - min(dt) OVER ticker)::INT AS dias_desde_primeiro_registro
FROM ({DAILY_SERIES_SQL})
WINDOW ticker AS (PARTITION BY papel), days AS (PARTITION BY papel ORDER BY dt, segmento)
"""


def refine_fund_tables(
    spark: SparkSession, data_dir: str, layout: Layout = BY_DAY
) -> DataFrame:
    """Run the refine job on the raw history table and return the output tables' control totals."""
    workspace = Workspace(spark)
    raw_table = register_history(
        spark, write_raw_history(spark, data_dir, workspace), workspace.database
    )
    output_folder = workspace.folder("refined")
    tables = run_refine(
        spark, raw_table.sql_name, workspace.database, output_folder, layout
    )
    return compute_control_totals(spark, tables)


CONTROL_TOTALS_SQL = f"""
SELECT table_name, dt, count(*) AS n_rows, count(DISTINCT papel) AS n_tickers,
       sum(price) AS price_total
FROM (
    SELECT 'summary' AS table_name, dt, papel, cotacao_media AS price FROM ({DAILY_SUMMARY_SQL})
    UNION ALL SELECT 'detail', dt, papel, preco_cota FROM ({FUND_DETAIL_SQL})
    UNION ALL SELECT 'temporal', dt, papel, media_movel_7d_cotacao FROM ({TEMPORAL_INDICATORS_SQL})
) GROUP BY table_name, dt
"""


def daily_run_pages_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fund pages into the raw history, refine it, and return the temporal table."""
    workspace = Workspace(spark)
    tables = run_daily(
        spark,
        pages_path=table_path(data_dir, "fund_pages"),
        raw_folder=write_raw_history(spark, data_dir, workspace),
        database=workspace.database,
        output_folder=workspace.folder("refined"),
    )
    return read_all_rows(spark, tables.temporal)


def merge_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the temporal table from on-time rows, then merge the late-arriving rows."""
    snapshots_df = load_fund_history(spark, data_dir)
    table = _create_refined_tables(spark, BY_DAY).temporal
    publish_on_time(snapshots_df, table)
    merge_late(snapshots_df, table)
    return read_all_rows(spark, table)


MERGED_INDICATORS_SQL = f"""
WITH {USABLE_CTE}
SELECT * FROM ({TEMPORAL_INDICATORS_SQL}) JOIN (
    SELECT dt, papel, segmento, bool_and(coalesce(data_ingestao > dt, false)) AS inserted
    FROM usable GROUP BY dt, papel, segmento
) USING (dt, papel, segmento)
"""


def latest_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary table and return its latest 20 rows."""
    return read_latest_rows(spark, _publish_summary(spark, data_dir))


LATEST_SUMMARY_SQL = f"{DAILY_SUMMARY_SQL} ORDER BY dt DESC, papel, segmento LIMIT 20"


def latest_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the temporal table and return its latest 20 rows."""
    return read_latest_rows(spark, _publish_indicators(spark, data_dir))


LATEST_INDICATORS_SQL = (
    f"{TEMPORAL_INDICATORS_SQL} ORDER BY dt DESC, papel, segmento LIMIT 20"
)


def preview_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the detail table and return 20 arbitrary rows."""
    return preview_rows(spark, _publish_detail(spark, data_dir))


def _create_refined_tables(spark: SparkSession, layout: Layout) -> RefinedTables:
    workspace = Workspace(spark)
    return RefinedTables(workspace.database, workspace.folder("refined"), layout)


def _publish_summary(
    spark: SparkSession, data_dir: str, layout: Layout = BY_DAY
) -> Table:
    table = _create_refined_tables(spark, layout).summary
    publish_table(build_daily_summary(load_fund_history(spark, data_dir)), table)
    return table


def _publish_detail(
    spark: SparkSession, data_dir: str, layout: Layout = BY_DAY
) -> Table:
    table = _create_refined_tables(spark, layout).detail
    publish_table(build_fund_detail(load_fund_history(spark, data_dir)), table)
    return table


def _publish_indicators(
    spark: SparkSession, data_dir: str, layout: Layout = BY_DAY
) -> Table:
    table = _create_refined_tables(spark, layout).temporal
    daily_series_df = select_daily_series(
        build_daily_summary(load_fund_history(spark, data_dir))
    )
    publish_table(temporal_indicators(daily_series_df), table)
    return table
