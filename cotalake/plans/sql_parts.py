"""SQL expressions and common table expressions (CTEs) shared across queries."""

from cotalake.schemas import FUNDS

MEASURES = ", ".join(FUNDS.measures)


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd`` string as a date, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d\\d-\\d\\d') "
        f"AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"
    )


def parse_utc_timestamp_sql(expr: str) -> str:
    """Build SQL that parses ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') "
        f"AND {expr} NOT LIKE '0000%' THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


def nullify_missing_sql(expr: str) -> str:
    """Build SQL that replaces a listing's missing-value placeholders with null."""
    return f"CASE WHEN {expr} NOT IN ('', 'NA', 'N/A') THEN {expr} END"


def parse_number_sql(expr: str, remove_chars: str = ".%") -> str:
    """Build SQL that parses a Brazilian-formatted number, ignoring ``remove_chars``.

    Invalid and non-finite values become null.
    """
    whitespace = "[\\s\\pZ\\x0b\\x1c-\\x1f\\x85]*"
    pattern = f"^{whitespace}([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?){whitespace}$"
    number_expr = (
        f"regexp_extract(translate({expr}, ',{remove_chars}', '.'), '{pattern}', 1)"
    )
    return f"nullif(nullif(try_cast({number_expr} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"


def latest_records_sql(table: str) -> str:
    """Build SQL that selects the latest listing record per scrape date and non-missing ticker."""
    return f"""(
    SELECT * FROM {table} WHERE {nullify_missing_sql("papel")} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listed_on, papel ORDER BY file_id DESC, line_no DESC) = 1)"""


DATED_CTE = (
    f"dated AS (SELECT * FROM fund_snapshots WHERE {parse_date_sql('dt')} IS NOT NULL)"
)

TYPED_CTE = f"""typed AS (
    SELECT papel, segmento, {MEASURES}, {parse_date_sql("data_ingestao")} AS data_ingestao,
           {parse_utc_timestamp_sql("timestamp_ingestao")} AS timestamp_ingestao, fonte, {parse_date_sql("dt")} AS dt
    FROM fund_snapshots)"""

USABLE_CTE = f"""{TYPED_CTE},
usable AS (
    SELECT * FROM typed WHERE papel IS NOT NULL AND segmento IS NOT NULL AND dt IS NOT NULL)"""

PRICES_CTE = f"""{USABLE_CTE},
prices AS (SELECT papel, dt, avg(cotacao) AS price FROM usable WHERE cotacao > 0 GROUP BY ALL)"""

RETURNS_CTE = f"""{PRICES_CTE},
returns AS (
    SELECT papel, dt, lag(dt) OVER days AS previous_dt, price,
           lag(price) OVER days AS previous_price, price / previous_price - 1 AS daily_return
    FROM prices WINDOW days AS (PARTITION BY papel ORDER BY dt)
    QUALIFY previous_price IS NOT NULL)"""
