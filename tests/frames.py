"""Fund history as pandas DataFrames, computed independently of the library to validate estimates."""

import pandas as pd

from cotalake.plans.sql_parts import RETURNS_CTE, USABLE_CTE
from tests.comparing import run_sql


def load_usable_rows(data_dir: str) -> pd.DataFrame:
    sql = f"WITH {USABLE_CTE} SELECT *, date_trunc('month', dt)::DATE AS month_start FROM usable"
    return run_sql(sql, data_dir).to_pandas()


def load_plausible_returns(data_dir: str) -> pd.DataFrame:
    """Load daily returns within +/-50%, pivoted to one row per day and one column per ticker."""
    sql = f"WITH {RETURNS_CTE} SELECT * FROM returns WHERE abs(daily_return) <= 0.5"
    returns = run_sql(sql, data_dir).to_pandas()
    return returns.pivot(index="dt", columns="papel", values="daily_return")


def load_standardized_profiles(data_dir: str) -> pd.DataFrame:
    measures = ["dividend_yield", "pvp", "cap_rate", "vacancia_media"]
    means = load_usable_rows(data_dir).groupby("papel")[measures].mean().dropna()
    return ((means - means.mean()) / means.std(ddof=0)).fillna(0)
