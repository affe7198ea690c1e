"""Build daily stock price bars from a feed that contains duplicates and corrections."""

from pyspark.sql import DataFrame

from cotalake.operators.ranking import max_row_per_group
from cotalake.operators.refined import rename_columns
from cotalake.operators.snapshots import drop_null_keys
from cotalake.operators.windows import moving_average, series_window
from cotalake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema

BAR_KEY = ("papel", "trade_date")
PRICES = ("close", "high", "low", "open")
MOVING_AVERAGE_BARS = 3

# Keep the most recently processed version. Prices and volume are only deterministic tie-breakers.
DEDUP_ORDER = ("data_processamento", *(f"{price}_price" for price in PRICES), "volume")

# Schema of the published price bar table.
PRICE_BAR_SCHEMA = build_schema(
    papel=STRING,
    date=DATE,
    **dict.fromkeys(PRICES, DOUBLE),
    volume=LONG,
    media_movel_3_dias=DOUBLE,
    data_processamento=TIMESTAMP,
)


def deduplicate_bars(feed: DataFrame) -> DataFrame:
    """Return the most recently processed bar per ticker and day, without merging versions."""
    return max_row_per_group(drop_null_keys(feed, BAR_KEY), BAR_KEY, DEDUP_ORDER)


def build_price_bar_table(feed: DataFrame) -> DataFrame:
    """Return deduplicated bars in the published schema, with a 3-bar moving average of the close."""
    column_mapping = {"trade_date": "date"} | {
        f"{price}_price": price for price in PRICES
    }
    moving_avg = moving_average(
        "close", series_window(order=["date"]), MOVING_AVERAGE_BARS
    )
    bars = rename_columns(deduplicate_bars(feed), column_mapping)
    return bars.withColumn("media_movel_3_dias", moving_avg).select(
        PRICE_BAR_SCHEMA.names
    )
