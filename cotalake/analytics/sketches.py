"""Approximate aggregates over the full history, using mergeable sketches to keep shuffles small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.functions.dates import month_start

QUANTILE_MEASURES = ("dividend_yield", "pvp", "liquidez")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A sketch is exact up to 2 ** 14 tickers, and has a standard error of 0.8% above that.
TICKER_SKETCH_BITS = 14


def estimate_sector_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute each measure's exact count and approximate p10, p50 and p90 per month and sector."""
    measure_stats = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_values"),
            F.percentile_approx(
                measure, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("cuts"),
        )
        for measure in QUANTILE_MEASURES
    )
    return (
        snapshots.groupBy(month_start("dt"), "segmento")
        .agg(F.array(*measure_stats).alias("spreads"))
        .select("month_start", "segmento", F.inline("spreads"))
        .where(F.col("n_values") > 0)
        .withColumns(
            {name: F.col("cuts")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("cuts")
    )


def build_daily_ticker_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the row count and a theta sketch of distinct tickers per day and sector.

    Unlike HyperLogLog, a theta estimate depends only on the set of tickers and not on their
    order. Tickers are hashed first because the sketch ignores empty strings.
    """
    return snapshots.groupBy("dt", "segmento").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(F.xxhash64("papel"), TICKER_SKETCH_BITS).alias("tickers"),
    )


def estimate_active_tickers(sketches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers at every level of a sector-by-month cube."""
    scopes = F.lit(["sector_month", "sector", "month", "all"])
    ticker_count = F.theta_sketch_estimate(
        F.theta_union_agg("tickers", TICKER_SKETCH_BITS)
    )
    return (
        sketches.withColumn("month_start", month_start("dt"))
        .cube("segmento", "month_start")
        .agg(
            F.get(scopes, F.grouping_id().cast("int")).alias("scope"),
            F.sum("n_rows").alias("n_rows"),
            ticker_count.alias("n_tickers"),
        )
        .select("scope", "segmento", "month_start", "n_rows", "n_tickers")
    )


def find_frequent_tickers(snapshots: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all tickers with at least ``share`` of a month's rows, and none with under half that.

    Uses one frequent-items sketch per month instead of a count per ticker. The sketch is sized to
    keep its error below ``share / 10``, so a threshold of ``0.75 * share`` meets both guarantees.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("papel"),
        F.lit(round(2 / share)),
        F.lit(round(40 / share)),
    )
    return (
        snapshots.groupBy(month_start("dt"))
        .agg(top_k.alias("top"), F.count("*").alias("month_rows"))
        .select("month_start", F.inline("top").alias("papel", "n_rows"), "month_rows")
        .where(F.col("n_rows") >= 0.75 * share * F.col("month_rows"))
    )
