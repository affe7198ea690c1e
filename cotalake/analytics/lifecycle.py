"""Ticker lifecycle analytics: coverage gaps, sector changes and ticker changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.analytics.prices import compute_daily_prices, with_returns
from cotalake.checkpoints import materialize
from cotalake.operators.calendar import with_calendar
from cotalake.operators.graphs import resolve_chains
from cotalake.operators.joins import lookup_join
from cotalake.operators.windows import with_run_id, series_window
from cotalake.schemas import SNAPSHOT_KEY

# These columns describe a fund's real estate portfolio, so they are stable across ticker changes.
FINGERPRINT_COLUMNS = ("segmento", "qtd_de_imoveis", "aluguel_m2", "vacancia_media")
MAX_TICKER_CHANGE_GAP_DAYS = 7


def build_sector_periods(snapshots: DataFrame) -> DataFrame:
    """Build each fund's SCD Type 2 sector history as ``[valid_from, valid_to)`` intervals.

    Each day uses the fund's most frequent sector, with ties broken by ascending sector name.
    """
    most_frequent_sector = F.min(F.struct(-F.col("count"), "segmento"))["segmento"]
    daily_sectors = (
        snapshots.groupBy(*SNAPSHOT_KEY)
        .count()
        # Repartition by ticker so the two aggregations and two windows below share one shuffle.
        .repartition("papel")
        .groupBy("papel", "dt")
        .agg(most_frequent_sector.alias("segmento"))
    )
    return (
        with_run_id(daily_sectors, "segmento", series_window())
        .groupBy("papel", "segmento", "run")
        .agg(F.min("dt").alias("valid_from"), F.count("*").alias("n_days"))
        .withColumn("valid_to", F.lead("valid_from").over(series_window(order=["run"])))
        .select("papel", "segmento", "valid_from", "valid_to", "n_days")
    )


def find_coverage_gaps(snapshots: DataFrame) -> DataFrame:
    """Find runs of snapshot days on which a fund is missing between two of its appearances."""
    ticker_days = with_calendar(snapshots.select("papel", "dt").distinct(), "dt")
    return ticker_days.select(
        "papel",
        F.lag("next_day").over(series_window()).alias("gap_start"),
        F.col("previous_day").alias("gap_end"),
        (F.col("day_no") - F.lag("day_no").over(series_window()) - 1).alias(
            "missing_days"
        ),
    ).where(F.col("missing_days") > 0)


def build_ticker_lineage(snapshots: DataFrame) -> DataFrame:
    """Return each ticker's successor, its current ticker and the number of ``hops`` to the latter.

    A candidate successor has the same fingerprint and first appears within a week after the old
    ticker's last day. Only one-to-one matches are accepted.
    """
    is_complete = (
        (F.col("aluguel_m2") > 0)
        & F.isnotnull("qtd_de_imoveis")
        & F.isnotnull("vacancia_media")
    )
    fingerprint = F.when(is_complete, F.struct(*FINGERPRINT_COLUMNS)).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        snapshots.groupBy("papel", fingerprint).agg(
            F.min("dt").alias("from_dt"), F.max("dt").alias("to_dt")
        )
    )
    date_ranges = fingerprints.groupBy("papel").agg(
        F.min("from_dt").alias("first_dt"), F.max("to_dt").alias("last_dt")
    )
    joined = lookup_join(
        fingerprints.dropna(), date_ranges, ["papel"], spread_by=["fingerprint"]
    )
    is_first = F.col("from_dt") == F.col("first_dt")
    is_last = F.col("to_dt") == F.col("last_dt")
    boundaries = materialize(joined.where(is_first | is_last))
    first_seen = boundaries.where(is_first).select(
        "papel", "fingerprint", F.col("first_dt").alias("dt")
    )
    last_seen = boundaries.where(is_last).select(
        "papel", "fingerprint", F.col("last_dt").alias("dt")
    )

    successor_edges = _find_unique_matches(
        last_seen, first_seen, direction=1
    ).intersect(
        _find_unique_matches(first_seen, last_seen, direction=-1).select(
            "match", "papel"
        )
    )
    chains = resolve_chains(successor_edges.toDF("node", "next")).withColumnRenamed(
        "node", "papel"
    )
    return date_ranges.join(chains, "papel", "left").select(
        "papel",
        F.col("next").alias("next_papel"),
        F.coalesce("end", "papel").alias("current_papel"),
        F.zeroifnull("hops").alias("hops"),
    )


def build_continuous_prices(snapshots: DataFrame) -> DataFrame:
    """Build daily prices keyed by current ticker, with returns computed across ticker changes.

    A successor starts after its predecessor's last day, so a fund has at most one price per day.
    """
    ticker_mapping = (
        build_ticker_lineage(snapshots)
        .where(F.col("hops") > 0)
        .select("papel", "current_papel")
    )
    prices = lookup_join(
        compute_daily_prices(snapshots), ticker_mapping, ["papel"], spread_by=["dt"]
    ).select(
        F.coalesce("current_papel", "papel").alias("papel"),
        "dt",
        F.col("papel").alias("listed_as"),
        "price",
    )
    return with_returns(prices).drop("previous_dt", "previous_price")


def _find_unique_matches(
    tickers: DataFrame, candidates: DataFrame, direction: int
) -> DataFrame:
    """Return tickers with exactly one ``match`` in the days after (``direction=1``) or before (-1).

    Uniqueness is checked by comparing the min and max candidate instead of enumerating pairs, so
    this scales to any number of tickers per fingerprint.
    """
    offsets = [-direction * days for days in range(1, MAX_TICKER_CHANGE_GAP_DAYS + 1)]
    candidate_bounds = (
        candidates.withColumn("offset", F.explode(F.lit(offsets)))
        .groupBy("fingerprint", F.date_add("dt", "offset").alias("dt"))
        .agg(F.min("papel").alias("smallest"), F.max("papel").alias("greatest"))
    )
    return (
        lookup_join(
            tickers, candidate_bounds, ["fingerprint", "dt"], spread_by=["papel"]
        )
        .groupBy("papel")
        .agg(F.min("smallest").alias("match"), F.max("greatest").alias("greatest"))
        .where(F.col("match") == F.col("greatest"))
        .select("papel", "match")
    )
