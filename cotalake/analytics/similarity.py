"""Fund similarity based on fundamentals and return correlation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.analytics.prices import compute_daily_returns
from cotalake.checkpoints import materialize
from cotalake.operators.correlation import LinkCriteria, PairSearch, collect_series
from cotalake.operators.graphs import label_components
from cotalake.operators.moments import standardize
from cotalake.operators.neighbours import nearest_neighbours

PROFILE_MEASURES = ("dividend_yield", "pvp", "cap_rate", "vacancia_media")

COMOVEMENT_RULE = LinkCriteria(min_days=60, threshold=0.9)

# Larger returns are outliers from splits or scraping errors, and would dominate a correlation.
MAX_PLAUSIBLE_RETURN = 0.5


def build_fund_profiles(snapshots: DataFrame) -> DataFrame:
    """Build a ``profile`` vector of standardized means for each fund that has all four measures."""
    means = snapshots.groupBy("papel").agg(
        *(F.avg(name).alias(name) for name in PROFILE_MEASURES)
    )
    scaled = standardize(materialize(means.dropna()), PROFILE_MEASURES)
    return scaled.select("papel", F.array(*PROFILE_MEASURES).alias("profile"))


def find_nearest_peers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each fund's exact ``k`` nearest neighbours by profile."""
    peers = nearest_neighbours(profiles.toDF("id", "point"), len(PROFILE_MEASURES), k)
    return peers.withColumnRenamed("id", "papel")


def find_correlated_pairs(
    prices: DataFrame, criteria: LinkCriteria = COMOVEMENT_RULE
) -> DataFrame:
    """Find fund pairs with correlated returns. May miss a few, but has no false positives."""
    pairs = _search(prices, criteria).linked_pairs(criteria)
    return pairs.withColumnsRenamed({"a": "papel_a", "b": "papel_b"})


def find_comoving_groups(
    prices: DataFrame, criteria: LinkCriteria = COMOVEMENT_RULE
) -> DataFrame:
    """Assign each priced fund to its connected component in the return correlation graph."""
    prices = materialize(prices)
    nodes = prices.select(F.col("papel").alias("node")).distinct()
    edges = _search(prices, criteria).connecting_links(criteria)
    return label_components(nodes, edges).toDF("papel", "group_id", "group_size")


def _search(prices: DataFrame, criteria: LinkCriteria) -> PairSearch:
    returns = compute_daily_returns(prices).where(
        F.abs("daily_return") <= MAX_PLAUSIBLE_RETURN
    )
    return PairSearch(
        collect_series(returns, "papel", "daily_return", criteria.min_days)
    )
