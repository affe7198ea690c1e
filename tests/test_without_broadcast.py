"""Test that query results are unchanged without broadcast joins, as with large inputs."""

import pytest

from cotalake.operators import joins
from cotalake.plans import (
    funds,
    history,
    listing_steps,
    listings,
    market,
    models,
    refined,
    stocks,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query",
    [
        funds.stitched_fund_prices,
        history.reconcile_listing_with_raw,
        listing_steps.clean_funds,
        listings.audit_listing_files,
        market.comoving_fund_groups,
        market.sector_price_index,
        models.fair_pvp_model,
        refined.merge_late_snapshots,
        stocks.stock_value_ranking,
    ],
    ids=lambda query: query.__name__,
)
def test_shuffle_joins_match_broadcast_joins(
    spark, settings, monkeypatch, larger_dir, query
):
    expected = collect_rows(query(spark, larger_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(query(spark, larger_dir), expected)
