"""Tests that every query runs on empty tables, as in a fresh installation."""

import pytest

from cotalake.plans.index import discover_queries

# Profiling queries describe columns, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {"profile_listing_columns": 68, "ingestion_profile": 17}


@pytest.mark.parametrize("query", discover_queries().values())
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_runs_on_empty_tables(result_of, query, folder):
    assert result_of(query, folder).num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        query.__name__, 0
    )
