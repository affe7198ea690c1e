"""Test that query results match their reference SQL."""

import duckdb
import pytest

from cotalake.llm import queries, query_sql
from tests.comparing import assert_same_rows

CASES = [
    (queries.warc_round_trip, query_sql.ARCHIVED_PAGES_SQL),
    (queries.source_mix, query_sql.SOURCE_TARGETS_SQL),
    (queries.near_duplicate_groups, query_sql.NEAR_DUPLICATE_GROUPS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        reference = connection.sql(sql)
        columns = reference.columns
        expected = reference.fetchall()
    assert_same_rows(query(spark, sample_dir).select(columns), expected)
