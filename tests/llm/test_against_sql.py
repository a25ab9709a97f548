"""Check that queries match their DuckDB reference SQL on the columns expressible in SQL."""

import duckdb
import pytest

from staymill.llm import queries, queries_sql
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.warc_round_trip, queries_sql.ARCHIVED_PAYLOADS),
        (queries.license_scan, queries_sql.COMMON_LICENSE_NAMES),
        (queries.substring_dedup, queries_sql.REPEATED_WORDS),
        (queries.quality_rules, queries_sql.WORD_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    connection = duckdb.connect(config={"threads": 2})
    for table in ("documents", "benchmark", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'")
    expected = connection.sql(statement)
    result_df = query(spark, medium_dir)
    assert result_df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(result_df.select(expected.columns), expected.fetchall())
