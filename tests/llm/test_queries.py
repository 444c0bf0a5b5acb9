"""Tests that corpus queries with a reference SQL statement match it on the sample tables."""

import duckdb
import pytest

from lotbook.llm import queries, stated
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, stated.EXACT_DUPLICATES),
        (queries.near_duplicates, stated.NEAR_DUPLICATES),
        (queries.benchmark_overlap, stated.BENCHMARK_OVERLAP),
    ],
    ids=["exact_duplicates", "near_duplicates", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    expected = connection.sql(statement).to_arrow_table()
    actual_df = query(spark, str(data_dir))
    assert actual_df.toArrow().schema.types == expected.schema.types
    assert_same_rows(actual_df, expected.to_pylist())
