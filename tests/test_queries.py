"""Tests that each query with a SQL equivalent matches it on sample, messy and empty tables."""

from functools import cache
from unittest.mock import patch

import pytest

from lotbook import Ledgers, Sources, build_books
from lotbook.queries import sql
from lotbook.queries.registry import QUERIES, REPORTS_ON_BOOKS
from tests.duck import DuckDbResults
from tests.support import assert_same_rows, write_tables

QUERIES_WITH_EXPECTED_RESULTS = [
    name for name in QUERIES if name in sql.list_sql_queries()
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def folder(request):
    """Yield a source directory, caching its ledger stages across queries to save time."""
    with patch.object(Ledgers, "from_parquet", cache(Ledgers.from_parquet)):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stated(folder):
    return DuckDbResults(folder)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_RESULTS)
def test_query_matches_reference_sql(spark, folder, stated, name):
    result = QUERIES[name](spark, folder)
    assert_same_rows(result, stated[name], name)
    assert result.columns == stated.connection.table(name).columns


def test_reports_from_stored_books_match_reports_from_sources(
    spark, messy_dir, tmp_path
):
    build_books(Sources.parquet(spark, messy_dir), str(tmp_path))
    source_ledgers = Ledgers(Sources.parquet(spark, messy_dir))
    for name in REPORTS_ON_BOOKS:
        with patch.object(Ledgers, "from_parquet", return_value=source_ledgers):
            expected = QUERIES[name](spark, messy_dir)
        with patch.object(
            Ledgers, "runs", property(lambda _: pytest.fail("units renumbered"))
        ):
            actual = QUERIES[name](spark, messy_dir, books_dir=str(tmp_path))
        assert_same_rows(actual, expected, name)
        assert actual.dtypes == expected.dtypes


def test_standalone_sql_statement_requires_only_source_tables(folder, stated):
    standalone_result = DuckDbResults(folder).connection.sql(
        sql.build_statement("build_books")
    )
    expected_totals = [tuple(row.values()) for row in stated["build_books"]]
    assert sorted(standalone_result.fetchall()) == sorted(expected_totals)
