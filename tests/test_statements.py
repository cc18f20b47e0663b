"""Test each query against its reference SQL statement and on empty tables."""

import pytest

from placefeed.catalog import QUERIES
from placefeed.plain_sql import load_statements
from tests.comparing import assert_matches_statement

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_statement(QUERIES[name](spark, tables), tables, STATEMENTS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
