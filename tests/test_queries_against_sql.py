"""Test every query that has an exact expected result against its reference SQL."""

import pytest

from cartatlas.queries.catalogue import (
    all_queries,
    has_reference_sql,
    get_reference_sql,
)
from tests.conftest import LARGE_TABLE_SETTINGS
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
EXACT_QUERIES = [name for name in QUERIES if has_reference_sql(name)]


def assert_query_matches_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    columns, expected = run_sql(data_dir, get_reference_sql(name))
    if "id" not in columns:
        result = result.drop("id")
    assert result.columns == columns
    assert_same_rows(result, expected)
    return expected


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_edge_cases_with_large_table_settings(
    spark, configure, awkward_dir, name
):
    configure(LARGE_TABLE_SETTINGS)
    assert assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in EXACT_QUERIES:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
