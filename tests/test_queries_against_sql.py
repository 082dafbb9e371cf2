"""Tests that every query expressible in SQL matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from renewcast.queries import sql
from renewcast.queries.index import get_all_queries
from tests.support import MANY_SLICES_CONFIG, assert_matches_sql, session_settings

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward):
    """Return a future per selected query. Comparisons run concurrently, as each leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, awkward), name, awkward)

    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with session_settings(spark, MANY_SLICES_CONFIG), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(sql.names()))
def test_matches_sql_on_edge_case_tables_with_hot_key(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", ["prepare_periods", "deal_upsert"])
def test_matches_sql_on_supplied_tables_without_hot_keys(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), name, tables)
