"""Check each query's schema and rows against its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lanewise import plain_sql
from lanewise.catalog import discover_queries
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_REFERENCE_SQL = [
    name for name in discover_queries() if name in plain_sql.list_statement_files()
]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Yield a query runner that prefetches the next few results, since one small query leaves most cores idle."""
    futures = {}

    def run_query(name):
        return discover_queries()[name](spark, data_dir).toArrow()

    def get_result(name):
        for query_name in QUERIES_WITH_REFERENCE_SQL[
            QUERIES_WITH_REFERENCE_SQL.index(name) :
        ][:6]:
            if query_name not in futures:
                futures[query_name] = pool.submit(run_query, query_name)
        return futures[name].result()

    with ThreadPoolExecutor(4) as pool:
        yield get_result


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, data_dir, name):
    statement = plain_sql.load_statement(name)
    actual = result_of(name)
    expected = run_sql(data_dir, statement)

    assert expected.num_rows > 0
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        actual, expected, in_order=statement.rstrip().endswith("ORDER BY position")
    )
