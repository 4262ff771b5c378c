"""Test that each query returns its documented columns and matches its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platterwatch.queries.catalog import QUERIES
from tests.support import (
    DATA_SETS,
    assert_matches_sql,
    documented_columns,
    rows_of,
    run_sql,
)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, as a single small query leaves most cores idle."""

    def compare(query, data_dir):
        result_df = query.run(spark, data_dir)
        assert result_df.columns == documented_columns(query.description)
        assert_matches_sql(result_df, query.sql, data_dir)

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for test in request.session.items:
        if request.fixturename in test.fixturenames:
            name, data_set = (test.callspec.params[key] for key in ("name", "data_set"))
            data_dir = request.getfixturevalue(f"{data_set}_tables")
            futures[name, data_set] = pool.submit(compare, QUERIES[name], data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(comparisons, name, data_set):
    comparisons[name, data_set].result()


@pytest.mark.parametrize(
    "name",
    ["vault_day_failures", "top_models", "top_vaults", "top_failing_vaults_from_raw"],
)
def test_published_result_matches_sql_row_order(spark, awkward_tables, name):
    query = QUERIES[name]
    assert rows_of(query.run(spark, awkward_tables)) == rows_of(
        run_sql(query.sql, awkward_tables)
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_query_without_sql_returns_documented_columns(spark, empty_tables, name):
    query = QUERIES[name]
    assert query.run(spark, empty_tables).columns == documented_columns(
        query.description
    )
