"""Compare each query with its independent DuckDB reference SQL on the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyrail.equivalent_sql import equivalent_sql, list_sql_queries
from tallyrail.jobs import find_jobs
from tests.support import assert_same_rows, run_duckdb_sql, get_sample_data_dir


def run(spark, name):
    """Run a query and return its rows and executed plan."""
    result_df = find_jobs()[name](spark, get_sample_data_dir("sf0.01"))
    return (
        result_df.toArrow(),
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently, since running them sequentially would leave most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run, spark, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in list_sql_queries() if name in find_jobs()]
)
def test_query_matches_reference_sql(results, name):
    expected = run_duckdb_sql(get_sample_data_dir("sf0.01"), equivalent_sql(name))
    actual, plan = results[name].result()
    assert len(expected) > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
