"""Check that every exact query matches its SQL definition or brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roomlake.catalog import discover_queries
from tests.brute_force import BRUTE_FORCE_QUERIES, expected_rows
from tests.support import (
    SQL_DEFINITIONS,
    assert_same_rows,
    before_each_action,
    database,
    get_executed_plan,
)

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in SQL_DEFINITIONS or name in BRUTE_FORCE_QUERIES
}

# Operators that compare all pairs of rows or serialize every row from the JVM to Python.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def answers(request, spark, folders):
    """Yield a future per selected case. Small queries mostly wait, so they run concurrently.

    Every intermediate plan is checked, including those that end in a write or a checkpoint.
    """

    def check_plan(df):
        plan = get_executed_plan(df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    def run_query(name, dataset):
        result_df = QUERIES[name](spark, folders[dataset])
        return result_df, result_df.collect()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    with before_each_action(check_plan):
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_result(answers, folders, name, tables):
    expected = expected_rows(folders[tables], name)
    assert expected, "the tables should give this query something to return"
    result_df, rows = answers[name, tables].result()
    assert_same_rows(rows, expected)
    if name in SQL_DEFINITIONS:
        with database(folders[tables]) as connection:
            assert (
                result_df.columns
                == connection.sql(SQL_DEFINITIONS.statement(name)).columns
            )
