"""Check that every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staymill.catalog import JOBS
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    get_reference_sql,
)

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def runs(spark, request):
    """Yield a (DataFrame, rows) future per selected case. Jobs run concurrently, as each leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.collect()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (case["name"], request.getfixturevalue(f"{case['data_dir']}_dir"))
        for case in selected_params
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(runs, name, data_dir):
    columns, expected = run_sql(get_reference_sql(JOBS[name]), data_dir)
    result_df, rows = runs[name, data_dir].result()
    assert result_df.columns == columns
    assert_same_rows(rows, expected)
    assert "CartesianProduct" not in get_executed_plan(result_df)
    assert "NestedLoopJoin" not in get_executed_plan(result_df)


@pytest.mark.parametrize("data_dir", ["empty"], indirect=True)
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not get_reference_sql(job)]
)
def test_job_without_reference_sql_handles_empty_tables(runs, name, data_dir):
    _, rows = runs[name, data_dir].result()
    assert len(rows) == (12 if name == "create_warehouse_tables" else 0)
