"""Check that every job with a SQL equivalent matches DuckDB on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelyard.queries import index
from tests.support import assert_same_rows, run_duckdb_query, collect_rows

DATA_DIR_FIXTURES = ("sample_dir", "messy_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs, run concurrently because one job on small tables leaves most cores idle."""

    def run_job(job_name, data_dir):
        result_df = index.get_jobs()[job_name](spark, data_dir)
        return result_df.dtypes, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", index.list_sql_jobs())
def test_result_matches_sql(request, results, name, folder):
    expected_columns, expected_rows = run_duckdb_query(
        request.getfixturevalue(folder), index.duckdb_sql(name)
    )
    actual_columns, actual_rows = results[name, folder].result()
    assert actual_columns == list(expected_columns.items())
    assert_same_rows(actual_rows, expected_rows)
