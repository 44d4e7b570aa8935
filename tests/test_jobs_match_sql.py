"""Compare every deterministic job with its reference SQL query, executed in DuckDB.

Each job runs on sample data, on empty tables, and on edge-case rows with large-table query plans.
A single small job leaves most cores idle, so the selected cases run concurrently, each in its own
Spark session.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from askmill.jobs import JOBS
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_results_equal,
    get_physical_plan,
    run_sql,
    salt_small_tables,
    get_job_sql,
)

CASES = [
    (data, name)
    for data in ("sample", "odd", "empty")
    for name in JOBS
    if get_job_sql(name) or data == "empty"
]


def assert_job_matches_sql(session, job_name, folder):
    result_df = JOBS[job_name](session, folder)
    assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(result_df))
    if get_job_sql(job_name):
        assert_results_equal(result_df, run_sql(get_job_sql(job_name), folder))
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(request, spark, data_root, odd_folder, empty_folder):
    folders = {
        "sample": str(data_root / "sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }

    def run_case(data, name):
        session = spark.newSession()
        for key, value in LARGE_TABLE_SETTINGS.items() if data == "odd" else ():
            session.conf.set(key, value)
        assert_job_matches_sql(session, name, folders[data])

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.parent is request.node
    ]
    with salt_small_tables(), ThreadPoolExecutor(6) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_matches_reference_sql(checks, data, name):
    checks[data, name].result()
