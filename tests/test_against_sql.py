"""Test each job that has a reference SQL query against that query, on real, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gatelag.cli import discover_jobs
from gatelag.sql_statements import list_sql_jobs
from tests.comparing import assert_same_rows, run_reference_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run all selected cases concurrently, since each spends most of its time waiting on small Spark jobs."""

    def run_job(job: str, data_dir: str):
        return JOBS[job](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (c["job"], c["data"]): pool.submit(
            run_job, c["job"], request.getfixturevalue(c["data"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd_data", "medium_data", "empty_data"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(request, results, job, data):
    assert_same_rows(
        results[job, data].result(),
        run_reference_sql(request.getfixturevalue(data), job),
    )
