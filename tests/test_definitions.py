"""Check that every job with a reference SQL definition returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from loanbook.catalog import JOBS
from loanbook.definitions import definition_files
from tests.support.sql import assert_same_rows, run_reference_query

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in definition_files()]
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected test case. Jobs run concurrently, as a tiny job leaves most cores idle."""

    def run_job(job: str, book: str) -> pa.Table:
        return JOBS[job](spark.newSession(), folders[book]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            (case["job"], case["book"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("book", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(results, folders, book, job):
    assert_same_rows(
        results[job, book].result(), run_reference_query(folders[book], job)
    )
