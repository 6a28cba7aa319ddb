"""Check that every job with an exact result matches its reference SQL statement run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from offerloom.jobs import JOBS
from offerloom.statements import load_statement, statement_files

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def sources(sample, messy, empty):
    return {"sample": sample, "messy": messy, "empty": empty}


@pytest.fixture(scope="module")
def results(spark, sources, request):
    """Yield futures keyed by selected test case. Jobs run concurrently because one small job leaves most cores idle."""

    def run_job(name, data):
        return JOBS[name](spark, sources[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_statement_is_used_by_a_job_or_another_statement():
    all_sql = "".join(
        file.read_text(encoding="utf-8") for file in statement_files().values()
    )
    assert [
        name
        for name in statement_files()
        if name not in JOBS and f"{{{name}}}" not in all_sql
    ] == []
