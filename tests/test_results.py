"""Compare every job that has an exact result with its SQL or plain-Python reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ballotmill.jobs import JOBS
from tests import made_up
from tests.by_hand import REFERENCE_JOBS, compute_expected_rows
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def folders(sample, awkward, tmp_path_factory):
    return {
        "sample": sample,
        "awkward": awkward,
        "empty": made_up.write_source(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    """Yield a result lookup for this module's selected tests. Small jobs are mostly idle, so they run concurrently."""

    def run_job(job, tables):
        return JOBS[job](spark, folders[tables]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    futures = {
        (params["job"], params["tables"]): pool.submit(run_job, **params)
        for params in selected_params
    }
    yield lambda job, tables: futures[job, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", REFERENCE_JOBS)
def test_job_matches_python_reference(result_of, folders, job, tables):
    expected = compute_expected_rows(job, folders[tables])
    assert expected
    assert_same_rows(result_of(job, tables), expected)
