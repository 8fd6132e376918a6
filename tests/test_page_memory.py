"""Tests that each task holds a bounded amount of HTML in memory. The pages and their padding are synthetic."""

from functools import partial

import pytest

from ballotmill.functions import outline
from ballotmill.jobs import JOBS
from ballotmill.sources.merge_table import MergeTable
from tests import made_up
from tests.by_hand import compute_expected_rows
from tests.comparing import assert_same_rows
from tests.made_up import minutes_after_close, build_result_page, build_result_url
from tests.test_streaming import append_table_file

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BYTES = 3_000_000
PAGE_JOBS = [
    "municipality_page_rejects",
    "region_count_history",
    "page_database_reconciliation",
    "page_totals_audit",
    "region_page_rejects",
    "municipality_scrape_party_results",
]
FETCHES = [
    (
        n,
        build_result_url(n),
        minutes_after_close(n),
        200,
        f"<x{n}>"
        + build_result_page([["1", f"Strana {n % 5}", n, "1"]] * (n % 3))
        + "x" * 250_000,
    )
    for n in range(40)
]


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory):
    links = [("CZ0201", "Alfa", 1, "Okres", n, "Lhota", url) for n, url, *_ in FETCHES]
    folder = tmp_path_factory.mktemp("long_pages")
    return made_up.write_source(
        folder, links=links, municipality_pages=FETCHES, region_pages=FETCHES
    )


@pytest.fixture(autouse=True)
def default_batches(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def enforce_reader_byte_limit(monkeypatch, get_size):
    """Patch the page reader to raise ``MemoryError`` when its input exceeds ``MAX_BYTES``."""
    original_reader = outline._isolated_outlines

    def read_with_limit(pages, *args):
        if get_size(pages) > MAX_BYTES:
            raise MemoryError(f"{get_size(pages)} bytes at once")
        return original_reader(pages, *args)

    monkeypatch.setattr(outline, "_isolated_outlines", read_with_limit)


@pytest.mark.parametrize("job", PAGE_JOBS)
def test_python_workers_receive_bounded_arrow_batches(
    spark, long_pages, monkeypatch, job
):
    enforce_reader_byte_limit(monkeypatch, lambda pages: pages.get_total_buffer_size())
    expected = compute_expected_rows(job, long_pages)
    assert expected
    assert_same_rows(JOBS[job](spark, long_pages), expected)


@pytest.mark.parametrize("forgetful", [False, True])
def test_large_arrow_batch_is_parsed_in_chunks(
    spark, long_pages, monkeypatch, forgetful
):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "64m")
    enforce_reader_byte_limit(monkeypatch, lambda pages: pages.nbytes)
    if forgetful:
        monkeypatch.setattr(outline, "_MEMO_BYTES", 0)
    assert_same_rows(
        JOBS["page_table_rows"](spark, long_pages),
        compute_expected_rows("page_table_rows", long_pages),
    )
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "64m"


def test_streaming_arrow_batches_stay_bounded_during_compaction(
    spark, long_pages, tmp_path, monkeypatch
):
    job = "stream_current_party_results"
    enforce_reader_byte_limit(monkeypatch, lambda pages: pages.get_total_buffer_size())
    monkeypatch.setattr(
        "ballotmill.streaming.pages.MergeTable", partial(MergeTable, max_changes=0)
    )
    for fetches in (FETCHES[:20], FETCHES[20:]):
        append_table_file(tmp_path, "municipality_pages", fetches)
    assert_same_rows(
        JOBS[job](spark, str(tmp_path), files_per_batch=1),
        compute_expected_rows(job, long_pages),
    )
