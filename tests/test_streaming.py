"""Tests that streaming results are independent of batching, arrival order and interruptions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ballotmill.jobs import JOBS
from ballotmill.sources.merge_table import MergeTable
from ballotmill.streaming.fetch_log import stream_fetch_recovery
from ballotmill.streaming.pages import (
    stream_current_party_results,
    stream_turnout_extraction,
)
from ballotmill.streaming.results import (
    stream_corrected_totals,
    stream_municipality_completion,
)
from tests import made_up
from tests.by_hand import compute_expected_rows
from tests.comparing import assert_same_rows
from tests.made_up import minutes_after_close, build_result_page

STREAMED_TABLES = {
    "stream_turnout_extraction": "municipality_pages",
    "stream_current_party_results": "municipality_pages",
    "stream_fetch_health": "municipality_pages",
    "stream_fetch_recovery": "municipality_pages",
    "stream_region_party_totals": "party_results_2021",
    "stream_corrected_totals": "party_results_2021",
    "stream_municipality_completion": "party_results_2021",
}


def append_table_file(folder: Path, table: str, rows) -> None:
    """Append ``rows`` to a table as a new Parquet file."""
    path = folder / f"{table}.parquet"
    path.mkdir(exist_ok=True)
    pq.write_table(
        made_up.to_arrow_table(table, rows),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def stop_after_write(write):
    def write_and_stop(*args):
        write(*args)
        raise RuntimeError("stopped for the test")

    return write_and_stop


@pytest.mark.parametrize(
    "job, table, row",
    [
        (
            "stream_corrected_totals",
            "party_results_2021",
            lambda n: (n // 3, n % 3, 1, "5", None, minutes_after_close(0)),
        ),
        (
            "stream_municipality_completion",
            "party_results_2021",
            lambda n: (n // 3, n % 3, 1, "5", None, minutes_after_close(0)),
        ),
        (
            "stream_fetch_recovery",
            "municipality_pages",
            lambda n: (n, f"u{n % 50}", minutes_after_close(n * 3), 200 + n % 2 * 300),
        ),
    ],
)
def test_small_batch_reads_and_writes_few_state_files(
    spark, tmp_path, monkeypatch, configured, job, table, row
):
    out = tmp_path / "out"
    original_scan = MergeTable._scan
    scanned_files = set()
    append_table_file(tmp_path, "election_summary_2021", [])
    append_table_file(tmp_path, table, list(map(row, range(6000))))
    with configured({"spark.sql.shuffle.partitions": "32"}):
        JOBS[job](spark, str(tmp_path), out=str(out))
    state_files = set(out.rglob("part-*"))

    def scan_and_record_files(self, manifest, buckets):
        df = original_scan(self, manifest, buckets)
        if spark.streams.active:
            scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(MergeTable, "_scan", scan_and_record_files)
    append_table_file(tmp_path, table, [row(3001), row(6001)])
    JOBS[job](spark, str(tmp_path), out=str(out))
    assert (
        0 < len(scanned_files) <= len(state_files) / 8
        and 0 < len(set(out.rglob("part-*")) - state_files) <= len(state_files) / 6
    )


def test_each_fetch_is_written_exactly_once_to_turnout_or_rejects(spark, tmp_path):
    fetches = [
        (1, "a", minutes_after_close(0), 200, build_result_page()),
        (2, "a", minutes_after_close(0), 500, build_result_page()),
        (3, "a", minutes_after_close(0), 200, "<p>"),
        (4, "a", minutes_after_close(0), 200, build_result_page(turnout=["1"])),
    ]
    for _ in range(2):
        append_table_file(tmp_path, "municipality_pages", fetches * 2)
    turnout_df = stream_turnout_extraction(
        spark, str(tmp_path), files_per_batch=1, out=str(tmp_path / "out")
    )
    rejects_df = spark.read.parquet(str(tmp_path / "out/turnout_rejects")).select(
        "fetch_id", "reason"
    )
    assert_same_rows(
        turnout_df.select("fetch_id", "kraj_nazev", "volici"), [(1, "Alfa", "2\xa0500")]
    )
    assert_same_rows(
        rejects_df, [(2, "fetch_failed"), (3, "no_table"), (4, "too_few_cells")]
    )


def test_newer_empty_page_deletes_rows_and_late_page_does_not_restore_them(
    spark, tmp_path
):
    populated_page = build_result_page([["1", "Modří", "5", ""]])
    out = str(tmp_path / "out")
    append_table_file(
        tmp_path,
        "municipality_pages",
        [(1, "a", minutes_after_close(0), 200, populated_page)],
    )
    assert_same_rows(
        stream_current_party_results(spark, str(tmp_path), out=out),
        [("a", 0, 1, "Modří", "5", "0")],
    )
    append_table_file(
        tmp_path,
        "municipality_pages",
        [(2, "a", minutes_after_close(9), 200, build_result_page())],
    )
    append_table_file(
        tmp_path,
        "municipality_pages",
        [(3, "a", minutes_after_close(5), 200, populated_page)],
    )
    assert stream_current_party_results(
        spark, str(tmp_path), files_per_batch=1, out=out
    ).isEmpty()


def test_recovery_is_strictly_after_failure_and_within_one_hour(spark, tmp_path):
    successful_fetches = [
        (1, "same", minutes_after_close(30), 200),
        (2, "limit", minutes_after_close(90), 304),
        (3, "over", minutes_after_close(90.001), 200),
        (5, "tie", minutes_after_close(31), 200),
    ]
    append_table_file(tmp_path, "municipality_pages", successful_fetches)
    append_table_file(
        tmp_path,
        "municipality_pages",
        [
            (10 + fetch_id, url, minutes_after_close(30), 503)
            for fetch_id, url, *_ in successful_fetches
        ],
    )
    append_table_file(
        tmp_path, "municipality_pages", [(4, "tie", minutes_after_close(31), 200)]
    )
    recoveries_df = stream_fetch_recovery(spark, str(tmp_path), files_per_batch=1).drop(
        "fetch_id", "status"
    )
    assert_same_rows(
        recoveries_df,
        [
            ("same", None, None),
            ("limit", 2, 3600),
            ("over", None, None),
            ("tie", 4, 60),
        ],
    )


def test_corrected_totals_writes_only_deltas(spark, tmp_path):
    reports = [
        (10, 1, 1, "5", None, minutes_after_close(0)),
        (10, 2, 1, "7", None, minutes_after_close(0)),
        (11, 1, 1, "9", None, minutes_after_close(0)),
    ]
    out = tmp_path / "out"
    append_table_file(tmp_path, "party_results_2021", reports)
    stream_corrected_totals(spark, str(tmp_path), out=str(out))
    append_table_file(
        tmp_path,
        "party_results_2021",
        [*reports, (10, 1, 1, "3", None, minutes_after_close(1))],
    )
    assert_same_rows(
        stream_corrected_totals(spark, str(tmp_path), out=str(out)),
        [(10, 1, 10, 2), (11, 1, 9, 1)],
    )
    changes = pq.read_table(
        out / "corrected_totals/2021/0000000001-changes", partitioning=None
    )
    assert_same_rows(changes, [(10, 1, -2, 0)])


def test_completion_is_published_only_when_it_changes(spark, tmp_path):
    reports = [
        (10, 1, 1, "5", None, minutes_after_close(0)),
        (10, 2, 1, "7", None, minutes_after_close(9)),
        (11, 1, 1, "9", None, minutes_after_close(0)),
    ]
    out = tmp_path / "out"
    append_table_file(
        tmp_path, "election_summary_2021", [dict(obec_id=10, okrsky_celkem=2)]
    )
    append_table_file(tmp_path, "party_results_2021", reports)
    stream_municipality_completion(spark, str(tmp_path), out=str(out))
    append_table_file(
        tmp_path,
        "party_results_2021",
        [*reports, (10, 2, None, None, None, minutes_after_close(4))],
    )
    completion_df = stream_municipality_completion(spark, str(tmp_path), out=str(out))
    assert_same_rows(
        completion_df, [(10, 2, 2, minutes_after_close(4)), (11, 1, None, None)]
    )
    changes_df = spark.read.parquet(
        str(out / "municipality_completion/2021/0000000001-changes")
    )
    assert_same_rows(changes_df.drop("bucket"), [(10, 2, 2, minutes_after_close(4), 1)])
