"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from ballotmill.jobs import JOBS
from ballotmill.operators import fetches, joins
from ballotmill.plans.reporting import dashboard
from ballotmill.plans.reporting.regional import get_region_report_votes
from ballotmill.plans.reporting.unified_view import (
    filter_region_rows,
    read_unified_rows,
    votes_summary,
)
from tests.by_hand import compute_expected_rows
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_query_plan(df, mode="simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_operators_to_scan(plan: str, scan_pattern: str) -> list[str]:
    """Return the operator names from the plan's root to the first scan matching ``scan_pattern``."""
    path = []
    for line in plan.splitlines()[1:]:
        operator = line.lstrip(" :+-")
        path = [node for node in path if node[0] < len(line) - len(operator)] + [
            (len(line) - len(operator), operator)
        ]
        if operator.startswith("FileScan") and re.search(scan_pattern, operator):
            return [re.match(r"\w+", operator)[0] for _, operator in path]
    raise LookupError(scan_pattern)


@pytest.mark.parametrize(
    "rows_of_region",
    [
        lambda *args: read_unified_rows(*args, ["CZ0201"]),
        lambda *args: get_region_report_votes(*args, "CZ0201", 2021),
    ],
    ids=["export", "report"],
)
def test_results_are_filtered_by_region_before_aggregation(
    spark, awkward, rows_of_region
):
    operators = get_operators_to_scan(
        get_query_plan(rows_of_region(spark, awkward)), "hlasy#"
    )
    assert operators.count("Exchange") == 2
    assert operators[::-1].index("BroadcastHashJoin") < operators[::-1].index(
        "HashAggregate"
    )


def test_revision_changes_shuffle_only_changed_html(spark, awkward):
    operators = get_operators_to_scan(
        get_query_plan(JOBS["page_revision_changes"](spark, awkward)), "html#"
    )
    operators = operators[operators.index("ArrowEvalPython") :]
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("BroadcastHashJoin")


def test_dense_matrix_scans_each_result_table_once(spark, awkward, monkeypatch):
    plans, materialize = [], dashboard.materialize
    monkeypatch.setattr(
        dashboard,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    plans.append(get_query_plan(dashboard.dense_vote_matrix(spark, awkward)))
    assert len(re.findall("FileScan .*hlasy#", "".join(plans))) == 3


def test_region_filter_is_pushed_down_and_unused_columns_are_pruned(spark, awkward):
    plan = get_query_plan(
        filter_region_rows(votes_summary(spark, awkward), "CZ0201"), "formatted"
    )
    assert plan.count("EqualTo(kraj_id,CZ0201)") == 4
    assert not re.search("procenta|reported_at|volici|Python", plan)


def test_year_filter_on_view_prunes_other_result_tables(spark, awkward):
    plan = get_query_plan(
        votes_summary(spark, awkward).filter("year = '2017'"), "formatted"
    )
    assert set(re.findall(r"party_results_(\d{4})", plan)) == {"2017"}


@pytest.mark.parametrize(
    "job",
    [
        "page_table_rows",
        "scraped_party_names",
        "refetch_queue",
        "page_database_reconciliation",
        "page_totals_audit",
    ],
)
def test_pages_are_parsed_once_after_selecting_latest_per_url(spark, awkward, job):
    _, upstream_plan = get_query_plan(JOBS[job](spark, awkward)).split(
        "ArrowEvalPython [outline_pages"
    )
    assert "partial_max_by" in upstream_plan


@pytest.mark.parametrize(
    "job",
    ["votes_summary", "enriched_results", "regional_top_parties", "join_loss_audit"],
)
def test_party_and_region_lookups_avoid_sort_merge_joins(spark, awkward, job):
    assert not re.search(
        r"SortMergeJoin \[(coalesce\()?(strana_id|kraj_id)",
        get_query_plan(JOBS[job](spark, awkward)),
    )


def test_lookup_over_row_limit_is_not_broadcast(spark):
    plans = [
        get_query_plan(
            spark.range(9).join(
                joins.broadcast_if_short(spark.range(n), max_rows=5), "id"
            )
        )
        for n in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_refetch_queue_scans_html_once(spark, awkward):
    assert (
        len(
            re.findall(
                "ReadSchema.*html",
                get_query_plan(JOBS["refetch_queue"](spark, awkward), "formatted"),
            )
        )
        == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(JOBS["party_strongholds"](spark, awkward)),
    )


def test_underestimated_link_list_is_not_broadcast_and_stale_html_is_not_shuffled(
    spark, awkward, monkeypatch, configured
):
    monkeypatch.setattr(fetches, "is_short", lambda *_: False, raising=False)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        result_df = JOBS["page_heading_audit"](spark, awkward)
        plan = get_query_plan(result_df)
        assert_same_rows(
            result_df, compute_expected_rows("page_heading_audit", awkward)
        )
    operators_from_scan = get_operators_to_scan(plan, "html#")[::-1]
    assert (
        operators_from_scan[operators_from_scan.index("Exchange") - 1]
        == "SortAggregate"
    )
    assert "BroadcastExchange" not in get_operators_to_scan(plan, "obec_nazev#")
