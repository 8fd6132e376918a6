"""Test jobs against hand-calculated results for a small synthetic election dataset.

In 2021, Lhota (10) has a tied vote and a duplicate result row. Brod (11) has a duplicate summary row, a lowercase
region code, an unknown party and two vote strings that parse differently depending on the conversion. Ves (12) has
no results and is missing from 2017. Municipality 99 has no summary, the summary and results tables each have one
row with a null municipality ID, and party 2 is duplicated in the parties table.
"""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from ballotmill.jobs import JOBS
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import minutes_after_close, build_result_url

REGION_ID = "CZ0311"
LHOTA = ("Lhota", REGION_ID, "Beta")
BROD = ("Brod", REGION_ID, "Beta")
DISTRICT, REGION, COUNTRY = AREAS = (
    ("district", REGION_ID, 1),
    ("region", REGION_ID, None),
    ("country", None, None),
)

SOURCE_TABLES = {
    "kraj_summary": [(REGION_ID, "Beta"), ("CZ0201", "Alfa")],
    "parties": [(1, "A"), (2, "B"), (2, "B")],
    "election_summary_2013": [
        (10, "Lhota", REGION_ID, 1, None, 1, 1, None, 200, 100, "50,00", 100, 100),
        (12, "Ves", REGION_ID, 1, None, 1, 1, None, 0, 0, "0,00", 0, 0),
    ],
    "election_summary_2017": [
        (10, "Lhota", "cz0311 ", 1, None, 1, 1, None, 200, 100, "50,00", 100, 100)
    ],
    "election_summary_2021": [
        (10, "Lhota", REGION_ID, 1, None, 2, 2, None, 200, 100, "50,01", 100, 100),
        *[(11, "Brod", "cz0311", 1, None, 1, 1, None, 400, 100, "25,02", 100, 99)] * 2,
        (12, "Ves", REGION_ID, 1, None, 2, 1, None, 10, 9, "90", 10, None),
        (None, "Nic", REGION_ID, None, None, 1, 1, None, 1, 2, "200,00", 2, 3),
    ],
    "party_results_2013": [(10, 1, 1, "0")],
    "party_results_2017": [(10, 1, 1, "25"), (10, 1, 2, "75")],
    "party_results_2021": [
        (10, 1, 1, "30", None, minutes_after_close(0)),
        (10, 1, 2, "10", None, minutes_after_close(0)),
        (10, 2, 1, "20", None, minutes_after_close(10)),
        *[(10, 2, 2, "20", None, minutes_after_close(10))] * 2,
        (11, 1, 1, "2.7", None, minutes_after_close(0)),
        (11, 1, 2, "1 00", None, minutes_after_close(10)),
        (11, 1, 9, "0", None, minutes_after_close(10)),
        (99, None, 1, "50"),
        (None, 1, 1, "7", None, minutes_after_close(0)),
    ],
    "links": [
        *[(REGION_ID, "Beta", 1, "Okres", 10, "Lhota", build_result_url(10))] * 2,
        ("cz0311", "Beta", 1, "Okres", 11, "Brod", build_result_url(11)),
        (None, None, None, None, 12, "Ves", None),
    ],
    "municipality_pages": [
        *[(1, build_result_url(10), minutes_after_close(0), 500, "é")] * 2,
        (2, build_result_url(10), minutes_after_close(15), 200, "ok"),
        (3, build_result_url(11), minutes_after_close(14), None, None),
        (4, "unlinked", minutes_after_close(15), 404, ""),
    ],
}

EXPECTED = {
    "enriched_results": [
        (2013, 10, 1, 1, "0", "A", *LHOTA),
        (2017, 10, 1, 1, "25", "A", "Lhota", "CZ0311 ", None),
        *[(2017, 10, 1, 2, "75", "B", "Lhota", "CZ0311 ", None)] * 2,
        (2021, 10, 1, 1, "30", "A", *LHOTA),
        *[(2021, 10, 1, 2, "10", "B", *LHOTA)] * 2,
        (2021, 10, 2, 1, "20", "A", *LHOTA),
        *[(2021, 10, 2, 2, "20", "B", *LHOTA)] * 4,
        *[(2021, 11, 1, 1, "2.7", "A", *BROD), (2021, 11, 1, 9, "0", None, *BROD)] * 2,
        *[(2021, 11, 1, 2, "1 00", "B", *BROD)] * 4,
        (2021, 99, None, 1, "50", "A", None, None, None),
        (2021, None, 1, 1, "7", "A", "Nic", REGION_ID, "Beta"),
    ],
    "votes_by_party_name": [
        (10, "A", 0, 2013),
        (10, "A", 25, 2017),
        (10, "B", 150, 2017),
        (10, "A", 50, 2021),
        (10, "B", 100, 2021),
        (11, "A", 4, 2021),
        (11, "B", 0, 2021),
        (99, "A", 50, 2021),
    ],
    "regional_party_series": [
        ("A", 1, 2017, 10, 25),
        ("A", 2, 2021, 10, 50),
        ("A", 3, 2021, 11, 4),
        ("B", 1, 2017, 10, 150),
        ("B", 2, 2021, 10, 100),
    ],
    "regional_party_trend": [
        ("A", 2017, 25, 1),
        ("A", 2021, 54, 2),
        ("B", 2017, 150, 1),
        ("B", 2021, 100, 1),
    ],
    "regional_municipality_preview": [
        (1, 10, "Lhota"),
        (2, 11, "Brod"),
        (3, 11, "Brod"),
        (4, 12, "Ves"),
        (5, None, "Nic"),
    ],
    "dashboard_star_export": [
        (2013, 10, 1, 0, "A", *LHOTA),
        (2017, 10, 1, 25, "A", *LHOTA),
        (2017, 10, 2, 75, "B", *LHOTA),
        (2021, 10, 1, 50, "A", *LHOTA),
        (2021, 10, 2, 50, "B", *LHOTA),
        (2021, 11, 2, 100, "B", *BROD),
        (2021, 11, 9, 0, None, *BROD),
        (2021, 99, 1, 50, "A", None, None, None),
    ],
    "dense_vote_matrix": [
        (2013, 10, 1, 0, False),
        (2013, 12, 1, 0, True),
        (2017, 10, 1, 25, False),
        (2017, 10, 2, 75, False),
        (2021, 10, 1, 50, False),
        (2021, 10, 2, 50, False),
        (2021, 10, 9, 0, True),
        (2021, 11, 1, 0, True),
        (2021, 11, 2, 100, False),
        (2021, 11, 9, 0, False),
        (2021, 12, 1, 0, True),
        (2021, 12, 2, 0, True),
        (2021, 12, 9, 0, True),
        (2021, 99, 1, 50, False),
        (2021, 99, 2, 0, True),
        (2021, 99, 9, 0, True),
    ],
    "votes_wide_by_year": [
        (10, 1, 0, 25, 50),
        (10, 2, None, 75, 50),
        (11, 2, None, None, 100),
        (11, 9, None, None, 0),
        (99, 1, None, None, 50),
    ],
    "municipality_history": [
        (10, 2013, 2021, "Lhota", 1, REGION_ID, True),
        (11, 2021, 2021, "Brod", 1, REGION_ID, True),
        (12, 2013, 2013, "Ves", 1, REGION_ID, False),
        (12, 2021, 2021, "Ves", 1, REGION_ID, True),
    ],
    "dimension_key_audit": [
        ("parties", "2", 2, 1),
        ("election_summary_2021", "11", 2, 1),
        ("election_summary_2021", None, 1, 1),
    ],
    "join_loss_audit": [
        (2013, "once", 1, 1, 0),
        (2017, "no_region", 2, 0, 100),
        (2021, "once", 2, 2, 50),
        (2021, "multiplied", 3, 6, 50),
        (2021, "no_region", 3, 0, 100),
        (2021, "no_summary", 1, 0, 50),
        (2021, "null_key", 1, 0, 7),
    ],
    "vote_text_conversion": [
        (2013, "0", 1, 0, 0, False, 0),
        (2017, "25", 1, 25, 25, False, 25),
        (2017, "75", 1, 75, 75, False, 75),
        *[(2021, str(n), 1, n, n, False, n) for n in (0, 7, 10, 30, 50)],
        (2021, "20", 3, 20, 20, False, 20),
        (2021, "1 00", 1, 0, None, True, 100),
        (2021, "2.7", 1, 2, None, True, None),
    ],
    "turnout_validation": [
        (2021, 11, "percent_value", 2),
        (2021, None, "issued", 1),
        (2021, None, "valid", 1),
        *[
            (2021, 12, rule, 1)
            for rule in ("missing", "precincts", "returned", "percent_format")
        ],
    ],
    "turnout_outliers": [
        *[(year, 10, 1, 0.5, 0.5, None, False) for year in (2013, 2017)],
        (2021, 10, 1, 0.5, 0.5, 0.0, False),
        (2021, 11, 1, 0.25, 0.5, -1.0, False),
        (2021, 12, 1, 0.9, 0.5, 1.6, False),
    ],
    "valid_votes_reconciliation": [
        (2013, 10, 0, 100, -100, "differs"),
        (2013, 12, None, 0, None, "no_results"),
        (2017, 10, 100, 100, 0, "match"),
        (2021, 10, 100, 100, 0, "match"),
        (2021, 11, 100, 99, 1, "differs"),
        (2021, 12, None, None, None, "no_results"),
        (2021, 99, 50, None, None, "no_total"),
    ],
    "vote_rollup": [
        *[(2013, *area, 1, 0, 0, None) for area in AREAS],
        *[
            (2017, *area, *party)
            for area in AREAS
            for party in [(1, 25, 1, 0.25), (2, 75, 1, 0.75)]
        ],
        *[
            (2021, *area, *party)
            for area in (DISTRICT, REGION)
            for party in [(1, 50, 1, 0.25), (2, 150, 2, 0.75)]
        ],
        *[(2021, level, None, None, 1, 50, 1, 1.0) for level in ("district", "region")],
        (2021, *COUNTRY, 1, 100, 2, 0.4),
        (2021, *COUNTRY, 2, 150, 2, 0.6),
        *[(2021, *area, 9, 0, 0, 0.0) for area in AREAS],
    ],
    "turnout_rollup": [
        *[
            (year, *area, 1, 200, 100, 0.5, 0.5)
            for year in (2013, 2017)
            for area in AREAS
        ],
        *[(2021, *area, 3, 610, 209, 209 / 610, 0.5) for area in AREAS],
    ],
    "top_parties_per_region": [
        (2017, REGION_ID, 1, 2, "B", 75, 0.75),
        (2017, REGION_ID, 2, 1, "A", 25, 0.25),
        (2021, REGION_ID, 1, 2, "B", 150, 0.75),
        (2021, REGION_ID, 2, 1, "A", 50, 0.25),
        (2021, None, 1, 1, "A", 50, 1.0),
    ],
    "party_trend_by_year": [
        (REGION_ID, 1, 2013, 0, None, None),
        (REGION_ID, 1, 2017, 25, 0.25, 25),
        (REGION_ID, 1, 2021, 50, 0.25, 25),
        (REGION_ID, 2, 2013, 0, None, None),
        (REGION_ID, 2, 2017, 75, 0.75, 75),
        (REGION_ID, 2, 2021, 150, 0.75, 75),
        (REGION_ID, 9, 2013, 0, None, None),
        (REGION_ID, 9, 2017, 0, 0.0, 0),
        (REGION_ID, 9, 2021, 0, 0.0, 0),
        (None, 1, 2013, 0, None, None),
        (None, 1, 2017, 0, None, 0),
        (None, 1, 2021, 50, 1.0, 50),
    ],
    "municipality_winners": [
        (2017, 10, 2, 75, 1, 50, 100),
        (2021, 10, 1, 50, 2, 0, 100),
        (2021, 11, 2, 100, None, 100, 100),
        (2021, 99, 1, 50, None, 50, 50),
    ],
    "winner_transitions": [
        (2017, None, 2, 1, 100),
        (2021, 2, 1, 1, 100),
        (2021, None, 2, 1, 100),
        (2021, None, 1, 1, 50),
    ],
    "party_swing": [(2021, 10, 1, 0.25, 0.5, 0.25), (2021, 10, 2, 0.75, 0.5, -0.25)],
    "volatility_and_fragmentation": [
        (2017, 10, 2, 1.6, None),
        (2021, 10, 2, 2.0, 0.25),
        (2021, 11, 1, 1.0, None),
        (2021, 99, 1, 1.0, None),
    ],
    "party_strongholds": [
        (2017, 1, 1, 10, 25, 0.25),
        (2017, 2, 1, 10, 75, 0.75),
        (2021, 1, 1, 10, 50, 0.5),
        (2021, 2, 1, 11, 100, 1.0),
        (2021, 2, 2, 10, 50, 0.5),
    ],
    "party_concentration": [
        (2017, 1, 25, 0.0, 1),
        (2017, 2, 75, 0.0, 1),
        (2021, 1, 100, 1 / 3, 1),
        (2021, 2, 150, 4 / 9, 1),
    ],
    "support_by_municipality_size": [
        (2013, 1, 1, 0, None),
        (2017, 1, 1, 25, 0.25),
        (2017, 1, 2, 75, 0.75),
        (2021, 4, 1, 50, 0.5),
        (2021, 4, 2, 50, 0.5),
        (2021, 7, 2, 100, 1.0),
        (2021, 7, 9, 0, 0.0),
    ],
    "seat_allocation": [
        (2017, REGION_ID, 1, 25, 50),
        (2017, REGION_ID, 2, 75, 150),
        (2021, REGION_ID, 1, 50, 50),
        (2021, REGION_ID, 2, 150, 150),
    ],
    "precinct_deviation": [
        (2021, 10, 1, 40, 60, 5 / 12),
        (2021, 10, 2, 60, 40, 5 / 12),
    ],
    "count_progress": [
        (2021, minutes_after_close(0), 1, 30, 0.75, 1),
        (2021, minutes_after_close(0), 2, 10, 0.25, 2),
        (2021, minutes_after_close(0), 9, 0, 0.0, 3),
        (2021, minutes_after_close(10), 2, 150, 0.75, 1),
        (2021, minutes_after_close(10), 1, 50, 0.25, 2),
        (2021, minutes_after_close(10), 9, 0, 0.0, 3),
    ],
    "district_peer_municipalities": [
        (10, 1, 11, math.sqrt(0.5)),
        (11, 1, 10, math.sqrt(0.5)),
    ],
    "district_voting_blocs": [(10, 1, 10, 1), (11, 1, 11, 1), (99, None, 99, 1)],
    "crawl_coverage": [
        (2017, REGION_ID, 1, 1, 1, 2, minutes_after_close(15)),
        (2017, "cz0311", 1, 1, 0, 1, minutes_after_close(14)),
        *[
            (year, code, 1, 0, 0, 0, None)
            for year in (2013, 2021)
            for code in (REGION_ID, "cz0311")
        ],
    ],
    "stream_fetch_health": [
        (minutes_after_close(0), 2, 1, 0, 1, 2),
        (minutes_after_close(15), 2, 0, 1, 0, 2),
    ],
    "stream_region_party_totals": [
        (REGION_ID, 1, 50, 2, minutes_after_close(10)),
        (REGION_ID, 2, 150, 4, minutes_after_close(10)),
        (REGION_ID, 9, 0, 1, minutes_after_close(10)),
        (None, 1, 50, 1, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = made_up.write_source(tmp_path_factory.mktemp("worked"), **SOURCE_TABLES)
    with ThreadPoolExecutor(5) as pool:
        yield {
            job: pool.submit(lambda job: JOBS[job](spark, source).toArrow(), job)
            for job in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job])


def test_seat_allocation_breaks_ties_by_lowest_id_and_excludes_parties_below_threshold(
    spark, tmp_path
):
    result_rows = [
        (obec_id, 1, party, votes)
        for obec_id in range(3)
        for party, votes in [(1, "48"), (2, "48"), (3, "4")]
    ]
    summary_rows = [(obec_id, None, code) for obec_id, code in enumerate("CBA")]
    source = made_up.write_source(
        tmp_path, party_results_2021=result_rows, election_summary_2021=summary_rows
    )
    assert_same_rows(
        JOBS["seat_allocation"](spark, source).select("kraj_id", "strana_id", "seats"),
        [
            ("A", 1, 34),
            ("A", 2, 33),
            ("B", 1, 34),
            ("B", 2, 33),
            ("C", 1, 33),
            ("C", 2, 33),
        ],
    )
