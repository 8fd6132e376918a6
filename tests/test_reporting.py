"""Tests for the unified view, regional report and their exports, using a small hand-computed dataset."""

import pytest
from pyspark.sql import functions as F

from ballotmill.plans.analytics.seats import allocate_seats_by_highest_averages
from ballotmill.plans.quality.reconciliation import report_route_differences
from ballotmill.plans.reporting import dashboard, regional, unified_view, warehouse
from tests import made_up
from tests.comparing import assert_same_rows, read_csv_rows, to_sorted_rows
from tests.made_up import minutes_after_close

VIEW_COLUMNS = [
    "obec_id",
    "strana_id",
    "party_name",
    "kraj_id",
    "kraj_nazev",
    "obec_nazev",
    "hlasy",
    "year",
]

# Municipality 11 moves into CZ0201 under a lower-case code, and 12 no longer exists in 2021.
SOURCE_TABLES = {
    "kraj_summary": [("CZ0201", "Alfa"), ("CZ0311", "Beta")],
    "parties": [(1, "Modří"), (2, "Žlutí"), (3, "Šedí")],
    "election_summary_2013": [(10, "Lhota", "CZ0201"), (12, "Újezd", "CZ0201")],
    "election_summary_2017": [(10, "Lhota", "CZ0201"), (11, "Ves", "CZ0311")],
    "election_summary_2021": [
        (10, "Lhota", "CZ0201"),
        (11, "Ves", "cz0201"),
        (20, "Brod", "CZ0311"),
    ],
    "party_results_2013": [(10, 1, 1, "12"), (10, 2, 1, "3"), (12, 1, 2, "7")],
    "party_results_2017": [(10, 1, 2, "0"), (10, 1, 3, None), (11, 1, 1, "5")],
    "party_results_2021": [
        (10, 1, 2, "20"),
        (10, 1, 9, "4"),
        (11, 1, 3, "8"),
        (20, 1, 1, "30"),
        (99, 1, 1, "6,5"),
    ],
}


@pytest.fixture(scope="module")
def case(tmp_path_factory):
    return made_up.write_source(tmp_path_factory.mktemp("case"), **SOURCE_TABLES)


def test_view_is_queryable_by_name_and_replaces_existing_view(
    spark, awkward, case, tmp_path
):
    unified_view.votes_summary(spark, awkward)
    unified_view.votes_summary(spark, case, out=str(tmp_path))
    assert_same_rows(
        spark.sql(
            "SELECT year, obec_id, party_name, hlasy FROM votes_summary WHERE kraj_id = 'CZ0201'"
        ),
        [
            ("2013", "10", "Modří", 15),
            ("2013", "12", "Žlutí", 7),
            ("2017", "10", "Žlutí", 0),
            ("2017", "10", "Šedí", None),
            ("2021", "10", "Žlutí", 20),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad_votes")).select(
            "year", "obec_id", "hlasy"
        ),
        [(2021, 99, "6,5")],
    )


def test_region_export_overwrites_previous_output(spark, case, tmp_path):
    unified_view.region_export(spark, case, out=str(tmp_path))
    unified_view.region_export(spark, case, region="CZ0311", out=str(tmp_path))
    assert sorted(read_csv_rows(tmp_path / "region_export", VIEW_COLUMNS)) == [
        ["11", "1", "Modří", "CZ0311", "Beta", "Ves", "5", "2017"],
        ["20", "1", "Modří", "CZ0311", "Beta", "Brod", "30", "2021"],
    ]


@pytest.mark.parametrize(
    "job",
    [
        unified_view.votes_summary,
        unified_view.region_export,
        unified_view.all_regions_export,
    ],
)
def test_fail_on_bad_votes_raises_before_writing(spark, case, tmp_path, job):
    with pytest.raises(unified_view.InvalidVotesError, match="6,5"):
        job(spark, case, fail_on_bad_votes=True, out=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_rerunning_one_region_preserves_other_partitions(spark, case, tmp_path):
    out = tmp_path / "out"
    unified_view.all_regions_export(spark, case, out=str(out))
    updated_source = made_up.write_source(
        tmp_path,
        **SOURCE_TABLES | {"party_results_2021": [(10, 1, 2, "1"), (20, 1, 1, "31")]}
    )
    manifest_df = unified_view.all_regions_export(
        spark, updated_source, regions=["CZ0311"], out=str(out)
    )
    assert_same_rows(
        manifest_df, [("CZ0311", 2017, 1, 1, 5), ("CZ0311", 2021, 1, 1, 31)]
    )
    assert {
        row[6]
        for row in read_csv_rows(out / "region_exports/region=CZ0201", VIEW_COLUMNS)
    } == {"15", "7", "20"}


def test_report_normalizes_region_code_and_uses_one_membership_year(spark, case):
    assert_same_rows(
        regional.regional_report(spark, case, region=" cz0201 "),
        [
            (10, "Modří", 15, 2013),
            (11, "Modří", 5, 2017),
            (10, "Žlutí", 20, 2021),
            (11, "Šedí", 8, 2021),
        ],
    )
    assert_same_rows(
        regional.regional_top_parties(spark, case, region="cz0201"),
        [
            (1, "Modří", 20),
            (2, "Žlutí", 20),
            (3, "Šedí", 8),
        ],
    )
    assert_same_rows(
        regional.regional_top_parties(
            spark, case, region="CZ0201", membership_year=2013, limit=1
        ),
        [(1, "Žlutí", 27)],
    )


def test_report_run_exports_series_rows_and_is_empty_for_unknown_region(
    spark, case, tmp_path
):
    def read_exported_rows():
        return read_csv_rows(
            tmp_path / "election_results_filtered",
            ["obec_id", "party_name", "hlasy", "year"],
        )

    report_df = regional.regional_report_run(
        spark, case, region=" cz0311 ", out=str(tmp_path)
    )
    assert_same_rows(
        report_df,
        [
            ("preview", 1, None, None, 20, "Brod", None),
            ("top", 1, "Modří", None, None, None, 30),
            ("series", 1, "Modří", 2021, 20, None, 30),
        ],
    )
    assert read_exported_rows() == [["20", "Modří", "30", "2021"]]
    assert (
        regional.regional_report_run(
            spark, case, region="nowhere", out=str(tmp_path)
        ).isEmpty()
        and not read_exported_rows()
    )


def test_view_and_report_differ_where_region_membership_differs(spark, case):
    assert_same_rows(
        report_route_differences(spark, case).select("year", "obec_id", "difference"),
        [(2013, 12, "view_only"), (2017, 11, "report_only"), (2021, 11, "report_only")],
    )


def test_report_is_globally_sorted_across_files(spark, sample, tmp_path, as_if_large):
    regional.regional_report(spark, sample, out=str(tmp_path))
    rows = read_csv_rows(
        tmp_path / "election_results_filtered",
        ["obec_id", "party_name", "hlasy", "year"],
    )
    assert len(list(tmp_path.glob("*/*.csv"))) > 1
    assert rows == sorted(rows, key=lambda row: (row[3], int(row[0]), row[1]))


def test_star_schema_validation_accepts_export_and_rejects_missing_or_duplicate_keys(
    spark, awkward, tmp_path
):
    dashboard.dashboard_star_export(spark, awkward, out=str(tmp_path))
    facts_df = spark.read.parquet(str(tmp_path / "fact_votes"))
    dimensions = {
        name: spark.read.parquet(str(tmp_path / name))
        for name in dashboard.DIMENSION_KEYS
    }
    assert (tmp_path / "fact_votes/year=2017").is_dir()
    dashboard.validate_star_schema(facts_df, dimensions)
    parties_df = dimensions["dim_party"]
    for invalid_df in (
        parties_df.filter("strana_id != 99"),
        parties_df.union(parties_df.filter("strana_id = 99")),
    ):
        with pytest.raises(dashboard.StarSchemaIntegrityError, match="dim_party .*99"):
            dashboard.validate_star_schema(
                facts_df, dimensions | {"dim_party": invalid_df}
            )


def test_reloading_one_year_replaces_only_that_year(spark, case, tmp_path):
    out = str(tmp_path / "out")
    warehouse.yearly_results_union(spark, case, out=out)
    updated_source = made_up.write_source(
        tmp_path, party_results_2017=[(10, 1, 2, "1")]
    )
    result_df = warehouse.yearly_results_union(
        spark, updated_source, years=[2017], out=out
    )
    assert_same_rows(
        result_df.groupBy("year").count(), [(2013, 3), (2017, 1), (2021, 5)]
    )


def test_precinct_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        [(10, 1, 1, "5", None, minutes_after_close(0)), (10, 2, 1, "9", None, None)],
        [
            (10, 1, 1, "4", None, minutes_after_close(5)),
            (10, 2, 1, "1", None, minutes_after_close(0)),
        ],
        [
            (10, 1, 1, "3", None, minutes_after_close(5)),
            (10, 1, 1, "n/a", None, minutes_after_close(9)),
            (10, None, 1, "2", None, minutes_after_close(9)),
        ],
    ]
    sources = [
        made_up.write_source(tmp_path / str(n), party_results_2021=rows)
        for n, rows in enumerate(batches)
    ]
    for name, order in [("forward", [0, 1, 2]), ("mixed", [2, 1, 1, 0])]:
        for n in order:
            merged_df = warehouse.precinct_results_upsert(
                spark, sources[n], years=[2021], out=str(tmp_path / name)
            )
        assert_same_rows(
            merged_df,
            [
                (2021, 10, 1, 1, 4, minutes_after_close(5)),
                (2021, 10, 2, 1, 1, minutes_after_close(0)),
            ],
        )
        invalid_df = spark.read.parquet(str(tmp_path / name / "invalid_reports"))
        assert_same_rows(
            invalid_df.select("hlasy", "reason"),
            [("n/a", "unreadable_votes"), ("2", "null_key")],
        )


def test_seat_allocation_uses_exact_quotients(spark):
    # As doubles, the second party's third quotient would tie with the first party's first.
    votes_df = spark.createDataFrame(
        [(1, 1, 2**55), (1, 2, 3 * 2**55 + 1)], ["contest", "party", "hlasy"]
    )
    seats_df = allocate_seats_by_highest_averages(
        votes_df.withColumn("at_stake", F.lit(3)), ["contest"], "party"
    )
    assert to_sorted_rows(seats_df.select("party", "seats")) == [(2, 3)]
