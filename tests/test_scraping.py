"""Tests for the scraping jobs' outputs, rejected records and rerun behavior, using synthetic pages."""

from contextlib import suppress

import pytest
from pyspark.sql import DataFrameWriter

from ballotmill.functions import outline
from ballotmill.plans.reporting.regional import regional_report
from ballotmill.plans.reporting.warehouse import precinct_results_upsert
from ballotmill.plans.scraping import (
    chain,
    links,
    loading,
    municipalities,
    names,
    regions,
    result_tables,
    versions,
)
from ballotmill.sources.link_lists import LINK_HEADERS
from ballotmill.sources.tables import DATABASE_TABLES
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, read_csv_rows, to_sorted_rows
from tests.made_up import (
    TURNOUT_CELLS,
    minutes_after_close,
    build_result_page,
    build_result_url,
)

HEADER = ",".join(LINK_HEADERS.values())
SAMPLE_PAGE = build_result_page(
    [
        ["1", "<a href='#'>Modří</a>", "1&nbsp;200", "75,47"],
        ["2", " Žlutí ", "&nbsp;", ""],
        ["note"],
    ],
    [["3", 'Šedí, "noví"', "390", "24,53"], ["1", "Modří", "-", "-"]],
)
SOURCE_TABLES = {
    "links": [
        ("CZ0201", "Alfa", 1, "Okres", obec_id, "Lhota", build_result_url(obec_id))
        for obec_id in (10, 11)
    ],
    "municipality_pages": [
        (1, build_result_url(10), minutes_after_close(0), 200, SAMPLE_PAGE),
        (
            2,
            build_result_url(10, 2021),
            minutes_after_close(0),
            203,
            build_result_page(
                [["1", "Modří", "7", "1"]], turnout=["-", *TURNOUT_CELLS[1:]]
            ),
        ),
        (3, build_result_url(11), minutes_after_close(0), 404, SAMPLE_PAGE),
    ],
    "region_pages": [
        (1, "r/1", minutes_after_close(0), 200, SAMPLE_PAGE),
        (2, "r/2", minutes_after_close(0), 203, SAMPLE_PAGE),
        (3, "r/3", minutes_after_close(0), 200, build_result_page(heading="")),
    ],
    "parties": [(1, "Modří"), (2, "Žlutí")],
    "kraj_summary": [("CZ0201", "Alfa")],
}


@pytest.fixture(scope="module")
def case(tmp_path_factory):
    return made_up.write_source(tmp_path_factory.mktemp("case"), **SOURCE_TABLES)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: spark.read.parquet(str(tmp_path / name)).select(
        *columns
    )


def test_region_jobs_write_csv_files_and_record_skipped_regions(
    spark, case, tmp_path, stored
):
    options = dict(
        url_template="r/{}", first_region=1, last_region=4, out=str(tmp_path)
    )
    turnout_df, parties_df = (
        job(spark, case, **options)
        for job in (regions.region_scrape_turnout, regions.region_scrape_party_results)
    )
    assert read_csv_rows(tmp_path / "general_info", turnout_df.columns) == [
        [
            "1",
            "Alfa",
            "4",
            "4",
            "100,00",
            "2500",
            "1600",
            "64,00",
            "1598",
            "1590",
            "99,50",
        ]
    ]
    assert read_csv_rows(tmp_path / "party_results", parties_df.columns) == [
        ["1", "Alfa", "1", "Modří", "1200", "75,47"],
        ["1", "Alfa", "2", "Žlutí", "", ""],
    ]
    for extractor in ("turnout", "parties"):
        skipped_df = stored(f"skipped_regions/{extractor}", "kraj_id", "reason")
        assert_same_rows(
            skipped_df,
            [("2", "fetch_failed"), ("3", "no_heading"), ("4", "fetch_failed")],
        )


def test_region_run_writes_both_files_with_czech_headers(spark, case, tmp_path, stored):
    for _ in range(2):
        summary_df = regions.region_scrape_run(
            spark, case, url_template="r/{}", last_region=3, out=str(tmp_path)
        )
    assert_same_rows(
        summary_df,
        [
            ("1", 1, "ok", "ok", "1590", 2, 1200),
            ("2", None, "fetch_failed", "fetch_failed", None, 0, 0),
            ("3", 3, "no_heading", "no_heading", None, 0, 0),
        ],
    )
    assert (
        read_csv_rows(tmp_path / "general_info", list(regions.TURNOUT_HEADER))[0][:6]
        == "1 Alfa 4 4 100,00 2500".split()
    )
    assert [
        row[3]
        for row in read_csv_rows(tmp_path / "party_results", list(regions.PARTY_HEADER))
    ] == ["Modří", "Žlutí"]
    assert_same_rows(
        stored("region_rejects", "kraj_id", "reason"),
        [("2", "fetch_failed"), ("3", "no_heading")] * 2,
    )


def test_municipality_run_matches_outputs_of_separate_jobs(
    spark, awkward, tmp_path, stored
):
    municipalities.municipality_scrape_run(spark, awkward, out=str(tmp_path))
    for job, name in [
        (links.yearly_link_export, "odkazy"),
        (municipalities.municipality_scrape_turnout, "ucast"),
        (municipalities.municipality_scrape_party_results, "strany"),
    ]:
        job(spark, awkward, out=str(tmp_path / "separate"))
        paths = [str(folder / name) for folder in (tmp_path, tmp_path / "separate")]
        combined_df, separate_df = (
            spark.read.csv(path, header=True, escape='"', multiLine=True)
            for path in paths
        )
        assert combined_df.columns == separate_df.columns
        assert_same_rows(combined_df, separate_df)
    rejects_df = stored("page_rejects", "url", "extractor", "reason")
    assert set(to_sorted_rows(rejects_df)) == set(
        by_hand.compute_expected_rows("municipality_page_rejects", awkward)
    )


def test_parse_failure_is_reported_and_deeply_nested_page_is_parsed(
    spark, tmp_path, monkeypatch, stored
):
    original_split = outline._split_piece
    monkeypatch.setattr(
        outline,
        "_split_piece",
        lambda fragment: 1 / 0 if "poison" in fragment else original_split(fragment),
    )
    pages = [
        build_result_page() + "<td>" * 9000 + "x" * 250_000,
        SAMPLE_PAGE + "<p>poison",
    ]
    tables = {
        "municipality_pages": [
            (n, build_result_url(10 + n), minutes_after_close(0), 200, html)
            for n, html in enumerate(pages)
        ],
        "region_pages": [
            (n, f"r/{1 + n}", minutes_after_close(0), 200, html)
            for n, html in enumerate(pages)
        ],
    }
    source = made_up.write_source(tmp_path, **SOURCE_TABLES | tables)
    turnout_df = municipalities.municipality_scrape_turnout(
        spark, source, years=[2017], out=str(tmp_path)
    )
    assert_same_rows(turnout_df.select("obec_id", "volici"), [(10, "2\xa0500")])
    assert_same_rows(
        stored("skipped_pages/turnout", "url", "reason"),
        [(build_result_url(11), "parse_failed")],
    )
    summary_df = regions.region_scrape_run(
        spark, source, url_template="r/{}", last_region=2
    )
    assert_same_rows(
        summary_df.select("turnout_outcome", "platne_hlasy"),
        [("ok", "1590"), ("parse_failed", None)],
    )


@pytest.mark.parametrize(
    "job, outputs",
    [
        (precinct_results_upsert, ["invalid_reports"]),
        (links.link_list_upsert, ["invalid_link_records"]),
        (
            result_tables.pages_to_result_tables,
            [
                *(f"loaded/quarantine/{table}" for table in ("results", "summaries")),
                *(f"{table}.parquet" for table in DATABASE_TABLES),
            ],
        ),
    ],
)
def test_interrupting_after_each_write_yields_same_tables_and_quarantine(
    spark, awkward, tmp_path, monkeypatch, stored, job, outputs
):
    expected_df = job(spark, awkward, out=str(tmp_path / "unbroken"))
    interrupted_paths = set()

    def interrupt_once_per_path(write):
        def write_and_interrupt(writer, path, *args, **kwargs):
            write(writer, path, *args, **kwargs)
            if path not in interrupted_paths:
                interrupted_paths.add(path)
                raise InterruptedError

        return write_and_interrupt

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            interrupt_once_per_path(getattr(DataFrameWriter, method)),
        )
    completed_results = []
    while len(completed_results) < 2:
        assert len(interrupted_paths) < 20
        with suppress(InterruptedError):
            completed_results.append(job(spark, awkward, out=str(tmp_path / "resumed")))
    assert len(interrupted_paths) > len(outputs)
    assert_same_rows(completed_results[-1], expected_df)
    for name in outputs:
        assert_same_rows(
            stored(f"resumed/{name}", "*"), stored(f"unbroken/{name}", "*")
        )


def test_party_source_resolves_misspellings_to_canonical_name(spark, tmp_path):
    rows = [
        ["1", "Modří", "5", ""],
        ["1", "Modři", "2", ""],
        ["1", "Mdří", "1", ""],
        ["2", "Úplně jiní", "9", ""],
    ]
    source = made_up.write_source(
        tmp_path,
        **SOURCE_TABLES
        | {
            "municipality_pages": [
                (
                    1,
                    build_result_url(10),
                    minutes_after_close(0),
                    200,
                    build_result_page(rows),
                )
            ]
        },
    )
    assert_same_rows(
        result_tables.pages_to_result_tables(spark, source, party_source=source),
        [(1, "Modří", 8)],
    )


def test_exported_link_list_can_be_used_as_input(spark, sample, tmp_path):
    exported_df = links.yearly_link_export(spark, sample, out=str(tmp_path))
    assert (
        len(read_csv_rows(tmp_path / "odkazy/year=2013", HEADER.split(","))) * 3
        == exported_df.count()
    )
    assert_same_rows(
        links.yearly_link_export(
            spark, "unused", links_csv=str(tmp_path / "odkazy/year=2017")
        ),
        exported_df,
    )


@pytest.mark.parametrize(
    "job",
    [
        links.yearly_link_export,
        municipalities.municipality_scrape_run,
        municipalities.municipality_scrape_turnout,
        municipalities.municipality_scrape_party_results,
    ],
)
def test_rerunning_one_year_preserves_other_partitions(spark, case, tmp_path, job):
    job(spark, case, out=str(tmp_path))
    initial_files = set(tmp_path.rglob("part-*"))
    rerun_df = job(spark, case, years=[2021], out=str(tmp_path))
    assert {
        path.parent.name for path in initial_files ^ set(tmp_path.rglob("part-*"))
    } == {"year=2021"}
    assert to_sorted_rows(rerun_df.select("year").distinct()) == [(2021,)]


def test_scan_all_tables_misreads_turnout_row_as_party(spark, case, tmp_path, stored):
    result_df = municipalities.municipality_scrape_party_results(
        spark, case, years=[2017], scan_all_tables=True, out=str(tmp_path)
    )
    spurious_party_df = result_df.filter("party_name = '4'").select(
        "obec_id", "hlasy", "procenta", "is_filled"
    )
    assert_same_rows(
        spurious_party_df, [(10, "100,00", "2\xa0500", False), (11, "0", "0", True)]
    )
    assert_same_rows(
        stored("skipped_pages/parties", "url", "reason"),
        [(build_result_url(11), "fetch_failed")],
    )


def test_loading_is_idempotent_for_tables_and_quarantine(spark, case, tmp_path, stored):
    for _ in range(2):
        loading.load_scraped_results(spark, case, out=str(tmp_path))
        loading.load_scraped_summaries(spark, case, out=str(tmp_path))
    assert_same_rows(
        stored("results", "year", "strana_id", "hlasy"),
        [(2017, 1, 1200), (2017, 2, 0), (2021, 1, 7)],
    )
    assert_same_rows(
        stored("quarantine/results", "url", "hlasy", "reason"),
        [
            (build_result_url(10), "390", "unknown_party"),
            (build_result_url(10), "-", "unreadable_votes"),
        ],
    )
    assert_same_rows(
        stored("summaries", "year", "okrsky_celkem", "volici"),
        [(2017, 4, 2500), (2021, None, 2500)],
    )
    assert_same_rows(stored("regions", "*"), [("CZ0201", "Alfa")])
    assert_same_rows(
        stored("quarantine/summaries", "reason", "cell", "text"),
        [("fetch_failed", None, None)] * 4
        + [("unreadable_count", "okrsky_celkem", "-")],
    )


def test_pipeline_resumes_after_interruption_and_restarts_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    source = made_up.write_source(tmp_path / "source", **SOURCE_TABLES)
    out = tmp_path / "out"

    def run_pipeline():
        return chain.pages_to_region_export(spark, source, out=str(out)).select(
            "year", "hlasy"
        )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "load_summaries", interrupt)
        run_pipeline()
    completed_files = set(out.rglob("part-*"))
    assert {path.relative_to(out).parts[0] for path in completed_files} == {
        "odkazy",
        "extracted_pages",
        "results",
        "quarantine",
    }
    assert_same_rows(run_pipeline(), [("2017", 1200), ("2021", 7)])
    assert (
        completed_files < set(out.rglob("part-*"))
        and spark.table("votes_summary").count() == 3
    )

    made_up.write_source(
        tmp_path / "source",
        **SOURCE_TABLES
        | {"municipality_pages": SOURCE_TABLES["municipality_pages"][1:]},
    )
    assert_same_rows(run_pipeline(), [("2021", 7)])


def test_tables_built_from_pages_can_be_used_as_report_source(spark, case, tmp_path):
    with pytest.raises(FileExistsError):
        result_tables.pages_to_result_tables(spark, case, out=case)
    result_tables.pages_to_result_tables(spark, case, out=str(tmp_path))
    assert_same_rows(
        regional_report(spark, str(tmp_path), region="cz0201"),
        [
            (10, "Modří", 1200, 2017),
            (10, 'Šedí, "noví"', 390, 2017),
            (10, "Modří", 7, 2021),
        ],
    )


def test_link_upsert_is_order_independent_and_idempotent(spark, tmp_path, stored):
    existing_links = [
        (None, None, None, None, obec_id, None, "old")
        for obec_id in (10, 10, 11, 11, None)
    ]
    link_files = [
        (
            "a.csv",
            minutes_after_close(0),
            f"{HEADER}\n,,,,10,,first\n,,,,12,,first\n,,,,x,,u\n,,,,11,,NA\n,,,,11,,u,surplus",
        ),
        ("b.csv", minutes_after_close(0), f"{HEADER}\n,,,,12,,second\n,,,,012,,third"),
    ]
    sources = [
        made_up.write_source(
            tmp_path / file[0], links=existing_links, link_files=[file]
        )
        for file in link_files
    ]
    for name, order in [("forward", [0, 1]), ("mixed", [1, 0, 0])]:
        for n in order:
            merged_df = links.link_list_upsert(
                spark, sources[n], out=str(tmp_path / name)
            )
        unchanged_rows = [(obec_id, "old", "kept") for obec_id in (11, 11, None)]
        assert_same_rows(
            merged_df.select("obec_id", "url", "action"),
            [(10, "first", "updated"), (12, "third", "inserted"), *unchanged_rows],
        )
        rejects_df = stored(f"{name}/invalid_link_records", "record_no", "reason")
        assert_same_rows(
            rejects_df, [(3, "bad_obec_id"), (4, "no_url"), (5, "too_many_fields")]
        )


def test_invalid_link_files_are_quarantined(spark, tmp_path, stored):
    files = [
        ("empty", minutes_after_close(0), "\r\n"),
        ("narrow", minutes_after_close(0), "Kraj_ID,Obec_ID\n1,2\n3,4"),
        ("bare", minutes_after_close(0), HEADER),
    ]
    assert links.link_csv_read(
        spark, made_up.write_source(tmp_path, link_files=files), out=str(tmp_path)
    ).isEmpty()
    rejects_df = stored("rejected_link_records", "file_name", "reason")
    assert_same_rows(
        rejects_df, [("empty", "empty_file"), ("narrow", "missing_columns")]
    )


def test_page_compaction_keeps_html_of_every_version(spark, tmp_path, stored):
    fetches = [
        (n, "u", minutes_after_close(n), 500 if html == "!" else 200, html)
        for n, html in enumerate("a!abba")
    ]
    versions.page_store_compaction(
        spark,
        made_up.write_source(tmp_path, municipality_pages=fetches * 2),
        out=str(tmp_path),
    )
    assert_same_rows(
        stored("page_versions", "version_no", "html", "n_fetches"),
        [(1, "a", 2), (2, "b", 2), (3, "a", 1)],
    )


def test_revision_changes_treat_blank_votes_as_null(spark, tmp_path):
    pages = [
        build_result_page([["1", "Modří", votes, ""]])
        for votes in ("", "-", "0", "0 ", "")
    ]
    source = made_up.write_source(
        tmp_path,
        municipality_pages=[
            (n, "u", minutes_after_close(n), 200, html) for n, html in enumerate(pages)
        ],
    )
    changes_df = versions.page_revision_changes(spark, source).select(
        "fetch_id", "old_hlasy", "new_hlasy"
    )
    assert_same_rows(changes_df, [(2, None, 0), (4, 0, None)])


def test_name_matching_measures_edit_distance_in_code_points(spark):
    known_parties = [(1, "𝔸ßø"), (2, "ßøßøßø"), (3, "abcdefg"), (4, "ø")]
    scraped_names = [
        "",
        "𝔹ßø",
        "𝔹𝔹𝔹𝔹",
        "ßøß",
        "ßøßøßøßøß",
        "ßøßøßøßøßø",
        "ÁBCD",
        "defg",
        "bcdefgxy",
        "xxxdefg",
        "xxxxefg",
    ]
    matched_df = names.match_names(
        spark.createDataFrame([(name,) for name in scraped_names], ["scraped_name"]),
        spark.createDataFrame(known_parties, ["strana_id", "party_name"]),
        max_distance=3,
    )
    closest_matches = [
        min(
            (by_hand.edit_distance(by_hand.normalize_name(name), party_name), party_id)
            for party_id, party_name in known_parties
        )
        for name in scraped_names
    ]
    assert_same_rows(
        matched_df,
        [
            (name, party_id, distance) if distance <= 3 else (name, None, None)
            for name, (distance, party_id) in zip(scraped_names, closest_matches)
        ],
    )
