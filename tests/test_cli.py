"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq

from ballotmill.cli import build_parser, main
from ballotmill.sources.database import Database
from tests.made_up import minutes_after_close


def test_runs_job_with_options_and_saves_result(spark, awkward, tmp_path):
    main(
        [
            "regional_top_parties",
            awkward,
            "--region",
            " cz0201 ",
            "--limit",
            "2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert pq.read_table(tmp_path / "top")["position"].to_pylist() == [1, 2]


def test_parses_options_using_job_parameter_types(tmp_path):
    parse_args = build_parser().parse_args
    assert parse_args(
        ["yearly_link_export", "tables", "--years", "2013", "2021"]
    ).years == [2013, 2021]
    assert (
        parse_args(["region_export", "tables", "--fail-on-bad-votes"]).fail_on_bad_votes
        is True
    )
    assert parse_args(
        ["count_night_projection", "tables", "--until", "2021-11-06 15:00"]
    ).until == minutes_after_close(60)

    # The JDBC URL and user are dummy values.
    jdbc_config = {
        "url": "jdbc:postgresql://db.example/votes",
        "properties": {"user": "reader"},
    }
    (tmp_path / "login.json").write_text(json.dumps(jdbc_config))
    assert parse_args(
        ["regional_report", str(tmp_path / "login.json")]
    ).source == Database(**jdbc_config)
