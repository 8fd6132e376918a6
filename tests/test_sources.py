"""Tests for readers and writers. All names and text values are synthetic."""

import csv
import tempfile
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ballotmill.operators.ranking import last_per_key
from ballotmill.plans.reporting import regional, unified_view
from ballotmill.sources.database import Database, embedded_database
from ballotmill.sources.folders import resolve_output_folder, get_shared_folder
from ballotmill.sources.link_lists import read_links
from ballotmill.sources.merge_table import MergeTable
from ballotmill.sources.sinks import CSV, PARQUET, overwrite, replace_partitions
from ballotmill.sources.tables import DATABASE_TABLES, read_parties, read_results
from ballotmill.streaming.results import stream_region_party_totals
from tests.comparing import assert_same_rows, read_csv_rows

FIELD_PARTS = [*"ař𝔸 ,#'\\\n\r\t\xa0", '"', '""', '\\"', "\r\n", "NA", "null"]


@given(st.randoms(use_true_random=True))
def test_csv_round_trips_with_spark_and_python_readers(spark, tmp_path, rng):
    def generate_field():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(FIELD_PARTS, k=rng.randrange(4)))
        )

    rows = [
        (generate_field(), generate_field(), generate_field()) for _ in range(500)
    ] + [(None, None, None)]
    stored_df = overwrite(
        spark.createDataFrame(rows, "a string, `Název` string, c string"),
        str(tmp_path / "csv"),
        CSV,
    )
    assert_same_rows(stored_df, rows)
    assert_same_rows(
        read_csv_rows(tmp_path / "csv", ["a", "Název", "c"]),
        [[value or "" for value in row] for row in rows],
    )


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV], ids=lambda file_format: file_format.name
)
def test_replace_partitions_clears_targets_without_rows_and_preserves_other_partitions(
    spark, tmp_path, file_format
):
    def write_partitions(rows, partition_values):
        return replace_partitions(
            spark.createDataFrame(rows, "key string, n int"),
            str(tmp_path),
            "key",
            partition_values,
            file_format,
        )

    write_partitions([("a", 1), ("b", 2), ("../c d", 3)], ["a", "b", "../c d"])
    assert_same_rows(
        write_partitions([("b", 20), ("a", 10)], ["b", "../c d"]), [("a", 1), ("b", 20)]
    )
    assert_same_rows(write_partitions([], ["a"]), [("b", 20)])


def test_link_csv_is_read_by_header_name(spark, tmp_path):
    with open(tmp_path / "links.csv", "w", encoding="utf-8-sig", newline="") as file:
        file.write(
            "ps311_Obec_Link,Poznámka,Obec_Název,Obec_ID,Okres_Název,Okres_ID,Kraj_Název,Kraj_ID\r\n"
        )
        csv.writer(file).writerow(
            [
                "u ",
                "x",
                'Ves, "Dolní"\nZá\\hoří\\',
                "5000000001",
                "NA",
                "x1",
                "",
                "cz0201",
            ]
        )
    links_df = read_links(spark, "unused", str(tmp_path / "links.csv"))
    assert_same_rows(
        links_df,
        [("cz0201", None, None, None, 5_000_000_001, 'Ves, "Dolní"\nZá\\hoří\\', "u ")],
    )


def test_read_parties_accepts_czech_column_name(spark, tmp_path):
    pq.write_table(
        pa.table({"název_strany": ["Modří"], "strana_id": [1]}),
        tmp_path / "parties.parquet",
    )
    assert_same_rows(read_parties(spark, str(tmp_path)), [(1, "Modří")])


def test_merge_table_skips_replays_ignores_uncommitted_batches_and_compacts(
    spark, tmp_path
):
    schema = "key int, version int"
    table = MergeTable(
        spark,
        str(tmp_path),
        schema,
        partial(last_per_key, keys=["key"], order=["version"]),
        max_changes=1,
    )
    assert table.read().isEmpty()
    table.merge(spark.createDataFrame([(1, 1), (1, 2), (2, 5)], schema))
    table.merge(spark.createDataFrame([(1, 3), (2, 4)], schema))
    table.merge(spark.createDataFrame([(1, 99)], schema), batch_id=1)

    uncommitted_folder = tmp_path / "0000000002-snapshot"
    uncommitted_folder.mkdir()
    (uncommitted_folder / "part-0.parquet").write_bytes(b"broke off")
    assert_same_rows(table.read(), [(1, 3), (2, 5)])
    table.merge(spark.createDataFrame([(3, 1)], schema))
    assert_same_rows(pq.read_table(uncommitted_folder), [(1, 3), (2, 5), (3, 1)])


def test_merge_table_compacts_only_frequently_updated_buckets(spark, tmp_path):
    schema = "key int, version int"
    get_latest_records = partial(last_per_key, keys=["key"], order=["version"])
    table = MergeTable(
        spark,
        str(tmp_path),
        schema,
        get_latest_records,
        max_changes=1,
        bucket_by=["key"],
    )
    table.merge(spark.createDataFrame([(key, 0) for key in range(800)], schema))
    for version in (1, 2, 3):
        table.merge(spark.createDataFrame([(7, version)], schema))
    row_counts = [len(pq.read_table(folder)) for folder in sorted(tmp_path.iterdir())]
    assert (
        row_counts[:2] == [800, 1] and 50 < row_counts[2] < 150 and row_counts[3] == 1
    )
    assert_same_rows(table.read(), [(key, 3 * (key == 7)) for key in range(800)])


def test_parquet_source_accepts_string_ids_and_numeric_votes(spark, sample, tmp_path):
    baseline_folder = tmp_path / "usual"
    retyped_folder = tmp_path / "other"
    for table in DATABASE_TABLES:
        baseline_table = pq.read_table(f"{sample}/{table}.parquet")
        if "hlasy" in baseline_table.column_names:
            baseline_table = baseline_table.filter(
                pc.match_substring_regex(baseline_table["hlasy"], "^[0-9]{1,9}$")
            )
        type_overrides = {
            "hlasy": pa.int64(),
            "obec_id": pa.string(),
            "strana_id": pa.string(),
        }
        retyped_table = baseline_table.cast(
            pa.schema(
                [
                    (field.name, type_overrides.get(field.name, field.type))
                    for field in baseline_table.schema
                ]
            )
        )
        for folder, arrow_table in [
            (baseline_folder, baseline_table),
            (retyped_folder, retyped_table),
        ]:
            folder.mkdir(exist_ok=True)
            pq.write_table(arrow_table, folder / f"{table}.parquet")
    for job in (
        unified_view.region_export,
        regional.regional_report_run,
        stream_region_party_totals,
    ):
        assert_same_rows(
            job(spark, str(retyped_folder)), job(spark, str(baseline_folder))
        )


def test_table_without_files_is_empty(spark, tmp_path):
    (tmp_path / "parties.parquet").mkdir()
    assert read_parties(spark, str(tmp_path)).isEmpty()


def test_outputs_default_to_unique_subfolders_of_shared_folder(spark):
    first, second = (Path(resolve_output_folder(spark, None, "job")) for _ in range(2))
    assert first != second and first.parent == second.parent == Path(
        get_shared_folder(spark)
    )


@pytest.mark.parametrize(
    "master", ["local", "local[4,2]", "local-cluster[2,1,1024]", "yarn"]
)
def test_shared_folder_falls_back_to_temp_folder_only_in_local_mode(
    tmp_path, monkeypatch, master
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    if master in ("local", "local[4,2]"):
        folder = get_shared_folder(mock_spark)
        mock_spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(mock_spark)


def test_database_source_accepts_string_ids_and_numeric_votes(spark):
    with embedded_database(spark) as database:
        database.write(
            spark.createDataFrame(
                [("10", 1, 12)], "OBEC_ID string, strana_id int, hlasy int"
            ),
            "party_results_2013",
        )
        assert_same_rows(
            read_results(spark, database, [2013]),
            [(2013, 10, None, 1, "12", None, None)],
        )


def test_database_repr_hides_credentials():
    # The password is a dummy value for this test.
    assert "hunter" not in repr(
        Database(
            "jdbc:postgresql://db.example/x?password=hunter", {"password": "hunter"}
        )
    )
