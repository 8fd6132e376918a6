import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ballotmill.llm import jobs
from ballotmill.llm.line_dedup import LineIndex, drop_common_lines, hash_lines
from ballotmill.llm.texts import select_keyed_texts
from ballotmill.sources.tables import create_small_table
from tests.llm.corpus import (
    to_multiset,
    run_sql_as_multiset,
    documents,
    get_executed_plan,
)


def brute_force_line_dedup(rows, min_docs):
    def normalize_line(line):
        return line.encode().strip().lower()

    doc_frequencies = Counter(
        line
        for _, text in set(rows)
        for line in set(map(normalize_line, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize_line(line)
            or doc_frequencies[normalize_line(line)] < min_docs
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_job_matches_reference_sql(spark, sample):
    assert to_multiset(jobs.line_dedup(spark, sample)) == run_sql_as_multiset(
        jobs.LINE_DEDUP_SQL, sample
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "Menu\nown\n\n \nÉ"),
        (2, "\tMENU \r\n\n \né"),
        (2, "other text, same id\nmenu"),
        (None, "menu\n\n \né"),
        (None, "no id"),
        (3, None),
        (4, ""),
        *[(5, "thrice in one document\nmenu")] * 3,
        (6, "menu\nown line\n" * 50_000),
    ]
    result = to_multiset(
        drop_common_lines(documents(spark, rows), min_docs=3, n_batches=2)
    )
    assert result == to_multiset(brute_force_line_dedup(rows, 3))
    assert (
        result[1, "own\n\n \nÉ", 5, 1] == 1
        and result[5, "thrice in one document", 2, 1] == 3
    )


def test_handles_empty_input(spark):
    assert not to_multiset(drop_common_lines(documents(spark, []), n_batches=2))


def test_index_compacts_batches_and_tolerates_reopening_replays_and_truncated_manifest(
    spark, tmp_path
):
    rng = random.Random(2)
    rows = [
        (doc_id, "\n".join(f"line {int(rng.paretovariate(0.6))}" for _ in range(6)))
        for doc_id in range(100)
    ]
    index_dir = tmp_path / "it's an index"
    for batch_id in [0, 1, 1, 2, 3, 4]:
        index = LineIndex(spark, str(index_dir), min_docs=5, runs_per_level=2)
        index.add(documents(spark, rows[batch_id::5]), f"delivery-{batch_id}")
        if batch_id == 2:
            (
                index_dir
                / "manifests"
                / f"{len(list(index_dir.glob('manifests/*.json'))) + 1:09}.json"
            ).write_text('{"ver')

    assert sorted(index.levels.values()) == [0, 2]
    assert to_multiset(index.strip(documents(spark, rows))) == to_multiset(
        brute_force_line_dedup(rows, 5)
    )
    for path in index_dir.glob("run-*/*.parquet"):
        hashes = pq.read_table(path)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    with pytest.raises(ValueError, match="min_docs"):
        LineIndex(spark, str(index_dir), min_docs=6)


def test_batch_anti_joins_bucketed_runs_without_shuffling_them(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_docs=1)
    index.add(documents(spark, [(1, "a\nb")]), "first")
    index.add(documents(spark, [(2, "c")]), "second")
    batch = create_small_table(
        spark, [(3, "b\nc\nd")], "doc_id bigint, text string"
    ).repartition(2)
    unmatched_lines = index.unsettled(hash_lines(select_keyed_texts(batch)))
    plan = get_executed_plan(unmatched_lines)
    assert (
        plan.count("SortMergeJoin")
        == plan.count("LeftAnti")
        == plan.count("Bucketed: true")
        == 2
    )
    assert unmatched_lines.count() == 1
    assert to_multiset(index.strip(batch)) == to_multiset([(3, "d", 3, 2)])
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
