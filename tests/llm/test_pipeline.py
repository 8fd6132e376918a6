import random
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ballotmill.sources.tables import read_raw_table
from tests.llm.corpus import to_multiset, documents, generate_text, read_stored_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def collect_stage_outputs(spark, input_dir, output_dir):
    corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    return [pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES]


def test_each_stage_drops_expected_documents_and_handles_edge_case_rows(
    spark, sample, tmp_path
):
    rng = random.Random(18)
    original_text = generate_text(rng, 200)
    benchmark_text = read_stored_rows(sample, "benchmark", "text")[0][0]
    # These documents, including the insults, are synthetic test data.
    texts = [
        (-1, f"{generate_text(rng, 30)} you pathetic worthless idiot"),
        *[
            (-3, original_text),
            (-2, f"{original_text} and a postscript"),
            *[(-4, generate_text(rng, 50))] * 2,
        ],
        (-5, f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}"),
        *[
            (-6, None),
            (-7, ""),
            (None, generate_text(rng, 50)),
            (-8, "the long and short of it " * 10_000),
        ],
    ]
    rows = read_stored_rows(
        sample, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    docs = documents(spark, rows + [(*row, None, None, None) for row in texts], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for table in ("labels", "benchmark"):
        read_raw_table(spark, sample, table).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )

    *stage_outputs, index = collect_stage_outputs(spark, tmp_path, tmp_path / "out")
    assert all(table.column_names == docs.columns for table in stage_outputs)
    ids = [
        to_multiset(docs.select("doc_id")),
        *(
            to_multiset(zip(table["doc_id"].to_pylist()))
            for table in [*stage_outputs, index]
        ),
    ]
    dropped_ids = [
        {n for (n,) in before - after if n is None or n < 0}
        for before, after in zip(ids, ids[1:])
    ]
    assert dropped_ids[:3] == [{-1}, {-2, -4}, {-5}] and {-6, -7} <= dropped_ids[3]
    assert (
        ids[3].total() > 0.7 * len(rows)
        and 1 < max(ids[4].values()) <= 3
        and ids[5] == ids[4]
    )
    index = index.sort_by("start")
    assert (
        index["start"].to_pylist()
        == [0, *accumulate(index["n_tokens"].to_pylist())][:-1]
    )


def test_resumes_interrupted_run_and_restarts_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(doc_id):
        def stage(spark, docs, *dirs):
            calls.append(doc_id)
            if len(calls) == 2:
                raise InterruptedError
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def write_input_table(table, doc_ids):
        df = documents(spark, zip(doc_ids), "doc_id bigint")
        df.write.parquet(str(tmp_path / f"{table}.parquet"), mode="overwrite")

    def run_pipeline():
        return to_multiset(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).select(
                "doc_id"
            )
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(doc_id) for doc_id in range(3)]
    )
    for table in corpus_pipeline.INPUT_TABLES:
        write_input_table(table, range(4))
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert run_pipeline() == to_multiset([[3]]) and calls == [0, 1, 1, 2]
    write_input_table("documents", [])
    assert not run_pipeline() and calls[4:] == [0, 1, 2]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, sample, name, stage):
    assert stage(spark, documents(spark, [], SCHEMA), sample).isEmpty()
