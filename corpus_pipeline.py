"""Pipeline that turns raw documents into token files for training.

Each stage reads the previous stage's output and is persisted to shared storage before the next begins, so executor
loss never recomputes a completed stage. All stages but the last preserve their input columns, regardless of column
names. Every stage returns an empty table for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ballotmill.llm.decontamination import drop_contaminated
from ballotmill.llm.jaccard_join import drop_near_duplicates
from ballotmill.llm.jobs import SOURCE_WEIGHTS, publish_tokens
from ballotmill.llm.mixing import mix_documents, plan_mix
from ballotmill.llm.toxicity import drop_toxic, train_toxicity_model
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import overwrite
from ballotmill.sources.stages import StageMarkers, fingerprint_files
from ballotmill.sources.tables import read_raw_table, table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the source's labels. Keep null, empty and duplicate texts."""
    model = train_toxicity_model(
        read_raw_table(spark, sf_dir, "documents"),
        read_raw_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Exact duplicates also form a cluster, null IDs sort last within a cluster, and all texts without words are kept.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item, including rows with a null ID. Keep null and empty texts."""
    return drop_contaminated(docs, read_raw_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to three times so that every source, including null, matches its weight.

    Texts without words are dropped. Rows with a null ID and duplicate rows are treated as ordinary documents.
    """
    return mix_documents(docs, plan_mix(docs, SOURCE_WEIGHTS))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write token files in document ID order, nulls first, and return their index. A missing text yields only EOS."""
    return publish_tokens(docs, out)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the index of the token files written to ``tokens``.

    A rerun with the same ``out`` skips completed intermediate stages unless one of the ``INPUT_TABLES`` has
    changed. The token files are always rewritten.
    """
    output_dir = resolve_output_folder(spark, out, "corpus_pipeline")
    input_fingerprint = fingerprint_files(
        spark, *(table_path(sf_dir, table) for table in INPUT_TABLES)
    )
    stage_markers = StageMarkers(spark, f"{output_dir}/_finished", input_fingerprint)

    def run_stage(transform: Callable, docs: DataFrame, path: str) -> None:
        overwrite(transform(spark, docs, sf_dir), path)

    *intermediate_stages, (final_stage_name, publish) = STAGES
    docs = read_raw_table(spark, sf_dir, "documents")
    for stage_name, transform in intermediate_stages:
        stage_markers.run(
            stage_name, run_stage, transform, docs, f"{output_dir}/{stage_name}"
        )
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return overwrite(
        publish(spark, docs, sf_dir, f"{output_dir}/tokens"),
        f"{output_dir}/{final_stage_name}",
    )
