"""Line-level deduplication across documents, backed by an incremental index.

The index is organized like an LSM tree: levels of sorted runs that map line hashes to document counts. Each
new batch is anti-joined against the runs with a sort-merge join to drop lines already known to be common, and
the remainder is written as a new run. When a level is full, its runs are compacted into a single run at the
next level. All runs use the same bucketing, so only the batch is shuffled, never the index.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.llm.texts import WHITESPACE, ascii_lower, select_keyed_texts
from ballotmill.operators.joins import join_lookup
from ballotmill.operators.reuse import materialize
from ballotmill.sources.folders import SharedPath, resolve_output_folder
from ballotmill.sources.tables import create_small_table, union_by_name

_RUN_SCHEMA = "line_hash binary, n_docs bigint"


def drop_common_lines(
    docs_df: DataFrame, min_docs: int = 10, n_batches: int = 4, out: str | None = None
) -> DataFrame:
    """Remove lines that appear in at least ``min_docs`` documents.

    Returns ``doc_id``, ``text``, ``n_lines`` and ``n_dropped``. Texts are split on line feeds, and lines are
    compared after trimming whitespace and lowercasing ASCII letters. Blank lines are always kept. A null or empty
    text counts as one blank line. Rows with the same ID and text count as one document, but all of them are
    returned. A null ID is treated like any other ID.

    Documents are hash-partitioned into ``n_batches`` batches and added to a new index in ``out``. Use
    ``LineIndex`` to append later batches.
    """
    index = LineIndex(
        docs_df.sparkSession,
        resolve_output_folder(docs_df.sparkSession, out, "line_index"),
        min_docs,
    )
    if index.batches:
        raise FileExistsError(
            f"{out} already holds a line index; extend it with LineIndex.add"
        )
    texts_df = select_keyed_texts(docs_df)
    lines_df = materialize(hash_lines(texts_df))
    for batch_id in range(n_batches):
        index.add_lines(
            lines_df.filter(F.pmod(F.xxhash64("key"), F.lit(n_batches)) == batch_id),
            f"initial-{batch_id}",
        )
    return _remove_lines(texts_df, lines_df, index.common())


def hash_lines(texts_df: DataFrame) -> DataFrame:
    """Return ``key``, ``line_no`` and a 128-bit ``line_hash`` for each non-blank line."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    lines_df = texts_df.select(
        "key", F.posexplode_outer(trimmed).alias("line_no", "line")
    ).filter(F.col("line") != "")
    return lines_df.select(
        "key", "line_no", F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash")
    )


class LineIndex:
    """A persistent index of document counts per line. Supports only one writer at a time.

    Runs are immutable. Each update commits by writing a versioned manifest that lists the active runs, so an
    interrupted job leaves the last committed state intact. Runs not listed in the latest manifest can be deleted.

    With ``min_docs=1``, calling ``strip`` before ``add`` removes every line seen in an earlier batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = 10,
        runs_per_level: int = 4,
    ):
        if min_docs < 1 or runs_per_level < 2:
            raise ValueError(
                "min_docs must be at least 1 and runs_per_level at least 2"
            )
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        initial_state = {
            "version": 0,
            "min_docs": min_docs,
            "n_buckets": n_buckets,
            "batches": [],
            "levels": {},
        }
        self._state = self._newest_manifest() or initial_state
        if self._state["min_docs"] != min_docs:
            raise ValueError(
                f"the index in {folder} counts up to min_docs={self._state['min_docs']}"
            )
        self._is_common = F.col("n_docs") >= min_docs

    @property
    def batches(self) -> list[str]:
        """The names of the batches added so far."""
        return self._state["batches"]

    @property
    def levels(self) -> dict[str, int]:
        """A mapping from each active run to its level."""
        return self._state["levels"]

    def add(self, docs_df: DataFrame, batch_name: str) -> None:
        """Index the lines in a batch of new documents, unless ``batch_name`` has already been added."""
        self.add_lines(hash_lines(select_keyed_texts(docs_df)), batch_name)

    def add_lines(self, lines_df: DataFrame, batch_name: str) -> None:
        """Index a batch of hashed lines, unless ``batch_name`` has already been added."""
        if batch_name not in self.batches:
            run = self._write_run(self.unsettled(lines_df))
            self._commit(
                batches=[*self.batches, batch_name], levels={**self.levels, run: 0}
            )
        self._compact()

    def unsettled(self, lines_df: DataFrame) -> DataFrame:
        """Count a batch's documents per line, excluding lines that already reach ``min_docs`` in any single run."""
        counts_df = lines_df.groupBy("line_hash").agg(
            F.count_distinct("key").alias("n_docs")
        )
        for run in self.levels:
            counts_df = counts_df.join(
                self._read_run(run).filter(self._is_common).hint("merge"),
                "line_hash",
                "left_anti",
            )
        return counts_df

    def common(self) -> DataFrame:
        """Return the ``line_hash`` of every line that appears in at least ``min_docs`` indexed documents."""
        return materialize(
            self._merged(list(self.levels)).filter(self._is_common).select("line_hash")
        )

    def strip(self, docs_df: DataFrame) -> DataFrame:
        """Remove known common lines from ``docs_df``. The output schema matches ``drop_common_lines``."""
        texts_df = select_keyed_texts(docs_df)
        return _remove_lines(texts_df, hash_lines(texts_df), self.common())

    def _compact(self) -> None:
        for level in range(max(self.levels.values()) + 1):
            level_runs = [
                run for run, run_level in self.levels.items() if run_level == level
            ]
            if len(level_runs) >= self._runs_per_level:
                other_runs = {
                    run: run_level
                    for run, run_level in self.levels.items()
                    if run_level != level
                }
                self._commit(
                    levels={
                        **other_runs,
                        self._write_run(self._merged(level_runs)): level + 1,
                    }
                )

    def _merged(self, runs: list[str]) -> DataFrame:
        if not runs:
            return create_small_table(self._spark, [], _RUN_SCHEMA)
        # Aggregate each run first: Spark 4.1 relies on input bucketing when planning a union, but only uses
        # bucketed scans under a join or an aggregate.
        return _sum_doc_counts(
            union_by_name(_sum_doc_counts(self._read_run(run)) for run in runs)
        )

    def _write_run(self, counts_df: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        n_buckets = self._state["n_buckets"]
        writer = (
            counts_df.repartition(n_buckets, "line_hash")
            .write.bucketBy(n_buckets, "line_hash")
            .sortBy("line_hash")
        )
        with self._passing_table() as table_name:
            writer.saveAsTable(table_name, "parquet", path=f"{self._folder}/{run}")
        return run

    def _read_run(self, run: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._state['n_buckets']} BUCKETS"
        with self._passing_table() as table_name:
            ddl = f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}"
            self._spark.sql(ddl, path=f"{self._folder}/{run}")
            return self._spark.table(table_name)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary name for an external table and drop the table on exit.

        Spark only tracks bucketing through its catalog. Dropping the table leaves the data files in place.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _commit(self, **changes) -> None:
        state = {**self._state, **changes, "version": self._state["version"] + 1}
        SharedPath(
            self._spark, f"{self._folder}/manifests/{state['version']:09}.json"
        ).write_text(json.dumps(state))
        self._state = state

    def _newest_manifest(self) -> dict | None:
        """Return the latest manifest, skipping any that were only partially written."""
        for filename in reversed(
            SharedPath(self._spark, f"{self._folder}/manifests").children()
        ):
            with suppress(json.JSONDecodeError):
                return json.loads(
                    SharedPath(
                        self._spark, f"{self._folder}/manifests/{filename}"
                    ).read_text()
                )
        return None


def _sum_doc_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))


def _remove_lines(
    texts_df: DataFrame, lines_df: DataFrame, common_hashes_df: DataFrame
) -> DataFrame:
    matched_df = join_lookup(
        lines_df, common_hashes_df, ["line_hash"], ["key"], "left_semi"
    )
    dropped_lines_df = matched_df.groupBy("key").agg(
        F.collect_set("line_no").alias("dropped")
    )
    remaining_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(remaining_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return (
        texts_df.join(dropped_lines_df, "key", "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "key.doc_id",
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(deduped_text)
            .alias("text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("bigint")
            .alias("n_dropped"),
        )
    )
