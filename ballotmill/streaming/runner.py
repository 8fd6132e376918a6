"""Shared streaming utilities for reading sources, running queries and writing changed rows."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotmill.operators.joins import broadcast_if_short, join_null_safe
from ballotmill.operators.ranking import last_per_key
from ballotmill.operators.reuse import materialize
from ballotmill.sources.merge_table import MAX_CHANGE_BATCHES, MergeTable
from ballotmill.sources.tables import (
    cast_to_declared_schema,
    get_stored_schema,
    table_path,
)


def read_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None
) -> DataFrame:
    """Read a table in ``source_dir`` as a stream, cast to its declared schema."""
    reader = spark.readStream.schema(get_stored_schema(spark, source_dir, table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Use a glob pattern so the path can match a single file; a plain path must be a directory.
    return cast_to_declared_schema(
        reader.parquet(table_path(source_dir, f"{{{table}}}")), table
    )


def run_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on every available micro-batch, checkpointing under ``folder``.

    After a restart, the last batch may be replayed with the same batch ID, so ``process_batch``
    must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{folder}/_progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_fetches(fetches_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``fetch_id``, keeping the first occurrence.

    Spark's stateful deduplication has no partial aggregation and would shuffle all duplicates of a
    fetch to one task, so each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["fetch_id"].to_numpy(), return_index=True)[1]
            )

    return fetches_df.mapInArrow(deduplicate_batches, fetches_df.schema).dropDuplicates(
        ["fetch_id"]
    )


def build_key_filter(
    batch_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a semi-join filter for a table with unique ``keys``. Small batches are broadcast to avoid a shuffle."""
    return lambda stored_df: stored_df.join(
        broadcast_if_short(batch_df.select(*keys)), list(keys), "left_semi"
    )


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table partitioned by batch ID, so a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the table's columns from ``df`` to the partition for ``batch_id``."""
        df.select(self.schema.names).write.parquet(
            f"{self.path}/batch={batch_id}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )


class UpsertTable:
    """A table with one row per key, where each batch writes only new or changed rows.

    The table is bucketed by its keys unless ``max_changes`` is 0, in which case every batch rewrites it anyway.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = MAX_CHANGE_BATCHES,
    ):
        self._keys = keys
        get_latest_records = partial(last_per_key, keys=keys, order=["batch_id"])
        bucket_by = keys if max_changes else ()
        self._table = MergeTable(
            spark,
            path,
            f"{schema}, batch_id bigint",
            get_latest_records,
            max_changes,
            bucket_by,
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update the rows of ``df`` by key."""
        # Force evaluation even for a replayed batch that is already stored, so a stateful stream can commit its state.
        df = materialize(df)
        if batch_id:
            stored_df = self._table.look_up(df, build_key_filter(df, self._keys))
            df = join_null_safe(df, stored_df, df.columns, "left_anti")
        self._table.merge(df.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop("batch_id")
