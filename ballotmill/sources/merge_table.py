"""Upserts into plain Parquet folders."""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotmill.sources.folders import SharedPath

MAX_CHANGE_BATCHES = 8

_BATCH_FOLDER = re.compile(r"\d{10}-(snapshot|changes)")
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class _Manifest:
    """Table state after a batch, mapping each bucket to the batch folders that hold its current rows."""

    next_batch_id: int
    n_buckets: int
    folders: dict[str, list[str]]


@dataclass(frozen=True)
class MergeTable:
    """A Parquet-backed table that merges each numbered batch exactly once.

    ``combine`` reduces rows of ``schema`` to the table's current rows, for example the latest row
    per key. It must return the same result when parts of its input have already been combined.

    With ``bucket_by``, the table is hash-partitioned into one bucket per shuffle partition of the
    session that creates it, and a batch reads and compacts only the affected buckets. Rows that are
    combined must share their ``bucket_by`` values. Without it, the table has a single bucket.

    Each batch writes one new folder and commits by writing its manifest, so an interrupted merge
    leaves the table unchanged. The folder holds the batch's changes and a compacted copy of each
    bucket that has accumulated ``max_changes`` change batches. Folders not referenced by the latest
    manifest are never read again and can safely expire.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    max_changes: int = MAX_CHANGE_BATCHES
    bucket_by: Sequence[str | Column] = ()

    def next_batch_id(self) -> int:
        """Return the last merged batch id plus one, or 0 for a new table."""
        return self._manifest().next_batch_id

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``df`` as batch ``batch_id``, which defaults to the next id. Replayed batches are skipped.

        Columns are matched by name, and those missing from ``df`` are filled with null.
        """
        manifest = self._manifest()
        batch_id = manifest.next_batch_id if batch_id is None else batch_id
        if batch_id < manifest.next_batch_id:
            return
        df = df.to(StructType.fromDDL(self.schema))
        retained = {
            bucket: names
            for bucket, names in manifest.folders.items()
            if len(names) <= self.max_changes
        }
        if buckets_to_compact := manifest.folders.keys() - retained.keys():
            df = self._scan(manifest, buckets_to_compact).unionByName(df)

        batch_folder = f"{batch_id:010d}-{'changes' if retained else 'snapshot'}"
        written_buckets = self._write(
            self.combine(df), f"{self.path}/{batch_folder}", manifest.n_buckets
        )
        folders = retained | {
            bucket: [*retained.get(bucket, []), batch_folder]
            for bucket in written_buckets
        }
        new_manifest = _Manifest(batch_id + 1, manifest.n_buckets, folders)
        SharedPath(self.spark, f"{self.path}/{batch_folder}/{_MANIFEST}").write_text(
            json.dumps(asdict(new_manifest))
        )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        manifest = self._manifest()
        df = self._scan(manifest, manifest.folders)
        return (
            self.combine(df)
            if any(len(names) > 1 for names in manifest.folders.values())
            else df
        )

    def look_up(
        self, keys_df: DataFrame, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the current rows selected by ``key_filter``, scanning only the buckets of ``keys_df``.

        ``keys_df`` must be materialized, and ``key_filter`` must keep either all or none of a key's rows.
        """
        manifest = self._manifest()
        buckets = manifest.folders.keys()
        if self.bucket_by:
            bucket_rows = (
                keys_df.select(self._bucket(manifest.n_buckets)).distinct().collect()
            )
            buckets &= {f"bucket={bucket_id}" for (bucket_id,) in bucket_rows}
        return self.combine(key_filter(self._scan(manifest, buckets)))

    def _write(self, df: DataFrame, folder: str, n_buckets: int) -> list[str]:
        """Write a batch folder and return its bucket names. An unbucketed table uses the folder itself."""
        if not self.bucket_by:
            df.write.parquet(folder, mode="overwrite")
            return [""]
        bucketed_df = df.withColumn("bucket", self._bucket(n_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.parquet(folder, mode="overwrite", partitionBy="bucket")
        return [
            name
            for name in SharedPath(self.spark, folder).children()
            if name.startswith("bucket=")
        ]

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(n_buckets))

    def _manifest(self) -> _Manifest:
        """Load the latest fully written manifest."""
        for name in filter(
            _BATCH_FOLDER.fullmatch,
            reversed(SharedPath(self.spark, self.path).children()),
        ):
            with suppress(json.JSONDecodeError):
                text = SharedPath(
                    self.spark, f"{self.path}/{name}/{_MANIFEST}"
                ).read_text()
                return _Manifest(**json.loads(text or ""))
        return _Manifest(
            0, int(self.spark.conf.get("spark.sql.shuffle.partitions")), {}
        )

    def _scan(self, manifest: _Manifest, buckets: Iterable[str]) -> DataFrame:
        paths = (
            f"{self.path}/{name}/{bucket}"
            for bucket in buckets
            for name in manifest.folders[bucket]
        )
        return self.spark.read.schema(self.schema).parquet(*paths)
