"""Track completed stages by input fingerprint so that an interrupted job can resume."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.sources.folders import SharedPath

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageMarkers:
    """Marker files in ``folder`` that record the input ``fingerprint`` of each completed stage."""

    spark: SparkSession
    folder: str
    fingerprint: str

    def once(self, name: str, func: Callable, *args) -> Callable[[], None]:
        """Return a callable that invokes ``run`` with these arguments."""
        return partial(self.run, name, func, *args)

    def run(self, name: str, func: Callable, *args) -> None:
        """Call ``func`` unless the stage is complete. It must be idempotent, as an interrupted stage is rerun."""
        marker = SharedPath(self.spark, f"{self.folder}/{name}")
        if marker.read_text() == self.fingerprint:
            log.info("stage %s is already finished", name)
            return
        marker.write_text("")
        func(*args)
        marker.write_text(self.fingerprint)


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a digest that changes when any path is overwritten or appended to. Only metadata is read."""
    return _digest(
        [(str(path), SharedPath(spark, str(path)).signature()) for path in paths]
    )


def fingerprint_rows(*dfs: DataFrame) -> str:
    """Return a digest of the row contents, independent of storage location and row order."""
    return _digest(
        [tuple(df.agg(F.count("*"), F.sum(_row_hash(df))).first()) for df in dfs]
    )


def _row_hash(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    return F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20)")


def _digest(values: list) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()
