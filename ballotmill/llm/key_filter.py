"""A Bloom filter that keeps rows without a join partner from leaving the task that makes them.

It never rejects a key that it holds, and an exact join always follows. Its size is bounded: with more
keys than fit, it lets more rows through to that join and the result stays the same.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 1 << 27
MIN_FILTER_BYTES = 1 << 16
BYTES_PER_KEY = 2

# A key's low bits choose a 64-bit cell, and the six bits at each of these places one bit in it.
_HASH_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class KeyFilter:
    """A broadcast summary of 64-bit hashes."""

    cells: Broadcast

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "KeyFilter":
        """Summarise a column of materialised ``rows``."""
        wanted = 1 << (rows.count() * BYTES_PER_KEY).bit_length()
        cells = np.zeros(
            min(max(wanted, MIN_FILTER_BYTES), MAX_FILTER_BYTES) // 8, np.int64
        )
        bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({column}, {place}) & 63))"
                for place in _HASH_BIT_SHIFTS
            )
        )
        cell = F.col(column).bitwiseAND(len(cells) - 1).cast("int")
        filled = (
            rows.groupBy(cell.alias("cell")).agg(F.bit_or(bits).alias("bits")).toArrow()
        )
        cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy()
        return cls(rows.sparkSession.sparkContext.broadcast(cells))

    def keep(self, rows: DataFrame, column: str) -> DataFrame:
        """The ``rows`` whose ``column`` may be among the summarised keys."""

        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch.take(self.passing(batch[column].to_numpy())) for batch in batches
            )

        return rows.mapInArrow(kept, rows.schema)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Inside a task: the positions of the keys that may be among the summarised ones."""
        keys = keys.view(np.int64)
        cells = self.cells.value[keys & (len(self.cells.value) - 1)]
        first, second, third = (
            cells >> ((keys >> place) & 63) for place in _HASH_BIT_SHIFTS
        )
        return np.flatnonzero(first & second & third & 1)
