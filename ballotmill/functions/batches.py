"""Arrow batch sizing that limits a Python worker to a few megabytes of text at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 21
ROW_BYTES = 64

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at just under ``BLOCK_BYTES``, unless the session already configures a limit.

    A default 64 MB batch is copied several times off-heap, where executors have the least headroom.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES * 9 // 10)


def split_into_blocks[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], column: str | None = None
) -> Iterator[T]:
    """Split batches at row boundaries into blocks of about ``BLOCK_BYTES``. Record batches are sized by ``column``."""
    for batch in filter(len, batches):
        sizes = (
            pc.binary_length(batch[column] if column else batch).fill_null(0).to_numpy()
            + ROW_BYTES
        )
        split_points = (
            np.flatnonzero(
                np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // BLOCK_BYTES)
            )
            + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
