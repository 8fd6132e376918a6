"""Vectors as ``array<double>`` columns, and as numpy matrices inside tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_sum(vector: Column) -> Column:
    """Sum the elements of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def as_shares(vector: Column) -> Column:
    """Clip negative elements to 0 and normalize to sum to 1. Return uniform shares if no element is positive."""
    clipped = F.transform(vector, lambda x: F.greatest(x, F.lit(0.0)))

    def normalize(total: Column) -> Column:
        return F.transform(
            clipped, lambda x: F.coalesce(F.try_divide(x, total), 1 / F.size(vector))
        )

    return F.aggregate(clipped, F.lit(0.0), lambda acc, x: acc + x, normalize)


def vector_argmax(vector: Column) -> Column:
    """Return the zero-based index of a vector's largest element, choosing the first on ties."""
    return F.array_position(vector, F.array_max(vector)).cast("int") - 1


def id_array(ids: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal that maps vector positions to ids."""
    return F.expr(f"array({', '.join(f'{int(value)}L' for value in ids)})").cast(
        "array<bigint>"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one vector per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
