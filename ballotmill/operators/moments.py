"""Sufficient statistics for linear models: sums and cross products of a vector column.

A single pass aggregates any number of rows into a matrix whose size depends only on the vector length.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.functions.vectors import to_matrix


@dataclass(frozen=True)
class Moments:
    """Row count and weighted cross products of vectors augmented with a leading intercept term of 1."""

    count: int
    augmented: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.count + other.count, self.augmented + other.augmented)

    @property
    def weight(self) -> float:
        """The total weight of the rows."""
        return self.augmented[0, 0]

    @property
    def mean(self) -> np.ndarray:
        """The weighted mean vector."""
        return self.augmented[0, 1:] / self.weight

    @property
    def mean_products(self) -> np.ndarray:
        """The weighted second-moment matrix."""
        return self.augmented[1:, 1:] / self.weight

    @property
    def covariance(self) -> np.ndarray:
        """The weighted covariance matrix."""
        return self.mean_products - np.outer(self.mean, self.mean)


def compute_moments_by_label(
    df: DataFrame, label: Column, vector: Column, weight: Column | None = None
) -> dict[int, Moments]:
    """Compute moments grouped by ``label``, a low-cardinality integer such as a cross-validation fold."""
    weight = F.lit(1.0) if weight is None else weight.cast("double")
    labelled = df.select(
        label.alias("label"), vector.alias("vector"), weight.alias("weight")
    )
    return {
        label_value: Moments(
            int(sums[0]), sums[1:].reshape(math.isqrt(len(sums) - 1), -1)
        )
        for label_value, sums in sum_arrays(labelled, _compute_batch_moments).items()
    }


def sum_arrays(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Flatten the arrays that ``aggregate_batch`` yields for each batch and sum them by label.

    The number of labels and the array shapes must not grow with the row count. Each task computes
    partial sums and Spark merges them, so only the totals are collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for label, values in aggregate_batch(batch):
                sums[label] = sums.get(label, 0.0) + values.ravel()
        for label, values in sums.items():
            columns = [np.full(len(values), int(label)), np.arange(len(values)), values]
            yield pa.record_batch(columns, ["label", "entry", "value"])

    partial_sums = df.mapInArrow(
        sum_partition, "label bigint, entry bigint, value double"
    )
    totals = (
        partial_sums.groupBy("label", "entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    labels = totals["label"].to_numpy()
    values = totals["value"].to_numpy()
    return {int(label): values[labels == label] for label in np.unique(labels)}


def _compute_batch_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    labels = batch["label"].to_numpy()
    for label in np.unique(labels):
        label_batch = batch.filter(labels == label)
        vectors = np.column_stack(
            [np.ones(len(label_batch)), to_matrix(label_batch["vector"])]
        )
        yield label, np.append(
            len(label_batch), (vectors.T * label_batch["weight"].to_numpy()) @ vectors
        )
