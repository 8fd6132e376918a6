"""Distributed sparse matrices in coordinate (COO) format: DataFrames of ``row``, ``column`` and ``value``."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.functions.sparse import Sparse
from ballotmill.operators.ranking import get_top_n
from ballotmill.operators.reuse import materialize
from ballotmill.session import run_concurrently
from ballotmill.sources.tables import create_small_table

_ENTRY_SCHEMA = "row bigint, column bigint, value double"

# Variance below this threshold, relative to the magnitude of the values, is treated as rounding error.
ZERO_VARIANCE_THRESHOLD = 1e-13

_OVERSAMPLING_AXES = 45
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1000


class PrincipalComponents(NamedTuple):
    """PCA result: the axes as matrix columns, the mean projected onto them, and their explained variance ratios."""

    axes: DataFrame
    centre: np.ndarray
    variance_shares: np.ndarray


def compute_cross_products(
    df: DataFrame, left: str, right: str, label: Column | None = None
) -> DataFrame:
    """Sum the outer products of the sparse columns ``left`` and ``right``, optionally per integer ``label``.

    Tasks multiply blocks of rows, so each key pair is emitted once per batch rather than once per row.
    """

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label_value in np.unique(labels):
                left_vectors, right_vectors = map(
                    Sparse.of, batch.filter(labels == label_value).columns[1:]
                )
                for row_keys, a in left_vectors.slabs(left_vectors.distinct_keys):
                    for column_keys, b in right_vectors.slabs(
                        right_vectors.distinct_keys
                    ):
                        i, j = np.nonzero(products := a.T @ b)
                        entries = [
                            np.full(len(i), label_value),
                            row_keys[i],
                            column_keys[j],
                            products[i, j],
                        ]
                        yield pa.record_batch(
                            entries, ["label", "row", "column", "value"]
                        )

    labelled = df.select(
        (F.lit(0) if label is None else label).cast("bigint"), left, right
    ).toDF("label", "a", "b")
    summed = _sum_entries(
        labelled.mapInArrow(multiply_batches, f"label bigint, {_ENTRY_SCHEMA}"), "label"
    )
    return summed.drop("label") if label is None else summed


def multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the matrix product of ``left`` and ``right``."""
    right_entries = right.withColumnsRenamed({"row": "inner", "value": "by"})
    pairs = left.withColumnRenamed("column", "inner").join(right_entries, "inner")
    return _sum_entries(pairs.withColumn("value", F.col("value") * F.col("by")))


def compute_principal_components(
    vectors: DataFrame, column: str, n_axes: int
) -> PrincipalComponents:
    """Run PCA on a sparse column of a materialised DataFrame, using subspace iteration on its covariance.

    The input is read only to build the covariance, and only subspace-sized matrices are collected to the driver.
    The first iteration is exact if the number of keys does not exceed the subspace dimension. Each axis is oriented
    so that its largest-magnitude loading is positive, and axes with zero variance are all zeros.
    """
    n_rows = vectors.count()
    mean = F.sum("value") / n_rows
    mean_square = F.sum(F.col("value") ** 2) / n_rows
    keys = vectors.select(F.inline(column)).groupBy(F.col("key").alias("row"))
    keys = materialize(
        keys.agg(
            mean.alias("mean"),
            mean_square.alias("square"),
            (mean_square - mean * mean).alias("variance"),
        )
    )
    total_variance, total_mean_square = (
        keys.agg(F.sum("variance"), F.sum("square")).fillna(0).first()
    )
    means = keys.select("row", F.lit(0).alias("column"), F.col("mean").alias("value"))
    second_moments = materialize(
        _scale(compute_cross_products(vectors, column, column), 1 / max(n_rows, 1))
    )

    subspace_dim = n_axes + _OVERSAMPLING_AXES
    basis = materialize(_build_initial_basis(keys, subspace_dim))
    for _ in range(_MAX_ITERATIONS):
        mean_correction = multiply_matrices(
            means, multiply_matrices(_transpose(means), basis)
        )
        cov_times_basis = materialize(
            _sum_entries(
                multiply_matrices(second_moments, basis).unionByName(
                    _scale(mean_correction, -1)
                )
            )
        )
        variances, rotation = _solve_rayleigh_ritz(
            basis,
            cov_times_basis,
            subspace_dim,
            ZERO_VARIANCE_THRESHOLD * total_mean_square,
        )
        leading_rotation = rotation[:, :n_axes]
        residuals = _sum_entries(
            _rotate(cov_times_basis, leading_rotation).unionByName(
                _rotate(basis, -leading_rotation * variances[:n_axes])
            )
        )
        if residuals.filter(
            F.abs("value")
            > _TOLERANCE * variances[0]
            + ZERO_VARIANCE_THRESHOLD * total_mean_square / 100
        ).isEmpty():
            axes = _normalize_axis_signs(keys, _rotate(basis, leading_rotation), n_axes)
            projected_mean = _collect_matrix(
                multiply_matrices(_transpose(means), axes), (1, n_axes)
            )[0]
            return PrincipalComponents(
                axes, projected_mean, variances[:n_axes] / (total_variance or 1)
            )
        basis = materialize(
            _rotate(cov_times_basis, rotation / np.where(variances > 0, variances, 1))
        )
    raise ArithmeticError(
        f"the principal axes did not settle in {_MAX_ITERATIONS} iterations"
    )


def _build_initial_basis(keys: DataFrame, subspace_dim: int) -> DataFrame:
    """Assign a basis column to each of the highest-variance keys and hash the remaining keys into those columns."""
    ranked = keys.join(
        get_top_n(keys, [F.desc("variance"), "row"], subspace_dim).select(
            "row", "position"
        ),
        "row",
        "left",
    )
    column = F.pmod(F.coalesce("position", F.xxhash64("row")), F.lit(subspace_dim))
    return ranked.select(
        "row", column.alias("column"), (1 + F.xxhash64("row") / 2.0**64).alias("value")
    )


def _solve_rayleigh_ritz(
    basis: DataFrame, cov_times_basis: DataFrame, subspace_dim: int, noise_floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values (variances) in descending order and the basis coefficients of their Ritz vectors."""
    gram, projected_cov = run_concurrently(
        basis.sparkSession,
        lambda: _collect_matrix(
            multiply_matrices(_transpose(basis), basis), (subspace_dim, subspace_dim)
        ),
        lambda: _collect_matrix(
            multiply_matrices(_transpose(basis), cov_times_basis),
            (subspace_dim, subspace_dim),
        ),
    )
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram)
    orthonormalizer = gram_eigenvectors / np.sqrt(
        np.where(gram_eigenvalues > 1e-9, gram_eigenvalues, np.inf)
    )
    variances, eigenvectors = np.linalg.eigh(
        orthonormalizer.T @ projected_cov @ orthonormalizer
    )
    return (variances * (variances > noise_floor))[::-1], (
        orthonormalizer @ eigenvectors * (variances > noise_floor)
    )[:, ::-1]


def _normalize_axis_signs(keys: DataFrame, axes: DataFrame, n_axes: int) -> DataFrame:
    """Zero-fill missing loadings and make each axis's largest-magnitude loading positive; ties use the smallest key."""
    zeros = keys.select(
        "row",
        F.explode(F.lit(list(range(n_axes)))).alias("column"),
        F.lit(0.0).alias("value"),
    )
    axes = materialize(_sum_entries(axes.unionByName(zeros)))
    largest_loading = F.min_by("value", F.struct(-F.round(F.abs("value"), 9), "row"))
    signs = F.broadcast(
        axes.groupBy("column").agg(F.signum(largest_loading).alias("sign"))
    )
    return materialize(_scale(axes.join(signs, "column"), F.col("sign")).drop("sign"))


def _rotate(matrix: DataFrame, rotation: np.ndarray) -> DataFrame:
    entries = [(*index, value) for index, value in np.ndenumerate(rotation) if value]
    return multiply_matrices(
        matrix,
        F.broadcast(create_small_table(matrix.sparkSession, entries, _ENTRY_SCHEMA)),
    )


def _collect_matrix(matrix: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    values = np.zeros(shape)
    for entry in matrix.collect():
        values[entry.row, entry.column] = entry.value
    return values


def _transpose(matrix: DataFrame) -> DataFrame:
    return matrix.select(
        F.col("column").alias("row"), F.col("row").alias("column"), "value"
    )


def _scale(matrix: DataFrame, factor: float | Column) -> DataFrame:
    return matrix.withColumn("value", F.col("value") * factor)


def _sum_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    return entries.groupBy(*group_cols, "row", "column").agg(
        F.sum("value").alias("value")
    )
