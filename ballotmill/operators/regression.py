"""Ridge regression from aggregated moments, with out-of-fold prediction.

All folds and all targets are fitted from the same cross-product sums, whereas an iterative solver
would need many passes over the data for each.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.functions.sparse import Sparse
from ballotmill.functions.vectors import to_matrix, to_vectors
from ballotmill.operators.matrices import compute_cross_products
from ballotmill.operators.moments import Moments, compute_moments_by_label
from ballotmill.session import run_concurrently

N_FOLDS = 10

# Candidate L2 penalties, as multiples of the largest eigenvalue of the feature covariance matrix.
_PENALTIES = np.logspace(-7, 1, 33)

_EXAMPLES_PER_TASK = 2_000
_PREDICTIONS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class LinearModel:
    """Linear model that predicts a target vector from a feature vector."""

    intercept: np.ndarray
    slopes: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted targets for each row of ``features``."""
        return self.intercept + features @ self.slopes


@dataclass(frozen=True)
class SparseTargetModel(LinearModel):
    """Multi-target model that stores its residual covariance in factored form to avoid a dense matrix.

    The covariance is the targets' sparse ``mean_products`` minus both ``left.T @ right`` and its transpose.
    """

    mean_products: Sparse
    left: np.ndarray
    right: np.ndarray

    def difference_variances(self, targets: np.ndarray) -> np.ndarray:
        """Return the variance of the residual difference between each of ``targets`` and every target."""
        products = self.mean_products
        selected = self.mean_products.take(targets)
        mean_squares = np.bincount(
            products.rows,
            products.values * (products.rows == products.keys),
            len(products),
        )
        variances = mean_squares - 2 * (self.left * self.right).sum(axis=0)
        covariances = (
            -self.left[:, targets].T @ self.right - self.right[:, targets].T @ self.left
        )
        np.add.at(covariances, (selected.rows, selected.keys), selected.values)
        return variances[targets, None] + variances - 2 * covariances


def fit_ridge(moments: Moments, n_targets: int) -> LinearModel:
    """Fit a ridge regression of the last ``n_targets`` variables on the remaining ones."""
    x = slice(None, -n_targets)
    y = slice(-n_targets, None)
    covariance = moments.covariance
    slopes = _solve_ridge_coefficients(
        moments.count, covariance[x, x], covariance[x, y], covariance[y, y].trace()
    )
    return LinearModel(moments.mean[y] - moments.mean[x] @ slopes, slopes)


def predict_out_of_fold(
    examples: DataFrame,
    keys: Sequence[str],
    n_targets: int,
    weight: Column | None = None,
) -> DataFrame:
    """Add an out-of-fold ``prediction`` of each row's ``targets`` from its ``features``.

    Rows are assigned to folds by hashing ``keys``, and each fold is scored by a model trained only on
    the other folds. Without training rows, the model predicts zeros. Rows with null targets are scored
    but excluded from training. ``examples`` is read twice, so it should be materialized.
    """
    fold_moments = compute_moments_by_label(
        examples.dropna(subset="targets"),
        _assign_fold(keys),
        F.concat("features", "targets"),
        weight,
    )
    models = {
        fold: fit_ridge(moments, n_targets)
        for fold, moments in _sum_training_moments(fold_moments).items()
    }

    def predict(folds: pa.Array, vectors: pa.Array) -> pa.Array:
        features = to_matrix(vectors)
        zero_model = LinearModel(
            np.zeros(n_targets), np.zeros((features.shape[1], n_targets))
        )
        return _predict_per_fold(
            folds,
            features,
            lambda fold, rows: models.get(fold, zero_model).predict(rows),
        )

    return examples.withColumn(
        "prediction",
        F.arrow_udf(predict, "array<double>")(_assign_fold(keys), "features"),
    )


def predict_sparse_out_of_fold(
    examples: DataFrame,
    keys: Sequence[str],
    target_keys: Sequence[int],
    weight: Column,
    predict_fn: Callable[
        [SparseTargetModel, np.ndarray], np.ndarray
    ] = LinearModel.predict,
) -> DataFrame:
    """Predict sparse ``targets`` as in ``predict_out_of_fold``, replacing ``features`` with ``prediction``.

    ``target_keys`` must be sorted and list all keys in use. Each target is fitted from its cross products
    with the features.
    """
    n_targets, train_df = len(target_keys), examples.dropna(
        subset="targets"
    ).withColumn("weight", weight)
    # Coalesce because each task emits a matrix of sums per fold, which would be larger than a small input partition.
    train_df = train_df.coalesce(train_df.count() // _EXAMPLES_PER_TASK + 1)

    def to_weighted_entry(value: Column, key: Column) -> Column:
        return F.struct(
            key.cast("bigint").alias("key"), (value * F.col("weight")).alias("value")
        )

    def collect_target_products(vector: Column) -> list[np.ndarray]:
        sums = compute_cross_products(
            train_df.withColumn("vector", vector),
            "vector",
            "targets",
            _assign_fold(keys),
        ).toArrow()
        folds, rows, columns, values = (
            column.to_numpy() for column in sums.sort_by("row").columns
        )
        return [folds, rows, np.searchsorted(target_keys, columns), values]

    fold_moments, *products = run_concurrently(
        examples.sparkSession,
        lambda: compute_moments_by_label(
            train_df, _assign_fold(keys), F.col("features"), F.col("weight")
        ),
        lambda: collect_target_products(
            F.transform(F.array_prepend("features", 1.0), to_weighted_entry)
        ),
        lambda: collect_target_products(
            F.transform(
                "targets", lambda entry: to_weighted_entry(entry["value"], entry["key"])
            )
        ),
    )
    models = {
        fold: _fit_sparse(
            moments,
            target_keys,
            *(
                [array[folds != fold] for array in coo_arrays]
                for folds, *coo_arrays in products
            ),
        )
        for fold, moments in _sum_training_moments(fold_moments).items()
    }
    block_rows = _PREDICTIONS_PER_BLOCK // (n_targets + 1) + 1

    def get_model(fold: int, n_features: int) -> SparseTargetModel:
        if fold in models:
            return models[fold]
        zeros = np.zeros((n_features, n_targets))
        empty_products = Sparse(
            np.zeros(n_targets + 1, int), np.zeros(0, int), np.zeros(0)
        )
        return SparseTargetModel(
            np.zeros(n_targets), zeros, empty_products, zeros, zeros
        )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(offset, block_rows)
            for batch in batches
            for offset in range(0, len(batch), block_rows)
        ):
            features = to_matrix(block["features"])
            predictions = _predict_per_fold(
                block["fold"],
                features,
                lambda fold, rows: predict_fn(get_model(fold, rows.shape[1]), rows),
            )
            yield block.drop_columns(["features", "fold"]).append_column(
                "prediction", predictions
            )

    schema = (
        examples.drop("features")
        .withColumn("prediction", F.lit(None).cast("array<double>"))
        .schema
    )
    return examples.withColumn("fold", _assign_fold(keys)).mapInArrow(predict, schema)


def _assign_fold(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(N_FOLDS))


def _sum_training_moments(fold_moments: dict[int, Moments]) -> dict[int, Moments]:
    training_moments = {
        held_out: [
            moments for fold, moments in fold_moments.items() if fold != held_out
        ]
        for held_out in range(N_FOLDS)
    }
    return {
        held_out: reduce(operator.add, partials)
        for held_out, partials in training_moments.items()
        if partials
    }


def _predict_per_fold(
    folds: pa.Array,
    features: np.ndarray,
    predict_fn: Callable[[int, np.ndarray], np.ndarray],
) -> pa.Array:
    folds = folds.to_numpy()
    fold_predictions = [
        predict_fn(fold, features[folds == fold]) for fold in np.unique(folds)
    ]
    return to_vectors(
        np.vstack(fold_predictions)[folds.argsort(kind="stable").argsort()]
    )


def _fit_sparse(
    feature_moments: Moments,
    target_keys: Sequence[int],
    feature_products: list[np.ndarray],
    target_products: list[np.ndarray],
) -> SparseTargetModel:
    """Fit a ridge model from cross products in COO format (rows, columns, values).

    ``feature_products`` holds the targets' products with a constant 1 and the features, and
    ``target_products`` holds their products with each other.
    """
    rows, columns, values = feature_products
    sums = np.zeros((len(feature_moments.augmented), len(target_keys)))
    np.add.at(sums, (rows, columns), values / feature_moments.weight)
    target_mean = sums[0]
    cross_cov = sums[1:] - np.outer(feature_moments.mean, sums[0])

    rows, columns, values = target_products
    products = Sparse(
        np.append(np.searchsorted(rows, target_keys), len(rows)),
        columns,
        values / feature_moments.weight,
    )
    total_variance = (
        products.values[products.rows == products.keys].sum()
        - target_mean @ target_mean
    )
    slopes = _solve_ridge_coefficients(
        feature_moments.count, feature_moments.covariance, cross_cov, total_variance
    )
    left = np.vstack([target_mean, slopes])
    right = np.vstack(
        [target_mean / 2, cross_cov - feature_moments.covariance @ slopes / 2]
    )
    return SparseTargetModel(
        target_mean - feature_moments.mean @ slopes, slopes, products, left, right
    )


def _solve_ridge_coefficients(
    n_samples: int,
    feature_cov: np.ndarray,
    cross_cov: np.ndarray,
    total_variance: float,
) -> np.ndarray:
    """Solve for the slopes given the feature covariance, feature-target covariance and total target variance.

    The penalty is chosen by generalized cross-validation (Golub, Heath and Wahba, 1979).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(feature_cov)
    eigenvalues = eigenvalues.clip(min=0)
    projected_cov = eigenvectors.T @ cross_cov

    def compute_gcv_score(penalty: float) -> float:
        explained_variance = np.square(projected_cov).sum(axis=1) @ (
            (eigenvalues + 2 * penalty) / (eigenvalues + penalty) ** 2
        )
        residual_dof = n_samples - 1 - (eigenvalues / (eigenvalues + penalty)).sum()
        return (
            (total_variance - explained_variance) / residual_dof**2
            if residual_dof >= 1
            else np.inf
        )

    penalty = min(
        max(eigenvalues.max(), 1e-9) * _PENALTIES[::-1], key=compute_gcv_score
    )
    return eigenvectors @ (projected_cov / (eigenvalues + penalty)[:, None])
