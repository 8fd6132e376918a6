"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

The MCD estimate is the mean and covariance of the subset of a group with the smallest covariance determinant. It is
found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the rows closest to the current estimate and
refit, which never increases the determinant. Each step aggregates all rows into narrow distance buckets (shells),
so no group's rows are ever sorted or collected in a single task.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotmill.operators.joins import join_lookup
from ballotmill.operators.reuse import materialize
from ballotmill.sources.tables import union_by_name

SHELLS_PER_LOG_UNIT = 50
LOG_DET_TOLERANCE = 0.01


def fit_robust_models(
    points: DataFrame,
    group_cols: Sequence[str],
    std_floors: Sequence[float],
    support: float,
) -> DataFrame:
    """Fit an MCD model to array column ``x`` and return ``n_rows`` and ``model`` for each group.

    ``points`` should already be materialised. ``support`` is the fraction of rows used for each estimate.
    ``std_floors`` are per-dimension standard deviations that regularise the covariance, so a dimension that is
    constant over those rows still has a nonzero scale. Concentration steps run from two initial estimates until
    the determinants converge, and the model with the lowest determinant is returned.
    """
    models = materialize(_initial_estimates(points, group_cols, std_floors))
    history = []
    while not history or not models.isEmpty():
        history.append(
            materialize(
                _run_concentration_step(points, models, group_cols, std_floors, support)
            )
        )
        models = history[-1].filter(
            F.col("model.log_det") < F.col("to_beat") - LOG_DET_TOLERANCE
        )
        models = models.select(
            *group_cols, "start", "model", F.col("model.log_det").alias("to_beat")
        )
    best_model = F.min_by("model", F.struct("model.log_det", "start"))
    return (
        union_by_name(history)
        .groupBy(*group_cols)
        .agg(F.max("n_rows").alias("n_rows"), best_model.alias("model"))
    )


def squared_mahalanobis_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of column ``x`` under the estimate in column ``model``."""
    centred = [F.col("x")[i] - F.col("model.mean")[i] for i in range(n_dimensions)]
    precision = F.col("model.precision")
    return _sum_columns(
        (1 + (i != j)) * precision[i][j] * centred[i] * centred[j]
        for i, j in _upper_triangle_indices(n_dimensions)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of the chi-square quantile for ``dof`` degrees of freedom."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _initial_estimates(
    points: DataFrame, group_cols: Sequence[str], std_floors: Sequence[float]
) -> DataFrame:
    """Build two initial models per group: the empirical estimate, and one from medians and interquartile ranges.

    Quartiles are computed exactly on values rounded to a tenth of the dimension's standard deviation floor.
    """
    quartiles = [
        F.percentile(F.round(10 * F.col("x")[i] / floor), [0.25, 0.5, 0.75])
        for i, floor in enumerate(std_floors)
    ]
    moments = [
        F.avg(term).alias(name) for name, term in _moment_terms(len(std_floors)).items()
    ]
    summaries = points.groupBy(*group_cols).agg(
        F.array(quartiles).alias("quartiles"), *moments
    )
    q1, median, q3 = (
        [F.col("quartiles")[i][k] * floor / 10 for i, floor in enumerate(std_floors)]
        for k in range(3)
    )
    squared_iqrs = {(i, i): (q3[i] - q1[i]) ** 2 for i in range(len(std_floors))}
    initial_models = F.array(
        _model_from_moments(std_floors, 1.0),
        _build_model(median, squared_iqrs, std_floors),
    )
    return summaries.select(
        *group_cols,
        F.posexplode(initial_models).alias("start", "model"),
        F.lit(float("inf")).alias("to_beat"),
    )


def _run_concentration_step(
    points: DataFrame,
    models: DataFrame,
    group_cols: Sequence[str],
    std_floors: Sequence[float],
    support: float,
) -> DataFrame:
    """Refit each model on the closest ``support`` fraction of rows. The bucket at the cutoff gets partial weight."""
    keys = [*group_cols, "start", "to_beat"]
    moment_terms = _moment_terms(len(std_floors))
    distance_bucket = F.floor(
        SHELLS_PER_LOG_UNIT * F.log1p(squared_mahalanobis_distance(len(std_floors)))
    )
    window = Window.partitionBy(*keys)
    n_remaining = (
        F.ceil(support * F.sum("n").over(window))
        - F.sum("n").over(window.orderBy("shell"))
        + F.col("n")
    )
    weighted_means = [
        (F.sum(F.col("weight") * F.col(name)) / F.sum("weight")).alias(name)
        for name in moment_terms
    ]
    return (
        join_lookup(points, models, group_cols, ["x"])
        .groupBy(*keys, distance_bucket.alias("shell"))
        .agg(
            F.count("*").alias("n"),
            *(F.avg(term).alias(name) for name, term in moment_terms.items()),
        )
        .withColumn("weight", F.greatest(F.lit(0), F.least("n", n_remaining)))
        .groupBy(*keys)
        .agg(F.sum("n").alias("n_rows"), *weighted_means)
        .select(
            *keys,
            "n_rows",
            _model_from_moments(
                std_floors, _consistency_factor(support, len(std_floors))
            ).alias("model"),
        )
    )


def _moment_terms(n_dimensions: int) -> dict[str, Column]:
    x = F.col("x")
    return {f"x{i}": x[i] for i in range(n_dimensions)} | {
        f"x{i}x{j}": x[i] * x[j] for i, j in _upper_triangle_indices(n_dimensions)
    }


def _model_from_moments(std_floors: Sequence[float], correction: float) -> Column:
    mean = [F.col(f"x{i}") for i in range(len(std_floors))]
    covariance = {
        (i, j): correction * (F.col(f"x{i}x{j}") - mean[i] * mean[j])
        for i, j in _upper_triangle_indices(len(std_floors))
    }
    return _build_model(mean, covariance, std_floors)


def _build_model(
    mean: list[Column],
    upper_triangle: dict[tuple[int, int], Column],
    std_floors: Sequence[float],
) -> Column:
    """Build a struct of ``mean``, ``precision`` and ``log_det`` by Gauss-Jordan elimination of the covariance."""

    def get_covariance_entry(i: int, j: int) -> Column:
        return upper_triangle.get((min(i, j), max(i, j)), F.lit(0.0)) + std_floors[
            i
        ] ** 2 * (i == j)

    def eliminate(model: Column, k: Column) -> Column:
        matrix = model["precision"]
        pivot = model["precision"][k][k]

        def sweep_row(row: Column, i: Column) -> Column:
            return F.transform(
                row,
                lambda value, j: F.when(
                    i == k, F.when(j == k, 1.0).otherwise(value) / pivot
                )
                .when(j == k, -value / pivot)
                .otherwise(value - row[k] * matrix[k][j] / pivot),
            )

        return to_model_struct(
            model["mean"],
            F.transform(matrix, sweep_row),
            model["log_det"] + F.log(pivot),
        )

    def to_model_struct(location: Column, matrix: Column, log_det: Column) -> Column:
        return F.struct(
            location.alias("mean"), matrix.alias("precision"), log_det.alias("log_det")
        )

    dims = range(len(std_floors))
    covariance = F.array(
        [F.array([get_covariance_entry(i, j) for j in dims]) for i in dims]
    )
    return F.aggregate(
        F.lit(list(dims)),
        to_model_struct(F.array(mean), covariance, F.lit(0.0)),
        eliminate,
    )


def _consistency_factor(support: float, n_dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support`` fraction."""
    cutoff = chi_square_quantile(support, n_dimensions) / (n_dimensions + 2)
    return support / _wilson_hilferty_distribution(n_dimensions + 2).cdf(
        cutoff ** (1 / 3)
    )


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _upper_triangle_indices(n_dimensions: int) -> Iterable[tuple[int, int]]:
    return combinations_with_replacement(range(n_dimensions), 2)


def _sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)
