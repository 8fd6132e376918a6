"""Estimate voter transitions between parties using only municipality-level results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR, PREVIOUS_YEAR
from ballotmill.operators.joins import broadcast_if_short, join_low_cardinality
from ballotmill.operators.matrices import compute_cross_products, multiply_matrices
from ballotmill.operators.ordering import position, with_window_columns
from ballotmill.operators.profiles import build_profiles_by_year
from ballotmill.operators.reuse import materialize
from ballotmill.sources.tables import Source, read_results

PARTIES_PER_TASK = 64

_CELL_KEYS = ["row", "column"]
_MAX_ROUNDS = 500
_STEPS_PER_ROUND = 20_000
_RELATIVE_GAP, _ABSOLUTE_GAP = 1e-5, 1e-8


def voter_transition_matrix(
    spark: SparkSession,
    source: Source,
    *,
    from_year: int = PREVIOUS_YEAR,
    to_year: int = LATEST_YEAR,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate what fraction of each party's support went to each party in a later election.

    Fits each municipality's later shares to its earlier ones by constrained least squares: the fractions must be
    non-negative and sum to 1 per earlier party. The fit needs only the cross products of the shares. It uses block
    coordinate descent, with each task fitting a block of earlier parties to the other blocks' residuals, until the
    duality gap bounds the error to within ``tolerance`` of the optimum. A typical ballot converges in one round.
    """
    years = [from_year, to_year]
    from_col = f"shares_{from_year}"
    to_col = f"shares_{to_year}"
    profiles = materialize(
        build_profiles_by_year(
            read_results(spark, source, years), years, ["obec_id"], "inner"
        )
    )
    gram_matrix = materialize(compute_cross_products(profiles, from_col, from_col))
    blocks = materialize(_assign_party_blocks(gram_matrix))
    target_parties = profiles.select(F.inline(to_col)).groupBy(
        F.col("key").alias("column")
    )
    target_parties = materialize(
        target_parties.agg(F.sum(F.col("value") ** 2).alias("square")).withColumn(
            "year", F.lit(to_year)
        )
    )

    # One row per party pair: ``pull`` is X'X times the fractions, and ``wanted`` is X'Y, its value for a perfect fit.
    cells = (
        join_low_cardinality(
            blocks.withColumn("year", F.lit(to_year)),
            broadcast_if_short(target_parties),
            ["year"],
            ["row"],
        )
        .join(compute_cross_products(profiles, from_col, to_col), _CELL_KEYS, "left")
        .select(*_CELL_KEYS, "block", F.zeroifnull("value").alias("wanted"))
        .withColumns({"fraction": F.lit(0.0), "pull": F.lit(0.0)})
    )
    diagonal_blocks = gram_matrix.join(blocks, "row").join(
        blocks.withColumnRenamed("row", "column"), ["column", "block"]
    )
    diagonal_blocks = materialize(diagonal_blocks)
    error = baseline_error = target_parties.agg(F.zeroifnull(F.sum("square"))).first()[
        0
    ]
    for round_index in range(_MAX_ROUNDS):
        cells = _run_block_descent_step(
            cells, diagonal_blocks, gram_matrix, error, is_first=round_index == 0
        )
        gain, gap = _compute_gain_and_optimality_gap(cells)
        error = baseline_error - gain
        if gap <= tolerance * (error - gap) + 10 * _ABSOLUTE_GAP:
            return cells.select(
                F.col("row").alias("from_strana_id"),
                F.col("column").alias("to_strana_id"),
                "fraction",
            )
    raise ArithmeticError(f"the fractions did not settle in {_MAX_ROUNDS} rounds")


def fit_transition_matrix(
    xx: np.ndarray, xy: np.ndarray, yy: float, start: np.ndarray
) -> np.ndarray:
    """Fit a row-stochastic matrix mapping x to y from their cross products, using ``start`` as the initial estimate.

    Uses projected gradient descent with momentum, stopping early once the duality gap is within tolerance.
    """
    # Use a separate step size per row; otherwise the smallest parties would converge very slowly.
    norms = np.sqrt(xx.diagonal())
    step_sizes = 1 / (
        np.linalg.eigvalsh(xx / np.outer(norms, norms))[-1] * xx.diagonal()[:, None]
    )

    fractions = lookahead = _project_onto_simplex(start)
    steps_since_restart = 0
    for _ in range(_STEPS_PER_ROUND):
        previous = fractions
        fractions = _project_onto_simplex(
            lookahead - step_sizes * (xx @ lookahead - xy)
        )
        gradient = xx @ fractions - xy
        error = yy + (fractions * (gradient - xy)).sum()
        if (
            2 * ((fractions * gradient).sum() - gradient.min(axis=1).sum())
            <= _RELATIVE_GAP * error + _ABSOLUTE_GAP
        ):
            break
        has_overshot = (
            (lookahead - fractions) * (fractions - previous) / step_sizes
        ).sum() > 0
        steps_since_restart = 0 if has_overshot else steps_since_restart + 1
        lookahead = fractions + steps_since_restart / (steps_since_restart + 3) * (
            fractions - previous
        )
    return fractions


def _assign_party_blocks(gram_matrix: DataFrame) -> DataFrame:
    """Assign each earlier party a ``block``. The largest share the first, as their fits are the most strongly coupled."""
    diagonal = gram_matrix.filter(F.col("row") == F.col("column"))
    ranked = with_window_columns(
        diagonal, [], [-F.col("value"), "row"], position=position()
    )
    return ranked.select(
        "row", F.ceil(F.col("position") / PARTIES_PER_TASK).alias("block")
    )


def _run_block_descent_step(
    cells: DataFrame,
    diagonal_blocks: DataFrame,
    gram_matrix: DataFrame,
    error: float,
    is_first: bool,
) -> DataFrame:
    """Fit each block independently, then apply the combined update by line search (a full step in the first round)."""

    def fit_block(block: pa.Table, cross_products: pa.Table) -> pa.Table:
        block, party_ids = block.sort_by(
            [(name, "ascending") for name in _CELL_KEYS]
        ), np.unique(block["row"])
        columns = (block[name].to_numpy() for name in ("wanted", "fraction", "pull"))
        target_xy, fractions, fitted_xy = (
            values.reshape(len(party_ids), -1) for values in columns
        )
        xx = np.zeros((len(party_ids), len(party_ids)))
        xx[
            tuple(
                np.searchsorted(party_ids, cross_products[name]) for name in _CELL_KEYS
            )
        ] = cross_products["value"].to_numpy()
        xy = target_xy - fitted_xy + xx @ fractions
        yy = error - (fractions * (xx @ fractions - 2 * xy)).sum()
        return block.append_column(
            "proposal", pa.array(fit_transition_matrix(xx, xy, yy, fractions).ravel())
        )

    schema = cells.withColumn("proposal", F.col("fraction")).schema.toNullable()
    cogrouped = cells.groupBy("block").cogroup(
        diagonal_blocks.toDF(*diagonal_blocks.columns).groupBy("block")
    )
    proposals = materialize(cogrouped.applyInArrow(fit_block, schema))
    proposal_xy = multiply_matrices(
        gram_matrix,
        proposals.filter(F.col("proposal") > 0).select(
            *_CELL_KEYS, F.col("proposal").alias("value")
        ),
    )
    proposals = materialize(proposals.join(proposal_xy, _CELL_KEYS, "left"))

    direction = F.col("proposal") - F.col("fraction")
    gradient_delta = F.zeroifnull("value") - F.col("pull")
    step_size = 1.0
    if not is_first:
        optimal_step = F.try_divide(
            F.sum(direction * (F.col("wanted") - F.col("pull"))),
            F.sum(direction * gradient_delta),
        )
        step_size = proposals.agg(
            F.greatest(F.least(optimal_step, F.lit(1.0)), F.lit(0.0))
        ).first()[0]
    fraction = (1 - step_size) * F.col("fraction") + step_size * F.col("proposal")
    updated_cells = proposals.withColumns(
        {"fraction": fraction, "pull": F.col("pull") + step_size * gradient_delta}
    )
    return updated_cells.select(cells.columns)


def _compute_gain_and_optimality_gap(cells: DataFrame) -> tuple[float, float]:
    """Return the error reduction over an all-zero prediction, and an upper bound on any further reduction."""
    fraction = F.col("fraction")
    gradient = F.col("pull") - F.col("wanted")
    gain = F.sum(fraction * (F.col("wanted") - gradient))
    gap = 2 * (F.sum(fraction * gradient) - F.min(gradient))
    by_party = cells.groupBy("row").agg(gain.alias("gain"), gap.alias("gap"))
    return by_party.agg(F.sum("gain"), F.sum("gap")).fillna(0).first()


def _project_onto_simplex(rows: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex (non-negative values that sum to 1)."""
    rows = rows - rows.max(axis=1, keepdims=True)
    thresholds = (np.sort(rows, axis=1)[:, ::-1].cumsum(axis=1) - 1) / np.arange(
        1, rows.shape[1] + 1
    )
    return (rows - thresholds.max(axis=1, keepdims=True)).clip(0, 1)
