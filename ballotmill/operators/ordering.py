"""Window functions for skewed groups that are too large for one task.

A standard window shuffles an entire group, such as every fetch of the capital's page, to one task.
``with_window_columns`` instead range-partitions the data evenly by sort order and evaluates the
window within each partition. State needed from a group's other partitions, such as their row
counts, is carried over through one small summary per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ballotmill.operators.joins import join_null_safe
from ballotmill.operators.reuse import materialize

_RANGE_COLUMN = "_range"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RangeWindowFunction:
    """A window function decomposed into steps that can be evaluated per range partition."""

    # Evaluates the function within one partition.
    within: Callable[[WindowSpec], Column]
    # Aggregates one partition's rows, given their sort key.
    summary: Callable[[Column], Column]
    # Computes a partition's carryover from the group's partition summaries.
    across: Callable[[Column, WindowSpec], Column]
    # Combines the partition-local value with the carryover, which may be null.
    combine: Callable[[Column, Column], Column]


def position() -> RangeWindowFunction:
    """Return the 1-based row number within the group."""
    return RangeWindowFunction(
        within=lambda rows: F.row_number().over(rows),
        summary=lambda _: F.count("*"),
        across=lambda count, summary_window: F.sum(count).over(
            summary_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, offset: local + F.coalesce(offset, F.lit(0)),
    )


def group_size() -> RangeWindowFunction:
    """Return the number of rows in the group."""
    return RangeWindowFunction(
        within=lambda rows: F.count("*").over(rows.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: F.count("*"),
        across=lambda count, summary_window: F.sum(count).over(
            summary_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local, total: F.coalesce(total, local),
    )


def running_max(value: Column) -> RangeWindowFunction:
    """Return the maximum non-null ``value`` up to and including the current row."""
    return _build_running_extreme(value, F.max, F.greatest)


def running_min(value: Column) -> RangeWindowFunction:
    """Return the minimum non-null ``value`` up to and including the current row."""
    return _build_running_extreme(value, F.min, F.least)


def running_sum(value: Column) -> RangeWindowFunction:
    """Return the sum of a non-null ``value`` up to and including the current row."""
    return _build_running_extreme(
        value, F.sum, lambda local, carryover: local + F.coalesce(carryover, F.lit(0))
    )


def lag_value(value: Column) -> RangeWindowFunction:
    """Return ``value`` from the previous row, or null for a group's first row."""
    return _build_offset_function(value, F.lag, F.max_by)


def lead_value(value: Column) -> RangeWindowFunction:
    """Return ``value`` from the next row, or null for a group's last row."""
    return _build_offset_function(value, F.lead, F.min_by)


def with_window_columns(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    **columns: RangeWindowFunction
) -> DataFrame:
    """Add window ``columns`` partitioned by ``group_cols``, supporting groups of any size.

    ``order`` is ascending and should be unique within a group, because tied rows stay in one
    partition. Range boundaries are sampled, so the data is checkpointed to keep them stable.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    joined = join_null_safe(
        partitioned,
        F.broadcast(_compute_range_carryover(partitioned, group_cols, order, columns)),
        [_RANGE_COLUMN, *group_cols],
        "left",
    )
    local_window = Window.partitionBy(_RANGE_COLUMN, *group_cols).orderBy(*order)
    window_exprs = {
        name: window_fn.combine(window_fn.within(local_window), F.col("_carried")[name])
        for name, window_fn in columns.items()
    }
    return joined.withColumns(window_exprs).select(*rows.columns, *columns)


def compute_exact_medians(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    row_id_col: str,
    *aggregates: Column
) -> DataFrame:
    """Compute the exact ``median`` of a non-null ``value_col`` per group, plus any additional ``aggregates``.

    Spark's built-in median holds all of a group's values in one task's memory. ``row_id_col`` breaks
    ties so that equal values can also be split across partitions.
    """
    ranked = with_window_columns(
        rows,
        group_cols,
        [value_col, row_id_col],
        _position=position(),
        _size=group_size(),
    )
    is_middle = (2 * F.col("_position") - F.col("_size")).between(0, 2)
    return ranked.groupBy(*group_cols).agg(
        F.avg(F.when(is_middle, F.col(value_col))).alias("median"), *aggregates
    )


def _compute_range_carryover(
    partitioned: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    columns: dict[str, RangeWindowFunction],
) -> DataFrame:
    """Compute each partition's carryover for groups that span multiple range partitions.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    summary_window = Window.partitionBy(*group_cols).orderBy(_RANGE_COLUMN)
    summaries = [
        window_fn.summary(F.struct(*order)).alias(name)
        for name, window_fn in columns.items()
    ]
    carryover = F.struct(
        [
            window_fn.across(F.col(name), summary_window).alias(name)
            for name, window_fn in columns.items()
        ]
    )
    return (
        partitioned.groupBy(_RANGE_COLUMN, *group_cols)
        .agg(*summaries)
        .withColumns(
            {
                "_carried": carryover,
                "_n_ranges": F.count("*").over(
                    summary_window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
            }
        )
        .filter(F.col("_n_ranges") > 1)
        .select(_RANGE_COLUMN, *group_cols, "_carried")
    )


def _build_running_extreme(
    value: Column, agg_fn: Callable, combine_fn: Callable
) -> RangeWindowFunction:
    return RangeWindowFunction(
        within=lambda rows: agg_fn(value).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda _: agg_fn(value),
        across=lambda summary, summary_window: agg_fn(summary).over(
            summary_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine_fn,
    )


def _build_offset_function(
    value: Column, offset_fn: Callable, boundary_fn: Callable
) -> RangeWindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from a missing row.
    wrapped = F.struct(value.alias("value"))
    return RangeWindowFunction(
        within=lambda rows: offset_fn(wrapped).over(rows),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        across=lambda boundary_value, summary_window: offset_fn(boundary_value).over(
            summary_window
        ),
        combine=lambda local, carryover: F.coalesce(local, carryover)["value"],
    )
