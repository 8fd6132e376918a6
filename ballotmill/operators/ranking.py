"""Top-N selection and per-key deduplication. Each task reduces its input before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key, sorting by ``order`` ascending with nulls first."""
    values = F.struct([name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(values, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorting by ``order`` ascending with nulls last."""
    values = F.struct([name for name in rows.columns if name not in keys])
    nulls_last_key = F.struct(
        [expr for name in order for expr in (F.isnull(name), F.col(name))]
    )
    return (
        rows.groupBy(*keys)
        .agg(F.min_by(values, nulls_last_key).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``position`` column."""
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def get_top_n(rows: DataFrame, order: Sequence[str | Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position`` column. The limit is applied before the window."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(position.alias("position"), "*")
