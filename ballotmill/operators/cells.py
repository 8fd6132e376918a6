"""Partition vectors into Voronoi cells of bounded size, so that neighbours can be compared within a task.

Points have an ``id``, a sparse ``vector`` and a ``cell``, which is initially their group name. Cells over
capacity are split recursively by assigning each point to its nearest pivot. A query is routed only to
cells whose boundary lies within its search radius, ``reach``; no other cell can contain a point that
close. A group that fits in its initial cell is never split or replicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballotmill.functions.sparse import SPARSE_TYPE, Sparse
from ballotmill.operators.joins import SALT, join_skewed, salt_hot_keys
from ballotmill.operators.reuse import materialize

CELL_CAPACITY = 8192

# Target a quarter of the capacity, so that unbalanced cells rarely need another split.
_TARGET_FILL = 0.25
_MAX_PIVOTS = 256
_SAMPLE_PER_PIVOT = 32
_PIVOT_ITERATIONS = 5
_QUERIES_PER_TASK = 4096

# Well above the rounding error of a squared distance between vectors of shares.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Cells:
    """A vector index: ``residents`` holds the points with their leaf cells, ``levels`` the pivots per split level."""

    residents: DataFrame
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, points: DataFrame, capacity: int = CELL_CAPACITY) -> "Cells":
        """Partition ``points`` into cells. No group may contain more than ``capacity`` identical vectors."""
        assigned = materialize(points.select("id", "cell", "vector"))
        levels = []
        while not (
            oversized := assigned.groupBy("cell")
            .count()
            .where(F.col("count") > capacity)
        ).isEmpty():
            levels.append(
                materialize(
                    _choose_pivots(assigned, oversized, capacity, seed=len(levels))
                )
            )
            reassigned = _route_to_child_cells(
                assigned.withColumn("reach", F.lit(None).cast("double")), levels[-1]
            )
            assigned = materialize(reassigned.drop("reach"))
        return cls(assigned, tuple(levels))

    def send(self, queries: DataFrame) -> DataFrame:
        """Route each query to every leaf cell within its ``reach``, or only to the nearest if ``reach`` is null."""
        for depth, pivots in enumerate(self.levels):
            queries = _route_to_child_cells(
                materialize(queries) if depth else queries, pivots
            )
        return queries

    def meet(
        self,
        queries: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to bounded blocks of routed queries, each cogrouped with the points in its cell."""
        output_schema = StructType.fromDDL(schema)
        empty_result = to_arrow_schema(output_schema).empty_table()

        def apply_if_nonempty(block: pa.Table, points: pa.Table) -> pa.Table:
            return func(block, points) if len(block) and len(points) else empty_result

        return _salted_cogroup(
            queries, self.residents, apply_if_nonempty, output_schema
        )


def _salted_cogroup(
    queries: DataFrame, points: DataFrame, func: Callable, schema: StructType
) -> DataFrame:
    salted, replicated = salt_hot_keys(
        queries, points, ["cell"], ["id"], _QUERIES_PER_TASK
    )
    # Both sides may share lineage, which makes their columns ambiguous in a cogroup unless re-aliased.
    replicated = replicated.toDF(*replicated.columns)
    return (
        salted.groupBy("cell", SALT)
        .cogroup(replicated.groupBy("cell", SALT))
        .applyInArrow(func, schema)
    )


def _choose_pivots(
    points: DataFrame, oversized: DataFrame, capacity: int, seed: int
) -> DataFrame:
    """Fit pivots to a sample of each oversized cell with k-means, labelling each with its ``child`` cell name."""
    n_pivots = F.least(
        F.ceil(F.col("count") / (capacity * _TARGET_FILL)), F.lit(_MAX_PIVOTS)
    )
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.col("count"))
        < F.col("n_pivots") * _SAMPLE_PER_PIVOT
    )

    def fit_pivots(sample: pa.Table) -> pa.Table:
        cell = sample["cell"][0].as_py()
        vectors = Sparse.of(sample.sort_by("id")["vector"])
        pivots = vectors.take(
            np.random.default_rng(seed).permutation(len(vectors))[
                : sample["n_pivots"][0].as_py()
            ]
        )
        for _ in range(_PIVOT_ITERATIONS):
            pivots = vectors.means(vectors.squared_distances(pivots).argmin(axis=1))
        children = [f"{cell}/{index}" for index in range(len(pivots))]
        return pa.table(
            {
                "cell": [cell] * len(pivots),
                "child": children,
                "vector": pivots.to_arrow(),
            }
        )

    samples = join_skewed(
        points, oversized.withColumn("n_pivots", n_pivots), ["cell"], ["id"]
    ).where(is_sampled)
    deduplicated = samples.groupBy("cell", "n_pivots", "vector").agg(
        F.min("id").alias("id")
    )
    return deduplicated.groupBy("cell").applyInArrow(
        fit_pivots, f"cell string, child string, vector {SPARSE_TYPE}"
    )


def _route_to_child_cells(queries: DataFrame, pivots: DataFrame) -> DataFrame:
    schema = queries.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    return _salted_cogroup(
        queries,
        pivots,
        lambda block, centres: _route_block(block, centres).cast(arrow_schema),
        schema,
    )


def _route_block(queries: pa.Table, pivots: pa.Table) -> pa.Table:
    queries = queries.drop_columns(SALT)
    if not len(queries) or not len(pivots):
        return queries
    pivots = pivots.sort_by("child")
    centres = Sparse.of(pivots["vector"])
    distances = Sparse.of(queries["vector"]).squared_distances(centres)
    nearest = distances.argmin(axis=1)

    # The distance from x to the boundary between its nearest pivot n and a pivot p is (|x-p|^2 - |x-n|^2) / (2|p-n|).
    pivot_distances = np.sqrt(centres.squared_distances(centres) + _ROUNDING_TOLERANCE)[
        nearest
    ]
    excess = distances - distances.min(axis=1, keepdims=True)
    should_probe = (
        excess
        <= 2 * pivot_distances * queries["reach"].to_numpy()[:, None]
        + _ROUNDING_TOLERANCE
    )
    should_probe[np.arange(len(nearest)), nearest] = True
    query_idx, pivot_idx = np.nonzero(should_probe)
    return queries.take(query_idx).set_column(
        queries.column_names.index("cell"), "cell", pivots["child"].take(pivot_idx)
    )
