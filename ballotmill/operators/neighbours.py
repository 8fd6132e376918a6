"""Nearest-neighbour search and radius-based connected components within groups of any size.

Each point has a unique ``id``, a sparse ``vector`` and its group name in ``cell``. Euclidean distances
are rounded before comparison so that ties do not depend on summation order.
Pairwise distances exist only as matrix blocks within a task, which emits a few rows per point.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmill.functions.sparse import Sparse
from ballotmill.operators.cells import CELL_CAPACITY, Cells
from ballotmill.operators.components import connected_components, merge_labels, relabel
from ballotmill.operators.joins import join_skewed
from ballotmill.operators.ranking import last_per_key, get_top_n_per_group
from ballotmill.operators.reuse import materialize

DECIMALS = 9

# Covers both rounding to DECIMALS and the numerical error of distances computed by matrix multiplication.
_DISTANCE_TOLERANCE = 1e-7
_UNBOUNDED_RADIUS = 1e100
_INITIAL_SEARCH_REACH = 0.05
_MAX_BLOCK_ENTRIES = 1 << 22
_NEIGHBOUR_SCHEMA = (
    "id bigint, cell string, peer_id bigint, distance double, rounded double"
)


def find_nearest_neighbours(
    points: DataFrame, k: int, radius_factor: float = 1.0, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours in its group as ``id``, ``position``, ``peer_id``, ``distance``.

    Ties are broken by the smallest id. The search covers the point's own cell, then every cell whose
    boundary is within ``radius_factor`` times the current k-th nearest distance. A factor of 1 is exact.
    Smaller values skip most cell searches with little loss of recall, because in high dimensions
    neighbours rarely lie directly across a boundary.
    """
    if capacity <= k:
        raise ValueError("a cell must have room for a point and its neighbours")
    points = materialize(points.select("id", "cell", "vector"))
    search = partial(_find_nearest_in_cell, k)

    # Among duplicate vectors, only the k + 1 smallest ids can be selected as neighbours.
    cells = Cells.build(
        get_top_n_per_group(points, ["cell", "vector"], ["id"], k + 1), capacity
    )
    local_queries = points.withColumns(
        {"radius": F.lit(_UNBOUNDED_RADIUS), "reach": F.lit(None).cast("double")}
    )
    candidates = cells.meet(cells.send(local_queries), search, _NEIGHBOUR_SCHEMA)
    if cells.levels:
        candidates = materialize(candidates)
        radius = F.when(F.count("*") == k, F.max("distance") + _DISTANCE_TOLERANCE)
        search_bounds = candidates.groupBy("id").agg(
            radius.alias("radius"), F.min("cell").alias("home")
        )
        queries = points.join(search_bounds, "id", "left").fillna(
            {"radius": _UNBOUNDED_RADIUS}
        )
        routed_queries = cells.send(
            materialize(queries.withColumn("reach", F.col("radius") * radius_factor))
        )
        cross_cell_queries = routed_queries.filter(
            ~F.col("cell").eqNullSafe(F.col("home"))
        ).drop("home", "reach")
        candidates = candidates.unionByName(
            cells.meet(cross_cell_queries, search, _NEIGHBOUR_SCHEMA)
        )
    return get_top_n_per_group(candidates, ["id"], ["rounded", "peer_id"], k).select(
        "id", "position", "peer_id", "distance"
    )


def find_components_within_radius(
    points: DataFrame, radius: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Find connected components within each group, linking points at most ``radius`` apart.

    Returns ``id`` and ``component``, the smallest id in the point's component.

    In a large group, nearly all points belong to one component, which the few points near cell boundaries
    are enough to connect. Only points outside it then need a full-radius search. The result is exact
    because any edge between two components has an endpoint outside the largest one.
    """
    limit = radius + 0.5 * 10**-DECIMALS
    points = points.select("id", "cell", "vector")
    cells = Cells.build(
        points.groupBy("cell", "vector").agg(F.min("id").alias("id")), capacity
    )

    def search(visitors: DataFrame, search_radius: float) -> DataFrame:
        routed_queries = cells.send(
            visitors.withColumn("reach", F.lit(search_radius + _DISTANCE_TOLERANCE))
        )
        return cells.meet(
            routed_queries,
            partial(_find_components_in_cell, limit),
            "id bigint, label bigint",
        )

    components = _merge_component_labels(search(points, limit * _INITIAL_SEARCH_REACH))
    if cells.levels:
        components = materialize(components)
        remaining_points = materialize(
            _exclude_largest_component(points.join(components, "id"))
        )
        components = _merge_component_labels(
            search(remaining_points, limit).union(components)
        )
    return components


def _merge_component_labels(labels: DataFrame) -> DataFrame:
    """Return one ``component`` per id, merging labels that share a point."""
    labelled = materialize(
        labels.withColumn("component", F.min("label").over(Window.partitionBy("id")))
    )
    merged = connected_components(
        labelled.select(F.col("label").alias("a"), F.col("component").alias("b"))
    )
    return relabel(labelled.select("id", "component").distinct(), "component", merged)


def _exclude_largest_component(points: DataFrame) -> DataFrame:
    """Return the points outside their group's largest component."""
    largest = last_per_key(
        points.groupBy("cell", "component").count(), ["cell"], ["count", "component"]
    )
    return join_skewed(
        points, largest.select("component"), ["component"], ["id"], "left_anti"
    ).drop("component")


def _iter_distance_blocks(
    queries: Sparse, candidates: Sparse
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row offset, squared distances)`` in blocks of bounded size."""
    block_size = max(64, _MAX_BLOCK_ENTRIES // len(candidates))
    for start in range(0, len(queries), block_size):
        yield start, queries.take(
            np.arange(start, min(start + block_size, len(queries)))
        ).squared_distances(candidates)


def _find_nearest_in_cell(k: int, visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Find up to ``k`` nearest neighbours within each query point's radius, ranked by exact distance.

    ``visitors`` holds the query points and ``residents`` holds the points indexed in the cell.
    """
    query_ids = visitors["id"].to_numpy()
    candidate_ids = residents["id"].to_numpy()
    queries = Sparse.of(visitors["vector"])
    candidates = Sparse.of(residents["vector"])
    pairs = np.hstack(
        list(
            _iter_candidate_pairs(
                queries, visitors["radius"].to_numpy(), candidates, k + 1
            )
        )
    )
    query_idx, candidate_idx = pairs[:, query_ids[pairs[0]] != candidate_ids[pairs[1]]]

    distances = queries.take(query_idx).pair_distances(candidates.take(candidate_idx))
    rounded_distances = distances.round(DECIMALS)
    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k_idx = np.lexsort(
        [candidate_ids[candidate_idx], rounded_distances, query_idx]
    )[ranks < k]
    columns = [
        query_ids[query_idx],
        visitors["cell"].take(query_idx),
        candidate_ids[candidate_idx],
        distances,
        rounded_distances,
    ]
    return pa.table(columns, ["id", "cell", "peer_id", "distance", "rounded"]).take(
        top_k_idx
    )


def _iter_candidate_pairs(
    queries: Sparse, radii: np.ndarray, candidates: Sparse, n_neighbours: int
) -> Iterator[list[np.ndarray]]:
    """Yield indices pairing each query with candidates that may be among the ``n_neighbours`` nearest in its radius."""
    for start, squared_distances in _iter_distance_blocks(queries, candidates):
        is_near = squared_distances <= np.square(
            radii[start : start + len(squared_distances), None]
        )
        if (needs_pruning := np.count_nonzero(is_near, axis=1) > n_neighbours).any():
            rows_to_prune = squared_distances[needs_pruning]
            cutoff_distance = np.sqrt(
                np.partition(rows_to_prune, n_neighbours - 1, axis=1)[
                    :, n_neighbours - 1 : n_neighbours
                ].clip(min=0)
            )
            is_near[needs_pruning] = rows_to_prune <= np.square(
                cutoff_distance + _DISTANCE_TOLERANCE
            )
        query_idx, candidate_idx = np.divmod(np.flatnonzero(is_near), len(candidates))
        yield [start + query_idx, candidate_idx]


def _find_components_in_cell(
    limit: float, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    """Label query points, and indexed points linked to them, with the smallest id in their cell-local component."""
    ids, nodes = np.unique(
        np.append(visitors["id"].to_numpy(), residents["id"].to_numpy()),
        return_inverse=True,
    )
    query_nodes, candidate_nodes = np.split(nodes, [len(visitors)])
    labels = np.arange(len(ids))
    for start, squared_distances in _iter_distance_blocks(
        Sparse.of(visitors["vector"]), Sparse.of(residents["vector"])
    ):
        block_nodes = query_nodes[start : start + len(squared_distances)]
        is_new_edge = (squared_distances < max(limit, _DISTANCE_TOLERANCE) ** 2) & (
            labels[block_nodes, None] != labels[candidate_nodes]
        )
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(is_new_edge), len(candidate_nodes)
        )
        labels = merge_labels(
            labels, block_nodes[query_idx], candidate_nodes[candidate_idx]
        )
    is_reachable = np.isin(labels, labels[query_nodes])
    return pa.table({"id": ids[is_reachable], "label": ids[labels[is_reachable]]})
