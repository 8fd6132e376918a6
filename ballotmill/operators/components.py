"""Connected components of a graph given as a table of edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmill.operators.joins import join_skewed
from ballotmill.operators.reuse import materialize

MAX_EDGES_IN_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return ``id`` and ``leader``, its component's smallest ID, for each node with an edge (``a``, ``b``) to another.

    Each round contracts every node into the neighbour, or itself, with the lowest random priority. This shrinks
    any graph, even a long chain, by a constant factor per round (Bögeholz, Brand and Todor, 2020). Once
    the edge count is small enough, the remaining graph is solved in a single task.
    """
    edges, contractions = _normalize_edges(edges), []
    while edges.count() > max_edges_in_task:
        endpoint = F.explode(F.array("a", "b"))
        neighbours = edges.withColumn("id", endpoint).withColumn("other", endpoint)
        priority = F.xxhash64(F.lit(len(contractions)), "other")
        contractions.append(
            materialize(
                neighbours.groupBy("id").agg(
                    F.min_by("other", priority).alias("leader")
                )
            )
        )
        edges = _normalize_edges(
            relabel(relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )

    leaders = edges.groupBy(F.lit(True)).applyInArrow(
        _find_local_components, "id bigint, leader bigint"
    )
    if not contractions:
        return leaders
    for contraction in reversed(contractions):
        leaders = materialize(relabel(contraction, "leader", leaders))
    return relabel(
        leaders,
        "leader",
        leaders.groupBy("leader").agg(F.min("id")).toDF("id", "leader"),
    )


def relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    replacements = leaders.select(
        F.col("id").alias(column), F.col("leader").alias("_leader")
    )
    joined = join_skewed(df, replacements, [column], df.columns, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, using union-find within a task."""
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_local_components(edges: pa.Table) -> pa.Table:
    ids, node_indices = np.unique(
        np.append(edges["a"].to_numpy(), edges["b"].to_numpy()), return_inverse=True
    )
    return pa.table(
        {
            "id": ids,
            "leader": ids[
                merge_labels(np.arange(len(ids)), *np.split(node_indices, 2))
            ],
        }
    )
