"""Tests for operators that split hot keys and large groups, with splitting forced on small inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ballotmill.functions.sparse import SPARSE_TYPE
from ballotmill.operators import ordering
from ballotmill.operators.cells import Cells
from ballotmill.operators.components import connected_components
from ballotmill.operators.densify import find_missing_pairs
from ballotmill.operators.joins import (
    SALT,
    join_low_cardinality,
    join_null_safe,
    join_skewed,
    salt_hot_keys,
)
from ballotmill.operators.neighbours import (
    find_components_within_radius,
    find_nearest_neighbours,
)
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which about half of the rows share one hot key and a tenth have a null key."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 2 + list("abcdefgh")
    rows = [
        (rng.choice(keys), rng.randrange(5), n, rng.choice([None, *range(n // 20)]))
        for n in range(1500)
    ]
    return spark.createDataFrame(
        [*rows, ("alone", 0, -1, 3)], "key string, time int, id int, value int"
    )


def create_points_df(spark, vectors, groups):
    sparse_vectors = [
        [(index, value) for index, value in enumerate(vector) if value]
        for vector in vectors.tolist()
    ]
    rows = list(zip(range(len(groups)), groups, sparse_vectors))
    return spark.createDataFrame(rows, f"id bigint, cell string, vector {SPARSE_TYPE}")


def generate_edge_case_points():
    """Return vectors, group labels and within-group distances for one large group and two tiny ones.

    The large group contains many duplicates, grid points with tied distances, and an outlier.
    """
    rng = np.random.default_rng(2)
    point_sets = [
        rng.random((250, 3)),
        np.full((200, 3), 0.5),
        rng.integers(0, 6, (150, 3)) / 10,
        np.full((1, 3), 9.0),
    ]
    vectors = np.vstack([rng.permutation(np.vstack(point_sets)), rng.random((3, 3))])
    groups = np.array(["large"] * 601 + ["pair", "pair", "single"])
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    return (
        vectors,
        groups.tolist(),
        np.where(groups[:, None] == groups, distances, np.inf),
    )


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("group", [["key"], []])
def test_window_columns_match_builtin_window_functions(skewed, group):
    value = F.col("value")
    window = Window.partitionBy(*group).orderBy("time", "id")
    result_df = ordering.with_window_columns(
        skewed,
        group,
        ["time", "id"],
        position=ordering.position(),
        size=ordering.group_size(),
        largest=ordering.running_max(value),
        smallest=ordering.running_min(-value),
        total=ordering.running_sum(F.col("id")),
        before=ordering.lag_value(value),
        after=ordering.lead_value(value),
    )
    builtin_exprs = [
        F.max(value),
        F.min(-value),
        F.sum("id"),
        F.lag(value),
        F.lead(value),
    ]
    count_exprs = [
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy(*group)),
    ]
    assert_same_rows(
        result_df,
        skewed.select(
            "*", *count_exprs, *(expr.over(window) for expr in builtin_exprs)
        ),
    )


def test_exact_medians_match_builtin_median(skewed):
    non_null_df = skewed.dropna(subset="value")
    assert_same_rows(
        ordering.compute_exact_medians(non_null_df, ["key"], "value", "id"),
        non_null_df.groupBy("key").agg(F.median("value")),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_reduces_skew_and_preserves_join_result(spark, skewed, how):
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("z", 5)], "key string, label int"
    )
    salted_df, replicated_df = salt_hot_keys(
        skewed, right_df, ["key"], ["id"], group_size=50
    )
    assert salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] < 100
    assert_same_rows(
        join_null_safe(salted_df, replicated_df, ["key", SALT], how).drop(SALT),
        join_null_safe(skewed, right_df, ["key"], how),
    )


def test_skewed_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(400_000, numPartitions=40).select(
        (F.col("id") < 0).alias("key")
    )
    joined_df = join_skewed(
        duplicates_df,
        spark.createDataFrame([(False, "x")], ["key", "label"]),
        ["key"],
        ["key"],
    )
    partition_sizes = [
        size
        for _, size in joined_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 150_000


def test_low_cardinality_join_matches_builtin_join(spark, skewed):
    right_df = spark.createDataFrame(
        [(0, "x"), (0, "y"), (3, "z")], "time int, label string"
    )
    assert_same_rows(
        join_low_cardinality(skewed, right_df, ["time"], ["id"]),
        skewed.join(right_df, "time"),
    )


def test_missing_pairs_use_per_year_parties_and_preserve_duplicate_links(spark):
    keys = ["year", "okres_id", "obec_id"]
    place_rows = [
        (year, okres_id, obec_id)
        for year in (2017, 2021)
        for okres_id, obec_id in [(None, 10), (1, 11), (1, 12), (1, 12)]
    ]
    places_df = spark.createDataFrame(place_rows, keys)
    observed_df = spark.createDataFrame(
        [
            (2017, None, 10, "A"),
            (2017, None, 10, "B"),
            (2017, 1, 11, "A"),
            (2021, None, 10, "C"),
        ],
        [*keys, "party"],
    )
    missing_df = find_missing_pairs(places_df, observed_df, keys, "party")
    duplicate_link_pairs = [(2017, 1, 12, "A"), (2017, 1, 12, "B"), (2021, 1, 12, "C")]
    assert_same_rows(
        missing_df, [(2017, 1, 11, "B"), (2021, 1, 11, "C"), *duplicate_link_pairs * 2]
    )
    assert find_missing_pairs(
        places_df, observed_df.union(missing_df), keys, "party"
    ).isEmpty()


def test_cells_do_not_exceed_capacity(spark):
    vectors = np.random.default_rng(3).exponential(size=(800, 2)) ** 3
    cells = Cells.build(create_points_df(spark, vectors, ["all"] * 800), capacity=40)
    cell_sizes = cells.residents.groupBy("cell").count().collect()
    assert (
        max(size for _, size in cell_sizes) <= 40
        and sum(size for _, size in cell_sizes) == 800
    )


@pytest.mark.parametrize("capacity", [6, 64, 1000])
def test_nearest_neighbours_are_exact_for_any_cell_capacity(spark, capacity):
    vectors, groups, distances = generate_edge_case_points()
    np.fill_diagonal(distances, np.inf)
    expected = [
        (point_id, position, int(neighbour_id), float(row[neighbour_id]))
        for point_id, row in enumerate(distances)
        for position, neighbour_id in enumerate(
            row.round(9).argsort(kind="stable")[:3], 1
        )
        if row[neighbour_id] < np.inf
    ]
    assert_same_rows(
        find_nearest_neighbours(
            create_points_df(spark, vectors, groups), 3, capacity=capacity
        ),
        expected,
    )


@pytest.mark.parametrize("capacity", [6, 64, 1000])
def test_components_within_radius_are_exact_for_any_cell_capacity(spark, capacity):
    vectors, groups, distances = generate_edge_case_points()
    components_df = find_components_within_radius(
        create_points_df(spark, vectors, groups), 0.1, capacity
    )
    assert_same_rows(
        components_df, enumerate(label_connected_components(distances.round(9) <= 0.1))
    )


@pytest.mark.parametrize("max_edges_in_task", [60, 10_000])
def test_connected_components_of_path_star_and_pair_graphs(spark, max_edges_in_task):
    edges = [(n, n + 1) for n in range(200)] + [(350, n) for n in range(300, 400)]
    edges += [(501, 500), (500, 501), (600, 600)]
    expected = (
        [(n, 0) for n in range(201)]
        + [(n, 300) for n in range(300, 400)]
        + [(500, 500), (501, 500)]
    )
    assert_same_rows(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), max_edges_in_task
        ),
        expected,
    )
