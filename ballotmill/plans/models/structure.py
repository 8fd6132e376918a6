"""Analyse vote shares using clustering, principal component analysis and party correlations."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR, YEARS
from ballotmill.operators.joins import (
    broadcast_if_short,
    join_low_cardinality,
    join_lookup,
)
from ballotmill.operators.kmeans import k_means
from ballotmill.operators.matrices import (
    ZERO_VARIANCE_THRESHOLD,
    compute_cross_products,
    compute_principal_components,
)
from ballotmill.operators.profiles import (
    build_party_indexes,
    build_profiles,
    build_profiles_by_year,
)
from ballotmill.operators.reuse import materialize
from ballotmill.operators.votes import MUNICIPALITY_SHARES_SQL
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import overwrite
from ballotmill.sources.tables import Source, read_results


def municipality_clusters(
    spark: SparkSession,
    source: Source,
    *,
    year: int = LATEST_YEAR,
    n_clusters: int = 5,
    seed: int = 0,
    out: str | None = None,
) -> DataFrame:
    """Cluster municipalities by their vote shares using k-means.

    Clusters are numbered in order of their lowest member id, and ``distance`` is measured to the assigned
    centroid. Each cluster's size and mean shares are written to ``cluster_profiles``.
    """
    path = (
        f"{resolve_output_folder(spark, out, 'municipality_clusters')}/cluster_profiles"
    )
    results = read_results(spark, source, [year])
    shares = F.col("shares")
    features = build_party_indexes(results, [year])[year].fold(shares)
    points = (
        build_profiles(results, year, ["obec_id"])
        .select("obec_id", shares, features)
        .toDF("id", "vector", "features")
    )
    assignments, centroids = k_means(materialize(points), n_clusters, seed)
    overwrite(
        centroids.toDF("cluster", "n_municipalities", "strana_id", "mean_share"), path
    )
    return assignments.withColumnRenamed("id", "obec_id")


def vote_profile_components(
    spark: SparkSession,
    source: Source,
    *,
    year: int = LATEST_YEAR,
    n_axes: int = 3,
    out: str | None = None,
) -> DataFrame:
    """Project each municipality onto the principal components of the vote shares: ``pc1``, ``pc2``, etc.

    Shares are centred but not scaled. Each component's party weights and explained variance ratio are
    written to ``component_weights``.
    """
    path = f"{resolve_output_folder(spark, out, 'vote_profile_components')}/component_weights"
    profiles = materialize(
        build_profiles(read_results(spark, source, [year]), year, ["obec_id"])
    )
    components, projected_mean, variance_ratios = compute_principal_components(
        profiles, "shares", n_axes
    )
    component_index = F.col("column").cast("int")
    weights = components.select(
        component_index + 1,
        "row",
        "value",
        F.get(F.lit(variance_ratios.tolist()), component_index),
    )
    weights = overwrite(
        weights.toDF("axis", "strana_id", "weight", "variance_share"), path
    )

    def compute_component_score(component_number: int) -> Column:
        projection = F.sum(
            F.when(F.col("axis") == component_number, F.col("share") * F.col("weight"))
        )
        return (projection - projected_mean[component_number - 1]).alias(
            f"pc{component_number}"
        )

    party_shares = profiles.select(
        "obec_id", F.inline("shares").alias("strana_id", "share")
    )
    weighted_shares = join_lookup(party_shares, weights, ["strana_id"], ["obec_id"])
    return weighted_shares.groupBy("obec_id").agg(
        *map(compute_component_score, range(1, n_axes + 1))
    )


def party_share_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations of party shares over municipalities, within and across elections.

    Each pair uses the municipalities with votes in both years, treating a missing party's share as 0. The
    correlation is null if either share is constant. All pairs are computed in one pass of matrix products.
    """
    year_pairs = [
        F.struct(
            *(_build_year_shares_struct(year, side) for year, side in zip(years, "ab"))
        )
        for years in combinations_with_replacement(YEARS, 2)
    ]
    profiles = materialize(
        build_profiles_by_year(read_results(spark, source), YEARS, ["obec_id"], "full")
    )
    paired = profiles.select(
        F.posexplode(F.array(year_pairs)).alias("label", "pair")
    ).select("label", "pair.*")
    paired = paired.withColumn(
        "in_both", F.col("a.shares").isNotNull() & F.col("b.shares").isNotNull()
    )
    counts = paired.groupBy("label").agg(
        F.count_if("in_both").alias("n_municipalities")
    )
    cross_products = compute_cross_products(
        paired.filter("in_both"), "a.shares", "b.shares", F.col("label")
    )

    stats_a, stats_b = (
        materialize(_aggregate_series_stats(paired, side)) for side in "ab"
    )
    key_columns = ["year_a", "strana_id_a", "year_b", "strana_id_b"]
    covariance = F.zeroifnull("product") - F.try_divide(
        F.col("sum_a") * F.col("sum_b"), "n_municipalities"
    )
    correlation = covariance / F.sqrt(
        _sum_squared_deviations("a") * _sum_squared_deviations("b")
    )
    clipped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    return (
        join_low_cardinality(
            stats_a.join(F.broadcast(counts), "label"),
            broadcast_if_short(stats_b),
            ["label"],
            ["strana_id_a"],
        )
        .filter(
            (F.col("year_a") < F.col("year_b"))
            | (F.col("strana_id_a") < F.col("strana_id_b"))
        )
        .join(
            cross_products.toDF("label", "strana_id_a", "strana_id_b", "product"),
            ["label", *key_columns[1::2]],
            "left",
        )
        .select(*key_columns, "n_municipalities", clipped.alias("correlation"))
    )


def _build_year_shares_struct(year: int, side: str) -> Column:
    return F.struct(
        F.lit(year).alias("year"), F.col(f"shares_{year}").alias("shares")
    ).alias(side)


def _aggregate_series_stats(paired: DataFrame, side: str) -> DataFrame:
    """Sum each party's shares and squared shares for ``side``, over municipalities that voted in both years."""
    share = F.when(F.col("in_both"), F.col("value")).otherwise(0.0)
    return (
        paired.select("label", "in_both", f"{side}.year", F.inline(f"{side}.shares"))
        .groupBy("label", "year", "key")
        .agg(F.sum(share), F.sum(share * share))
        .toDF(
            "label",
            *(f"{name}_{side}" for name in ("year", "strana_id", "sum", "squares")),
        )
    )


def _sum_squared_deviations(side: str) -> Column:
    """Return the sum of squared deviations from the mean, or null if the series is constant."""
    sum_squares = F.col(f"squares_{side}")
    centred_sum_squares = sum_squares - F.try_divide(
        F.col(f"sum_{side}") ** 2, "n_municipalities"
    )
    return F.when(
        centred_sum_squares > ZERO_VARIANCE_THRESHOLD * sum_squares, centred_sum_squares
    )


PARTY_SHARE_CORRELATION_SQL = f"""
WITH shares AS (SELECT * FROM ({MUNICIPALITY_SHARES_SQL}) WHERE hlasy > 0),
series AS (SELECT DISTINCT year, strana_id FROM shares),
points AS (
    SELECT year, strana_id, obec_id, coalesce(share, 0) AS share
    FROM (SELECT DISTINCT year, obec_id FROM shares) JOIN series USING (year)
    LEFT JOIN shares USING (year, obec_id, strana_id)
), measured AS (
    SELECT a.year AS year_a, a.strana_id AS strana_id_a, b.year AS year_b, b.strana_id AS strana_id_b, count(*) AS n,
           CASE WHEN min(a.share) < max(a.share) AND min(b.share) < max(b.share) THEN corr(a.share, b.share) END AS r
    FROM points a JOIN points b USING (obec_id) GROUP BY ALL
)
SELECT year_a, strana_id_a, year_b, strana_id_b, coalesce(n, 0) AS n_municipalities, r AS correlation
FROM series a(year_a, strana_id_a) JOIN series b(year_b, strana_id_b) ON (year_a, strana_id_a) < (year_b, strana_id_b)
LEFT JOIN measured USING (year_a, strana_id_a, year_b, strana_id_b)
"""
