"""Find similar municipalities by the Euclidean distance between their vote shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR
from ballotmill.operators.cells import CELL_CAPACITY
from ballotmill.operators.joins import deduplicate_with_counts, join_skewed
from ballotmill.operators.neighbours import (
    find_components_within_radius,
    find_nearest_neighbours,
)
from ballotmill.operators.places import PLACES_SQL, get_municipality_places
from ballotmill.operators.profiles import build_profiles
from ballotmill.operators.reuse import materialize
from ballotmill.operators.votes import MUNICIPALITY_SHARES_SQL
from ballotmill.sources.tables import Source, read_results, read_summaries

# Gives about 99% recall, whether there are tens or hundreds of cells.
APPROXIMATE_REACH = 0.5


def district_peer_municipalities(
    spark: SparkSession, source: Source, *, year: int = LATEST_YEAR, n_peers: int = 3
) -> DataFrame:
    """Find each municipality's exact nearest neighbours within its district, breaking ties by lowest id."""
    points = _read_district_points(spark, source, year).dropna(subset="okres_id")
    return find_nearest_neighbours(points, n_peers).withColumnRenamed("id", "obec_id")


def approx_similar_municipalities(
    spark: SparkSession,
    source: Source,
    *,
    year: int = LATEST_YEAR,
    n_peers: int = 5,
    reach: float = APPROXIMATE_REACH,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find each municipality's approximate nearest neighbours nationwide.

    Profiles are partitioned into cells of at most ``cell_capacity``, and each query searches its own and nearby
    cells. Distances are exact, but with multiple cells the search may miss a few of the true nearest
    neighbours. Increasing ``reach`` improves recall at a higher compute cost; 1 makes the search exact.
    """
    points = _read_points(spark, source, year).withColumn("cell", F.lit("country"))
    return find_nearest_neighbours(
        points, n_peers, reach, cell_capacity
    ).withColumnRenamed("id", "obec_id")


def district_voting_blocs(
    spark: SparkSession,
    source: Source,
    *,
    year: int = LATEST_YEAR,
    max_distance: float = 0.1,
) -> DataFrame:
    """Find voting blocs: connected components of similar municipalities within each district.

    Two municipalities share an edge when at most ``max_distance`` apart, and ``bloc_id`` is the lowest
    member id. A municipality with no edges or no district forms a singleton bloc.
    """
    points = materialize(_read_district_points(spark, source, year))
    members = materialize(
        points.join(
            find_components_within_radius(
                points.dropna(subset="okres_id"), max_distance
            ),
            "id",
            "left",
        ).select(
            F.col("id").alias("obec_id"),
            "okres_id",
            F.coalesce("component", "id").alias("bloc_id"),
        )
    )
    return join_skewed(
        members,
        deduplicate_with_counts(members.select("bloc_id"), "bloc_size"),
        ["bloc_id"],
        ["obec_id"],
    )


def _read_points(spark: SparkSession, source: Source, year: int) -> DataFrame:
    profiles = build_profiles(read_results(spark, source, [year]), year, ["obec_id"])
    return profiles.select(
        F.col("obec_id").alias("id"), F.col("shares").alias("vector")
    )


def _read_district_points(spark: SparkSession, source: Source, year: int) -> DataFrame:
    places = get_municipality_places(read_summaries(spark, source, [year]))
    districts = places.select(
        F.col("obec_id").alias("id"),
        "okres_id",
        F.col("okres_id").cast("string").alias("cell"),
    )
    return _read_points(spark, source, year).join(districts, "id", "left")


_DISTRICT_PROFILES_SQL = f"""
WITH shares AS (SELECT * FROM ({MUNICIPALITY_SHARES_SQL}) WHERE year = 2021)
SELECT obec_id, okres_id, list(coalesce(share, 0) ORDER BY strana_id) AS profile
FROM (SELECT DISTINCT year, obec_id FROM shares) JOIN (SELECT DISTINCT year, strana_id FROM shares) USING (year)
LEFT JOIN shares USING (year, obec_id, strana_id) LEFT JOIN ({PLACES_SQL}) USING (year, obec_id)
GROUP BY obec_id, okres_id
"""

DISTRICT_PEERS_SQL = f"""
WITH profiles AS ({_DISTRICT_PROFILES_SQL})
SELECT obec_id, (row_number() OVER (PARTITION BY obec_id ORDER BY round(distance, 9), peer_id))::INTEGER AS position,
       peer_id, distance
FROM (
    SELECT own.obec_id, peer.obec_id AS peer_id, list_distance(own.profile, peer.profile) AS distance
    FROM profiles own JOIN profiles peer ON own.okres_id = peer.okres_id AND own.obec_id <> peer.obec_id
)
QUALIFY position <= 3
"""

DISTRICT_VOTING_BLOCS_SQL = f"""
WITH RECURSIVE profiles AS MATERIALIZED ({_DISTRICT_PROFILES_SQL}), linked AS MATERIALIZED (
    SELECT own.obec_id, peer.obec_id AS peer_id FROM profiles own JOIN profiles peer USING (okres_id)
    WHERE round(list_distance(own.profile, peer.profile), 9) <= 0.1
), reached(obec_id, okres_id, member_id) AS (
    SELECT obec_id, okres_id, obec_id FROM profiles
    UNION
    SELECT reached.obec_id, okres_id, peer_id FROM reached JOIN linked ON linked.obec_id = member_id
)
SELECT *, count(*) OVER (PARTITION BY bloc_id) AS bloc_size
FROM (SELECT obec_id, okres_id, min(member_id) AS bloc_id FROM reached GROUP BY ALL)
"""
