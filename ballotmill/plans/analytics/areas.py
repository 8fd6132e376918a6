"""Votes and turnout by district, region and country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.elections import YEARS
from ballotmill.functions.numbers import share_of_group_total
from ballotmill.operators.ordering import compute_exact_medians
from ballotmill.operators.places import (
    AREA_KEYS,
    MUNICIPALITY_TURNOUT_SQL,
    PARTY_NAMES_SQL,
    explode_area_levels,
    get_municipality_turnout,
    get_party_names,
)
from ballotmill.operators.ranking import get_top_n_per_group
from ballotmill.operators.votes import (
    VOTES_WITH_PLACES_SQL,
    REGION_VOTES_SQL,
    get_votes_with_places,
    sum_region_votes,
    pivot_votes_by_year,
)
from ballotmill.sources.tables import Source, read_parties, read_results, read_summaries


def top_parties_per_region(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` parties by votes per region and election, breaking ties by lowest party ID."""
    votes = sum_region_votes(
        read_results(spark, source), read_summaries(spark, source)
    ).filter(F.col("hlasy") > 0)
    shares = votes.withColumn("share", share_of_group_total("hlasy", "year", "kraj_id"))
    return (
        get_top_n_per_group(
            shares, ["year", "kraj_id"], [F.desc("hlasy"), "strana_id"], limit
        )
        .join(get_party_names(read_parties(spark, source)), "strana_id", "left")
        .select(
            "year", "kraj_id", "position", "strana_id", "party_name", "hlasy", "share"
        )
    )


def party_trend_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each party's votes, share and vote change by region and election.

    A party that ran in a region at least once gets a row for every year, with missing votes filled with 0.
    """
    votes = sum_region_votes(read_results(spark, source), read_summaries(spark, source))
    year_structs = [
        F.struct(
            F.lit(year).alias("year"), F.zeroifnull(f"hlasy_{year}").alias("hlasy")
        )
        for year in YEARS
    ]
    vote_change = F.col("hlasy") - F.lag("hlasy").over(
        Window.partitionBy("kraj_id", "strana_id").orderBy("year")
    )
    return (
        pivot_votes_by_year(votes, ["kraj_id", "strana_id"])
        .select("kraj_id", "strana_id", F.inline(F.array(year_structs)))
        .withColumn("hlasy_change", vote_change)
        .withColumn("share", share_of_group_total("hlasy", "year", "kraj_id"))
        .select("kraj_id", "strana_id", "year", "hlasy", "share", "hlasy_change")
    )


def vote_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up each party's votes by district, region and country, for drill-down in a dashboard.

    ``level`` distinguishes an unknown area (a null key at its own level) from a subtotal.
    ``n_municipalities`` counts the municipalities where the party received any votes.
    """
    district_votes = (
        get_votes_with_places(
            read_results(spark, source), read_summaries(spark, source)
        )
        .groupBy("year", "kraj_id", "okres_id", "strana_id")
        .agg(
            F.sum("hlasy").alias("hlasy"),
            F.count_if(F.col("hlasy") > 0).alias("n_municipalities"),
        )
    )
    return (
        explode_area_levels(district_votes)
        .groupBy(*AREA_KEYS, "strana_id")
        .agg(
            F.sum("hlasy").alias("hlasy"),
            F.sum("n_municipalities").alias("n_municipalities"),
        )
        .withColumn("share", share_of_group_total("hlasy", *AREA_KEYS))
    )


def turnout_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute turnout by district, region and country.

    ``turnout`` is weighted by registered voters; ``median_turnout`` is the exact, unweighted median
    across municipalities.
    """
    area_stats = compute_exact_medians(
        explode_area_levels(get_municipality_turnout(read_summaries(spark, source))),
        AREA_KEYS,
        "turnout",
        "obec_id",
        F.count("*").alias("n_municipalities"),
        F.sum("volici").alias("volici"),
        F.sum("vydane_obalky").alias("vydane_obalky"),
    )
    return area_stats.select(
        *AREA_KEYS,
        "n_municipalities",
        "volici",
        "vydane_obalky",
        (F.col("vydane_obalky") / F.col("volici")).alias("turnout"),
        F.col("median").alias("median_turnout"),
    )


TOP_PARTIES_PER_REGION_SQL = f"""
SELECT year, kraj_id,
       (row_number() OVER (PARTITION BY year, kraj_id ORDER BY hlasy DESC, strana_id))::INTEGER AS position,
       strana_id, party_name, hlasy, hlasy / sum(hlasy) OVER (PARTITION BY year, kraj_id) AS share
FROM ({REGION_VOTES_SQL}) LEFT JOIN ({PARTY_NAMES_SQL}) USING (strana_id)
WHERE hlasy > 0 QUALIFY position <= 5
"""

PARTY_TREND_BY_YEAR_SQL = f"""
WITH votes AS (
    SELECT kraj_id, strana_id, shown AS year, coalesce(sum(hlasy) FILTER (counted.year = shown), 0)::BIGINT AS hlasy
    FROM ({REGION_VOTES_SQL}) counted, (VALUES (2013), (2017), (2021)) elections(shown)
    GROUP BY kraj_id, strana_id, shown
)
SELECT *, hlasy / nullif(sum(hlasy) OVER (PARTITION BY year, kraj_id), 0) AS share,
       hlasy - lag(hlasy) OVER (PARTITION BY kraj_id, strana_id ORDER BY year) AS hlasy_change
FROM votes
"""

_LEVEL_SQL = "CASE grouping(kraj_id, okres_id) WHEN 0 THEN 'district' WHEN 1 THEN 'region' ELSE 'country' END"

VOTE_ROLLUP_SQL = f"""
SELECT *, hlasy / nullif(sum(hlasy) OVER (PARTITION BY year, level, kraj_id, okres_id), 0) AS share
FROM (
    SELECT year, {_LEVEL_SQL} AS level, kraj_id, okres_id, strana_id, sum(votes.hlasy)::BIGINT AS hlasy,
           count(*) FILTER (votes.hlasy > 0) AS n_municipalities
    FROM ({VOTES_WITH_PLACES_SQL}) votes GROUP BY year, strana_id, ROLLUP (kraj_id, okres_id)
)
"""

TURNOUT_ROLLUP_SQL = f"""
SELECT year, {_LEVEL_SQL} AS level, kraj_id, okres_id, count(*) AS n_municipalities,
       sum(m.volici)::BIGINT AS volici, sum(m.vydane_obalky)::BIGINT AS vydane_obalky,
       sum(m.vydane_obalky) / sum(m.volici) AS turnout, median(m.turnout) AS median_turnout
FROM ({MUNICIPALITY_TURNOUT_SQL}) m GROUP BY year, ROLLUP (kraj_id, okres_id)
"""
