"""Vote swing and volatility per municipality between consecutive elections.

Votes are pivoted by year first, so comparing two elections needs no join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import CONSECUTIVE_YEAR_PAIRS, YEARS
from ballotmill.functions.numbers import share_of_group_total
from ballotmill.operators.votes import (
    MUNICIPALITY_SHARES_SQL,
    get_valid_vote_rows,
    pivot_votes_by_year,
)
from ballotmill.sources.tables import Source, read_results


def party_swing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change in each party's vote share per municipality between consecutive elections.

    ``year`` is the later election. A municipality must have votes in both elections, and a party in at least one.
    """
    year_pair_structs = [
        F.struct(
            F.lit(year).alias("year"),
            F.col(f"share_{previous_year}").alias("share_before"),
            F.col(f"share_{year}").alias("share_after"),
        )
        for previous_year, year in CONSECUTIVE_YEAR_PAIRS
    ]
    share_before = F.col("share_before")
    share_after = F.col("share_after")
    return (
        _compute_yearly_shares(read_results(spark, source))
        .select("obec_id", "strana_id", F.inline(F.array(year_pair_structs)))
        .filter(share_before + share_after > 0)
        .select(
            "year",
            "obec_id",
            "strana_id",
            share_before,
            share_after,
            (share_after - share_before).alias("swing"),
        )
    )


def volatility_and_fragmentation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute party fragmentation and electoral volatility per municipality and election.

    ``effective_parties`` is the Laakso-Taagepera number. ``volatility`` is the Pedersen index, from
    0 to 1, and null if the municipality had no votes in the previous election.
    """
    previous_years = {
        year: previous_year for previous_year, year in CONSECUTIVE_YEAR_PAIRS
    }

    def build_year_metrics(year: int) -> Column:
        share = F.col(f"share_{year}")
        previous_share = (
            F.col(f"share_{previous_years[year]}")
            if year in previous_years
            else F.lit(None)
        )
        return F.struct(
            F.lit(year).alias("year"),
            F.count_if(share > 0).cast("int").alias("n_parties"),
            F.try_divide(F.lit(1), F.sum(share * share)).alias("effective_parties"),
            (F.sum(F.abs(share - previous_share)) / 2).alias("volatility"),
        )

    return (
        _compute_yearly_shares(read_results(spark, source))
        .groupBy("obec_id")
        .agg(F.array([build_year_metrics(year) for year in YEARS]).alias("years"))
        .select("obec_id", F.inline("years"))
        .filter(F.col("n_parties") > 0)
        .select("year", "obec_id", "n_parties", "effective_parties", "volatility")
    )


def _compute_yearly_shares(results: DataFrame) -> DataFrame:
    """Compute ``share_<year>`` per municipality and party: 0 if the party has no votes, null if no party has any."""
    votes = pivot_votes_by_year(
        get_valid_vote_rows(results), ["obec_id", "strana_id"]
    ).fillna(0)
    return votes.withColumns(
        {
            f"share_{year}": share_of_group_total(f"hlasy_{year}", "obec_id")
            for year in YEARS
        }
    )


PARTY_SWING_SQL = f"""
WITH shares AS (SELECT * FROM ({MUNICIPALITY_SHARES_SQL}) WHERE hlasy > 0),
     earlier AS (SELECT * REPLACE (year + 4 AS year) FROM shares)
SELECT year, obec_id, strana_id, coalesce(earlier.share, 0) AS share_before, coalesce(shares.share, 0) AS share_after,
       share_after - share_before AS swing
FROM earlier FULL JOIN shares USING (year, obec_id, strana_id)
SEMI JOIN (SELECT year, obec_id FROM earlier INTERSECT SELECT year, obec_id FROM shares) USING (year, obec_id)
"""

VOLATILITY_AND_FRAGMENTATION_SQL = f"""
SELECT * FROM (
    SELECT year, obec_id, (count(*) FILTER (hlasy > 0))::INTEGER AS n_parties,
           1 / sum(share * share) AS effective_parties
    FROM ({MUNICIPALITY_SHARES_SQL}) GROUP BY ALL
)
LEFT JOIN (SELECT year, obec_id, sum(abs(swing)) / 2 AS volatility FROM ({PARTY_SWING_SQL}) GROUP BY ALL)
    USING (year, obec_id)
"""
