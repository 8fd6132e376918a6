"""Geographic distribution of party support: strongholds, concentration and support by municipality size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_KEY
from ballotmill.functions.numbers import integer_divide, share_of_group_total
from ballotmill.operators.joins import deduplicate_with_counts
from ballotmill.operators.ordering import group_size, position, with_window_columns
from ballotmill.operators.ranking import get_top_n_per_group
from ballotmill.operators.votes import (
    MUNICIPALITY_SHARES_SQL,
    MUNICIPALITY_VOTES_SQL,
    sum_municipality_votes,
)
from ballotmill.sources.tables import (
    SUMMARIES_SQL,
    Source,
    read_results,
    read_summaries,
)


def party_strongholds(
    spark: SparkSession, source: Source, *, limit: int = 10, min_votes: int = 100
) -> DataFrame:
    """Return the top ``limit`` municipalities by vote share for each party and election.

    Municipalities with fewer than ``min_votes`` total votes are excluded, since a few voters would
    dominate the share. Ties are broken by most votes, then by lowest municipality ID.
    """
    eligible_shares = (
        sum_municipality_votes(read_results(spark, source))
        .filter(F.col("hlasy") > 0)
        .withColumn("total", F.sum("hlasy").over(Window.partitionBy(*MUNICIPALITY_KEY)))
        .filter(F.col("total") >= min_votes)
        .withColumn("share", F.col("hlasy") / F.col("total"))
    )
    strongholds = get_top_n_per_group(
        eligible_shares,
        ["year", "strana_id"],
        [F.desc("share"), F.desc("hlasy"), "obec_id"],
        limit,
    )
    return strongholds.select(
        "year", "strana_id", "position", "obec_id", "hlasy", "share"
    )


def party_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the concentration of each party's votes across municipalities.

    ``gini`` treats municipalities without votes for the party as zeros. ``n_for_half`` is the minimum
    number of municipalities that account for half of its votes. Both are computed from a histogram of
    vote counts, which has fewer than sqrt(2T) bins for a party with T votes. This avoids sorting or
    self-joining each party's municipalities.
    """
    votes = sum_municipality_votes(read_results(spark, source)).filter(
        F.col("hlasy") > 0
    )
    municipality_counts = votes.groupBy("year").agg(
        F.count_distinct("obec_id").alias("n_all")
    )

    vote_count = F.col("hlasy")
    n_places = F.col("n_places")
    party_window = Window.partitionBy("year", "strana_id")
    preceding_window = party_window.orderBy(vote_count.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = deduplicate_with_counts(votes.drop("obec_id"), "n_places").withColumns(
        {
            "n_above": F.zeroifnull(F.sum(n_places).over(preceding_window)),
            "votes_above": F.zeroifnull(
                F.sum(vote_count * n_places).over(preceding_window)
            ),
            "total": F.sum(vote_count * n_places).over(party_window),
        }
    )

    # In the sum of pairwise differences, each count is added once per smaller count and subtracted once per larger one.
    n_above, total = F.col("n_above"), F.col("total")
    n_below = F.col("n_all") - n_above - n_places
    gini_term = (vote_count * n_places / total) * ((n_below - n_above) / F.col("n_all"))
    shortfall = total - 2 * F.col("votes_above")
    n_needed = F.least(
        n_places, integer_divide(shortfall + 2 * vote_count - 1, 2 * vote_count)
    )
    return (
        histogram.join(F.broadcast(municipality_counts), "year")
        .groupBy("year", "strana_id")
        .agg(
            F.max(total).alias("hlasy"),
            F.sum(gini_term).alias("gini"),
            F.sum(F.when(shortfall > 0, n_needed)).alias("n_for_half"),
        )
    )


def support_by_municipality_size(
    spark: SparkSession, source: Source, *, n_bands: int = 10
) -> DataFrame:
    """Compare each party's support across municipality size bands, from smallest (band 1) to largest.

    Each band holds an equal number of that year's municipalities, ordered by registered voters.
    """
    sizes = (
        read_summaries(spark, source)
        .filter(F.col("obec_id").isNotNull() & (F.col("volici") > 0))
        .groupBy(*MUNICIPALITY_KEY)
        .agg(F.max("volici").alias("volici"))
    )
    ranked = with_window_columns(
        sizes, ["year"], ["volici", "obec_id"], position=position(), n_all=group_size()
    )
    band = (
        integer_divide(n_bands * (F.col("position") - 1), F.col("n_all")).cast("int")
        + 1
    )
    return (
        sum_municipality_votes(read_results(spark, source))
        .join(
            ranked.select(*MUNICIPALITY_KEY, band.alias("band")), list(MUNICIPALITY_KEY)
        )
        .groupBy("year", "band", "strana_id")
        .agg(F.sum("hlasy").alias("hlasy"))
        .withColumn("share", share_of_group_total("hlasy", "year", "band"))
    )


PARTY_STRONGHOLDS_SQL = f"""
SELECT year, strana_id,
       (row_number() OVER (PARTITION BY year, strana_id ORDER BY share DESC, hlasy DESC, obec_id))::INTEGER AS position,
       obec_id, hlasy, share
FROM ({MUNICIPALITY_SHARES_SQL}) WHERE total >= 100 AND hlasy > 0 QUALIFY position <= 10
"""

PARTY_CONCENTRATION_SQL = f"""
WITH votes AS (SELECT * FROM ({MUNICIPALITY_VOTES_SQL}) WHERE hlasy > 0), ranked AS (
    SELECT year, strana_id, coalesce(hlasy, 0) AS own,
           row_number() OVER downwards AS position, sum(own) OVER downwards AS so_far,
           sum(own) OVER (PARTITION BY year, strana_id) AS total, count(*) OVER (PARTITION BY year, strana_id) AS n
    FROM (SELECT DISTINCT year, obec_id FROM votes) JOIN (SELECT DISTINCT year, strana_id FROM votes) USING (year)
    LEFT JOIN votes USING (year, obec_id, strana_id)
    WINDOW downwards AS (PARTITION BY year, strana_id ORDER BY hlasy DESC NULLS LAST, obec_id)
)
SELECT year, strana_id, total::BIGINT AS hlasy, sum(own * (n + 1 - 2 * position)) / (n * total) AS gini,
       min(position) FILTER (2 * so_far >= total) AS n_for_half
FROM ranked GROUP BY year, strana_id, total, n
"""

SUPPORT_BY_MUNICIPALITY_SIZE_SQL = f"""
WITH bands AS (
    SELECT year, obec_id,
           (10 * (row_number() OVER (PARTITION BY year ORDER BY max(volici), obec_id) - 1)
            // count(*) OVER (PARTITION BY year) + 1)::INTEGER AS band
    FROM ({SUMMARIES_SQL}) WHERE obec_id IS NOT NULL GROUP BY year, obec_id HAVING max(volici) > 0
)
SELECT *, hlasy / nullif(sum(hlasy) OVER (PARTITION BY year, band), 0) AS share
FROM (
    SELECT year, band, strana_id, sum(hlasy)::BIGINT AS hlasy
    FROM ({MUNICIPALITY_VOTES_SQL}) JOIN bands USING (year, obec_id) GROUP BY ALL
)
"""
