"""Winning parties per municipality and winner transitions between elections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_KEY, CONSECUTIVE_YEAR_PAIRS, YEARS
from ballotmill.operators.votes import MUNICIPALITY_VOTES_SQL, sum_municipality_votes
from ballotmill.sources.tables import Source, read_results


def municipality_winners(spark: SparkSession, source: Source) -> DataFrame:
    """Return the winner, runner-up and margin for each municipality and election.

    Ties are broken by lowest party ID and have a margin of 0. A party with no votes cannot be the runner-up.
    """
    rank_window = Window.partitionBy(*MUNICIPALITY_KEY).orderBy(
        F.desc("hlasy"), "strana_id"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sum_municipality_votes(read_results(spark, source))
        .filter(F.col("hlasy") > 0)
        .select(
            *MUNICIPALITY_KEY,
            F.col("strana_id").alias("winner_id"),
            F.col("hlasy").alias("winner_hlasy"),
            F.lead("strana_id").over(rank_window).alias("runner_up_id"),
            (F.col("hlasy") - F.lead("hlasy", default=0).over(rank_window)).alias(
                "margin"
            ),
            F.sum("hlasy").over(total_window).alias("total_hlasy"),
            F.row_number().over(rank_window).alias("position"),
        )
        .filter(F.col("position") == 1)
        .drop("position")
    )


def winner_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count municipalities by previous and current winner, including those whose winner is unchanged.

    ``year`` is the later of two consecutive elections, and ``hlasy`` is those municipalities' total votes
    that year. ``from_strana_id`` or ``to_strana_id`` is null if there was no winner in that election.
    """
    winner_struct = F.struct("winner_id", "total_hlasy")
    pivoted_winners = (
        municipality_winners(spark, source)
        .groupBy("obec_id")
        .agg(
            *(
                F.max(F.when(F.col("year") == year, winner_struct)).alias(f"in_{year}")
                for year in YEARS
            )
        )
    )
    year_pair_structs = [
        F.struct(
            F.lit(year).alias("year"),
            F.col(f"in_{previous_year}.winner_id").alias("from_strana_id"),
            F.col(f"in_{year}.winner_id").alias("to_strana_id"),
            F.zeroifnull(f"in_{year}.total_hlasy").alias("hlasy"),
        )
        for previous_year, year in CONSECUTIVE_YEAR_PAIRS
    ]
    return (
        pivoted_winners.select(F.inline(F.array(year_pair_structs)))
        .dropna(how="all", subset=["from_strana_id", "to_strana_id"])
        .groupBy("year", "from_strana_id", "to_strana_id")
        .agg(F.count("*").alias("n_municipalities"), F.sum("hlasy").alias("hlasy"))
    )


MUNICIPALITY_WINNERS_SQL = f"""
SELECT year, obec_id, ids[1] AS winner_id, votes[1] AS winner_hlasy, ids[2] AS runner_up_id,
       votes[1] - coalesce(votes[2], 0) AS margin, list_sum(votes)::BIGINT AS total_hlasy
FROM (
    SELECT year, obec_id, list(strana_id ORDER BY hlasy DESC, strana_id) AS ids,
           list(hlasy ORDER BY hlasy DESC) AS votes
    FROM ({MUNICIPALITY_VOTES_SQL}) WHERE hlasy > 0 GROUP BY ALL
)
"""

WINNER_TRANSITIONS_SQL = f"""
WITH winners AS ({MUNICIPALITY_WINNERS_SQL})
SELECT year, from_strana_id, to_strana_id, count(*) AS n_municipalities, coalesce(sum(total_hlasy), 0)::BIGINT AS hlasy
FROM (SELECT year + 4 AS year, obec_id, winner_id AS from_strana_id FROM winners WHERE winners.year < 2021)
FULL JOIN (SELECT year, obec_id, winner_id AS to_strana_id, total_hlasy FROM winners WHERE year > 2013)
    USING (year, obec_id)
GROUP BY ALL
"""
