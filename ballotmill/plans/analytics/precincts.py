"""Precinct-level analytics: deviation within municipalities and reporting progress."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_KEY, PRECINCT_KEY, YEARS_WITH_TIMESTAMPS
from ballotmill.functions.numbers import share_of_group_total
from ballotmill.operators.densify import (
    densify_votes,
    distinct_parties_by_year,
    party_votes_map,
)
from ballotmill.operators.joins import SALT, salt_hot_keys
from ballotmill.operators.reuse import materialize
from ballotmill.operators.votes import (
    VALID_VOTE_ROWS_SQL,
    get_valid_vote_rows,
    filter_precinct_rows,
    sum_municipality_votes,
    sum_votes,
)
from ballotmill.sources.tables import Source, read_results


def precinct_deviation(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how far each precinct's vote shares deviate from the rest of its municipality.

    ``deviation`` is the total variation distance: the fraction of the precinct's votes, from 0 to 1, that
    would have to change party for the shares to match. Single-precinct municipalities have no baseline
    for comparison and are omitted.
    """
    results = filter_precinct_rows(read_results(spark, source))
    municipality_totals = (
        sum_municipality_votes(results)
        .groupBy(*MUNICIPALITY_KEY)
        .agg(party_votes_map().alias("tally"), F.sum("hlasy").alias("municipal_total"))
    )
    salted_votes, replicated_totals = salt_hot_keys(
        get_valid_vote_rows(results), municipality_totals, MUNICIPALITY_KEY, ["okrsek"]
    )

    # Each precinct has a single salt value, so adding the salt to its key reuses the join's partitioning.
    salted_precinct_key = [*PRECINCT_KEY, SALT]
    comparison_df = (
        salted_votes.filter(F.col("hlasy") > 0)
        .groupBy(*salted_precinct_key, "strana_id")
        .agg(F.sum("hlasy").alias("here"))
        .join(replicated_totals, [*MUNICIPALITY_KEY, SALT])
        .withColumn(
            "elsewhere", F.element_at("tally", F.col("strana_id")) - F.col("here")
        )
        .withColumn(
            "hlasy", F.sum("here").over(Window.partitionBy(salted_precinct_key))
        )
        .withColumn("rest_hlasy", F.col("municipal_total") - F.col("hlasy"))
        .filter(F.col("rest_hlasy") > 0)
    )
    # Share differences sum to zero, so half the sum of their absolute values equals the sum of the
    # positive ones. Only a party with votes in the precinct can have a positive difference.
    excess_share = F.greatest(
        F.col("here") / F.col("hlasy") - F.col("elsewhere") / F.col("rest_hlasy"),
        F.lit(0.0),
    )
    deviation = F.least(F.sum(excess_share), F.lit(1.0))
    return (
        comparison_df.groupBy(*salted_precinct_key, "hlasy", "rest_hlasy")
        .agg(deviation.alias("deviation"))
        .drop(SALT)
    )


def count_progress(
    spark: SparkSession, source: Source, *, period_minutes: int = 10
) -> DataFrame:
    """Compute each party's running total, share and rank per reporting period of each election.

    Periods without reports are omitted, and rows without a timestamp are ignored. The window functions
    run over per-period aggregates, and the number of periods depends only on how long the count took.
    """
    bucketed_results = read_results(spark, source, YEARS_WITH_TIMESTAMPS).withColumn(
        "period_start", F.window("reported_at", f"{period_minutes} minutes")["start"]
    )
    period_key = ["year", "period_start"]
    period_votes = materialize(sum_votes(bucketed_results, period_key))
    cumulative_window = Window.partitionBy("year", "strana_id").orderBy("period_start")
    rank_window = Window.partitionBy(period_key).orderBy(F.desc("hlasy"), "strana_id")
    return (
        densify_votes(
            period_votes,
            distinct_parties_by_year(period_votes, "strana_id"),
            period_key,
        )
        .select(
            *period_key,
            "strana_id",
            F.sum("hlasy").over(cumulative_window).alias("hlasy"),
        )
        .withColumns(
            {
                "share": share_of_group_total("hlasy", *period_key),
                "position": F.row_number().over(rank_window),
            }
        )
    )


PRECINCT_DEVIATION_SQL = f"""
WITH votes AS (
    SELECT year, obec_id, okrsek, strana_id, sum(hlasy) AS own
    FROM ({VALID_VOTE_ROWS_SQL}) WHERE okrsek IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT year, obec_id, okrsek, coalesce(own, 0) AS here, whole - here AS elsewhere,
           sum(here) OVER precinct AS all_here, sum(elsewhere) OVER precinct AS all_elsewhere
    FROM (SELECT DISTINCT year, obec_id, okrsek FROM votes)
    JOIN (SELECT year, obec_id, strana_id, sum(own) AS whole FROM votes GROUP BY ALL) USING (year, obec_id)
    LEFT JOIN votes USING (year, obec_id, okrsek, strana_id)
    WINDOW precinct AS (PARTITION BY year, obec_id, okrsek)
)
SELECT year, obec_id, okrsek, all_here::BIGINT AS hlasy, all_elsewhere::BIGINT AS rest_hlasy,
       sum(abs(here / all_here - elsewhere / all_elsewhere)) / 2 AS deviation
FROM compared WHERE all_here > 0 AND all_elsewhere > 0 GROUP BY ALL
"""

COUNT_PROGRESS_SQL = f"""
WITH timed AS (
    SELECT year, to_timestamp(epoch_us(reported_at) // 600000000 * 600) AS period_start, strana_id, sum(hlasy) AS votes
    FROM ({VALID_VOTE_ROWS_SQL}) WHERE reported_at IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT year, shown.period_start, strana_id,
           coalesce(sum(votes) FILTER (timed.period_start <= shown.period_start), 0)::BIGINT AS hlasy
    FROM (SELECT DISTINCT year, period_start FROM timed) shown JOIN timed USING (year) GROUP BY ALL
)
SELECT *, hlasy / nullif(sum(hlasy) OVER (PARTITION BY year, period_start), 0) AS share,
       (row_number() OVER (PARTITION BY year, period_start ORDER BY hlasy DESC, strana_id))::INTEGER AS position
FROM totals
"""
