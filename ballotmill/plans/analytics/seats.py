"""Seat allocation using the D'Hondt method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.functions.numbers import integer_divide
from ballotmill.operators.reuse import materialize
from ballotmill.operators.votes import REGION_VOTES_SQL, sum_region_votes
from ballotmill.sources.tables import Source, read_results, read_summaries


def seat_allocation(
    spark: SparkSession, source: Source, *, seats: int = 200, threshold_percent: int = 5
) -> DataFrame:
    """Allocate each election's seats to regions, then each region's seats to parties.

    Only parties with at least ``threshold_percent`` of the national vote qualify. Votes from an unknown
    region count toward the threshold but are excluded from the allocation.
    """
    party_total, national_total = (
        F.sum("hlasy").over(Window.partitionBy(keys))
        for keys in (["year", "strana_id"], ["year"])
    )
    qualified_votes = materialize(
        sum_region_votes(read_results(spark, source), read_summaries(spark, source))
        .withColumn(
            "qualifies", 100 * party_total >= threshold_percent * national_total
        )
        .filter(
            F.col("qualifies") & F.col("kraj_id").isNotNull() & (F.col("hlasy") > 0)
        )
    )
    region_key = ["year", "kraj_id"]
    region_totals = qualified_votes.groupBy(region_key).agg(
        F.sum("hlasy").alias("hlasy"), F.lit(seats).alias("at_stake")
    )
    region_seats = allocate_seats_by_highest_averages(
        region_totals, ["year"], "kraj_id"
    ).select(*region_key, F.col("seats").alias("at_stake"))
    return allocate_seats_by_highest_averages(
        qualified_votes.join(region_seats, region_key), region_key, "strana_id"
    )


def allocate_seats_by_highest_averages(
    vote_totals: DataFrame, group_keys: Sequence[str], recipient_col: str
) -> DataFrame:
    """Allocate each group's ``at_stake`` seats by positive ``hlasy``, returning one row per recipient of ``seats``.

    Quotients are compared exactly, with ties broken by lowest ``recipient_col``. Two distinct fractions
    with divisors up to s differ by at least 1/s^2, so their fractional parts keep their order when
    scaled by s^2 and truncated to integers.
    """
    votes = F.col("hlasy")
    divisor = F.col("divisor")
    n_seats = F.col("at_stake")
    integer_part = integer_divide(votes, divisor)
    scaled_fraction = integer_divide(votes % divisor * n_seats * n_seats, divisor)
    quotient_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(
            integer_part.desc(), scaled_fraction.desc(), recipient_col
        )
    )
    return (
        vote_totals.withColumn("divisor", F.explode(F.sequence(F.lit(1), n_seats)))
        .withColumn("turn", quotient_rank)
        .filter(F.col("turn") <= n_seats)
        .groupBy(*group_keys, recipient_col, "hlasy")
        .agg(F.count("*").cast("int").alias("seats"))
    )


SEAT_ALLOCATION_SQL = f"""
WITH qualified AS (
    SELECT * FROM ({REGION_VOTES_SQL})
    QUALIFY 20 * sum(hlasy) OVER (PARTITION BY year, strana_id) >= sum(hlasy) OVER (PARTITION BY year)
            AND kraj_id IS NOT NULL AND hlasy > 0
), divisors AS (SELECT unnest(generate_series(1, 200)) AS divisor), region_wins AS (
    SELECT year, kraj_id FROM (SELECT year, kraj_id, sum(hlasy) AS hlasy FROM qualified GROUP BY ALL), divisors
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY hlasy / divisor DESC, kraj_id) <= 200
), party_wins AS (
    SELECT year, kraj_id, strana_id, hlasy
    FROM qualified
    JOIN (SELECT year, kraj_id, count(*) AS at_stake FROM region_wins GROUP BY ALL) USING (year, kraj_id), divisors
    QUALIFY row_number() OVER (PARTITION BY year, kraj_id ORDER BY hlasy / divisor DESC, strana_id) <= at_stake
)
SELECT *, count(*)::INTEGER AS seats FROM party_wins GROUP BY ALL
"""
