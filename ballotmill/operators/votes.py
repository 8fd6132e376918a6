"""Validation and aggregation of the vote rows used by the analyses.

A result row is valid if it has a municipality ID, a party ID and a parsable non-negative vote count.
Duplicate rows and corrections are additive. Rows are aggregated before any join so that the capital,
with its many precincts, does not become a skewed join key.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_KEY, PRECINCT_KEY, YEARS
from ballotmill.functions.numbers import to_count
from ballotmill.operators.places import PLACES_SQL, get_municipality_places
from ballotmill.sources.tables import RESULTS_SQL


def with_vote_counts(results: DataFrame) -> DataFrame:
    """Return rows with a municipality and a party, with ``hlasy`` parsed as a count or null if invalid.

    Sums ignore nulls, so each string is parsed once; filtering the rows first would parse it twice.
    """
    keyed_results = results.filter(
        F.col("obec_id").isNotNull() & F.col("strana_id").isNotNull()
    )
    return keyed_results.withColumn("hlasy", to_count(F.col("hlasy")))


def get_valid_vote_rows(results: DataFrame) -> DataFrame:
    """Return the valid result rows, with ``hlasy`` parsed as a count."""
    return with_vote_counts(results).filter(F.col("hlasy").isNotNull())


def sum_votes(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``hlasy`` by ``keys`` and party, omitting groups with no valid rows."""
    totals = (
        with_vote_counts(results)
        .groupBy(*keys, "strana_id")
        .agg(F.sum("hlasy").alias("hlasy"))
    )
    return totals.filter(F.col("hlasy").isNotNull())


def sum_municipality_votes(results: DataFrame) -> DataFrame:
    """Sum ``hlasy`` by year, municipality and party."""
    return sum_votes(results, MUNICIPALITY_KEY)


def filter_precinct_rows(results: DataFrame) -> DataFrame:
    """Return the result rows with a non-null precinct."""
    return results.filter(F.col("okrsek").isNotNull())


def sum_precinct_votes(results: DataFrame) -> DataFrame:
    """Sum ``hlasy`` by year, precinct and party."""
    return sum_votes(filter_precinct_rows(results), PRECINCT_KEY)


def get_votes_with_places(results: DataFrame, summaries: DataFrame) -> DataFrame:
    """Enrich municipality votes with that year's name, district and region, or null where unknown."""
    return sum_municipality_votes(results).join(
        get_municipality_places(summaries), list(MUNICIPALITY_KEY), "left"
    )


def sum_region_votes(results: DataFrame, summaries: DataFrame) -> DataFrame:
    """Sum ``hlasy`` by year, region and party. Municipalities with an unknown region are grouped under null."""
    return (
        get_votes_with_places(results, summaries)
        .groupBy("year", "kraj_id", "strana_id")
        .agg(F.sum("hlasy").alias("hlasy"))
    )


def pivot_votes_by_year(
    votes: DataFrame, keys: Sequence[str], years: Iterable[int] = YEARS
) -> DataFrame:
    """Pivot vote totals by ``keys`` into one ``hlasy_<year>`` column per year, null for years without rows."""
    return votes.groupBy(*keys).agg(
        *(
            F.sum(F.when(F.col("year") == year, F.col("hlasy"))).alias(f"hlasy_{year}")
            for year in years
        )
    )


VOTE_COUNT_SQL = """
TRY_CAST(regexp_extract(replace(replace(hlasy, ' ', ''), chr(160), ''), '^[0-9]{1,9}$') AS BIGINT)
"""

VALID_VOTE_ROWS_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({VOTE_COUNT_SQL} AS hlasy) FROM ({RESULTS_SQL}))
WHERE obec_id IS NOT NULL AND strana_id IS NOT NULL AND hlasy IS NOT NULL
"""

MUNICIPALITY_VOTES_SQL = f"""
SELECT year, obec_id, strana_id, sum(hlasy)::BIGINT AS hlasy FROM ({VALID_VOTE_ROWS_SQL}) GROUP BY ALL
"""

MUNICIPALITY_SHARES_SQL = f"""
SELECT *, hlasy / total AS share
FROM (SELECT *, (sum(hlasy) OVER (PARTITION BY year, obec_id))::BIGINT AS total FROM ({MUNICIPALITY_VOTES_SQL}))
WHERE total > 0
"""

VOTES_WITH_PLACES_SQL = f"SELECT * FROM ({MUNICIPALITY_VOTES_SQL}) LEFT JOIN ({PLACES_SQL}) USING (year, obec_id)"

REGION_VOTES_SQL = f"""
SELECT year, kraj_id, strana_id, sum(hlasy)::BIGINT AS hlasy FROM ({VOTES_WITH_PLACES_SQL}) GROUP BY ALL
"""
