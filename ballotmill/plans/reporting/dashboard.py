"""Dashboard tables: a star schema, a dense vote matrix and votes pivoted by year."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_KEY
from ballotmill.operators.densify import densify_votes, distinct_parties_by_year
from ballotmill.operators.joins import broadcast_if_short
from ballotmill.operators.places import (
    PARTY_NAMES_SQL,
    get_municipality_places,
    get_party_names,
    get_region_names,
)
from ballotmill.operators.reuse import materialize
from ballotmill.operators.votes import (
    MUNICIPALITY_VOTES_SQL,
    VOTES_WITH_PLACES_SQL,
    get_valid_vote_rows,
    sum_municipality_votes,
    get_votes_with_places,
    pivot_votes_by_year,
)
from ballotmill.session import run_concurrently
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import overwrite
from ballotmill.sources.tables import (
    SUMMARIES_SQL,
    Source,
    read_parties,
    read_regions,
    read_results,
    read_summaries,
    create_small_table,
    union_by_name,
)

DIMENSION_KEYS = {
    "dim_municipality": list(MUNICIPALITY_KEY),
    "dim_party": ["strana_id"],
    "dim_region": ["kraj_id"],
}


class StarSchemaIntegrityError(ValueError):
    """Raised when a dimension is missing a fact table key or contains a duplicate key."""


def dashboard_star_export(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Publish ``fact_votes`` and three dimensions that join to it without dropping or duplicating rows.

    A key that occurs only in the facts gets a dimension row with a null name, and ``dim_region`` has
    a row with a null code for unknown regions. Validates the written tables and returns the facts
    joined to the dimensions.
    """
    folder = resolve_output_folder(spark, out, "dashboard_star_export")
    summaries = read_summaries(spark, source)
    votes = get_votes_with_places(read_results(spark, source), summaries).select(
        *MUNICIPALITY_KEY, "strana_id", "kraj_id", "hlasy"
    )
    facts = overwrite(votes, f"{folder}/fact_votes", partition_by=["year"])

    dimensions = _build_dimensions(
        facts, summaries, read_parties(spark, source), read_regions(spark, source)
    )
    write_tasks = [
        partial(overwrite, df, f"{folder}/{name}") for name, df in dimensions.items()
    ]
    written_dims = dict(zip(dimensions, run_concurrently(spark, *write_tasks)))
    validate_star_schema(facts, written_dims)

    for name, join_keys in DIMENSION_KEYS.items():
        attributes = [
            column
            for column in written_dims[name].columns
            if column not in facts.columns
        ]
        facts = facts.join(
            broadcast_if_short(written_dims[name]).select(*join_keys, *attributes),
            join_keys,
            "left",
        )
    return facts.select(
        *MUNICIPALITY_KEY,
        "strana_id",
        "hlasy",
        "party_name",
        "obec_nazev",
        "kraj_id",
        "kraj_nazev",
    )


def validate_star_schema(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise ``StarSchemaIntegrityError`` unless every fact or dimension key has exactly one dimension row."""

    def find_invalid_keys(name: str) -> DataFrame:
        join_keys = DIMENSION_KEYS[name]
        all_keys = facts.select(*join_keys, F.lit(0).alias("n")).union(
            dimensions[name].select(*join_keys, F.lit(1))
        )
        invalid_keys = (
            all_keys.groupBy(join_keys)
            .agg(F.sum("n").alias("n_rows"))
            .filter(F.col("n_rows") != 1)
        )
        return invalid_keys.select(
            F.lit(name).alias("dimension"),
            F.to_json(F.struct(join_keys)).alias("key"),
            "n_rows",
        )

    if (
        violation := union_by_name(map(find_invalid_keys, dimensions))
        .orderBy("dimension", "key")
        .first()
    ):
        raise StarSchemaIntegrityError(
            f"{violation.dimension} has {violation.n_rows} rows for {violation.key}"
        )


def dense_vote_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return a row for every municipality and party in each year, flagging zero-filled rows.

    A municipality that is in the summary but has no results gets only zero-filled rows.
    """
    vote_totals = materialize(sum_municipality_votes(read_results(spark, source)))
    municipalities = read_summaries(spark, source).select(*MUNICIPALITY_KEY).dropna()
    return densify_votes(
        union_by_name([vote_totals, municipalities]),
        distinct_parties_by_year(vote_totals, "strana_id"),
        MUNICIPALITY_KEY,
    )


def votes_wide_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot votes by year for each municipality and party. Null means no rows, as opposed to 0 votes."""
    return pivot_votes_by_year(
        get_valid_vote_rows(read_results(spark, source)), ["obec_id", "strana_id"]
    )


def _build_dimensions(
    facts: DataFrame, summaries: DataFrame, parties: DataFrame, regions: DataFrame
) -> dict[str, DataFrame]:
    def with_fact_keys(df: DataFrame, dimension: str) -> DataFrame:
        return union_by_name([df, facts.select(DIMENSION_KEYS[dimension]).distinct()])

    unknown_region = create_small_table(facts.sparkSession, [(None,)], "kraj_id string")
    return {
        "dim_municipality": get_municipality_places(
            with_fact_keys(summaries, "dim_municipality")
        ),
        "dim_party": get_party_names(with_fact_keys(parties, "dim_party")),
        "dim_region": union_by_name(
            [get_region_names(with_fact_keys(regions, "dim_region")), unknown_region]
        ),
    }


STAR_JOIN_SQL = f"""
SELECT year, obec_id, strana_id, hlasy, party_name, obec_nazev, kraj_id, kraj_nazev
FROM ({VOTES_WITH_PLACES_SQL})
LEFT JOIN ({PARTY_NAMES_SQL}) USING (strana_id)
LEFT JOIN (SELECT upper(trim(kraj_id, ' ')) AS kraj_id, min(kraj_nazev) AS kraj_nazev FROM kraj_summary GROUP BY 1)
    USING (kraj_id)
"""

DENSE_VOTE_MATRIX_SQL = f"""
WITH votes AS ({MUNICIPALITY_VOTES_SQL})
SELECT year, obec_id, strana_id, coalesce(votes.hlasy, 0) AS hlasy, votes.hlasy IS NULL AS is_filled
FROM (SELECT year, obec_id FROM votes UNION SELECT year, obec_id FROM ({SUMMARIES_SQL}) WHERE obec_id IS NOT NULL)
JOIN (SELECT DISTINCT year, strana_id FROM votes) USING (year)
LEFT JOIN votes USING (year, obec_id, strana_id)
"""

VOTES_WIDE_BY_YEAR_SQL = f"""
SELECT obec_id, strana_id,
       min(hlasy) FILTER (year = 2013) AS hlasy_2013,
       min(hlasy) FILTER (year = 2017) AS hlasy_2017,
       min(hlasy) FILTER (year = 2021) AS hlasy_2021
FROM ({MUNICIPALITY_VOTES_SQL}) GROUP BY ALL
"""
