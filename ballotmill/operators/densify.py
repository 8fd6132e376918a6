"""Densify sparse results, so that every location has a row for every party of its year.

The full location-by-party grid is generated in the last step and is never shuffled: each location's
existing rows are first aggregated into one array or map, bounded by the size of the year's party list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.operators.joins import join_low_cardinality, join_skewed


def distinct_parties_by_year(observed: DataFrame, party_col: str) -> DataFrame:
    """Return the distinct non-null values of ``party_col`` for each year."""
    return observed.select("year", party_col).dropna().distinct()


def collect_party_sets(
    observed: DataFrame, keys: Sequence[str], party_col: str
) -> DataFrame:
    """Collect a sorted array of distinct ``parties`` per key, empty if ``party_col`` is always null for that key."""
    return observed.groupBy(*keys).agg(
        F.sort_array(F.collect_set(party_col)).alias("parties")
    )


def party_votes_map() -> Column:
    """Aggregate rows into a map from non-null ``strana_id`` to ``hlasy``. Expects one row per party."""
    return F.map_from_entries(
        F.collect_list(
            F.when(F.col("strana_id").isNotNull(), F.struct("strana_id", "hlasy"))
        )
    )


def find_missing_pairs(
    locations: DataFrame, observed: DataFrame, keys: Sequence[str], party_col: str
) -> DataFrame:
    """Pair each row of ``locations`` with every party that is observed in its year but not for its ``keys``."""
    joined = join_skewed(
        locations,
        collect_party_sets(observed, keys, party_col),
        keys,
        locations.columns,
        "left",
    )
    grid = join_low_cardinality(
        joined,
        distinct_parties_by_year(observed, party_col),
        ["year"],
        locations.columns,
    )
    return grid.filter(
        F.isnull("parties") | ~F.array_contains("parties", F.col(party_col))
    ).drop("parties")


def densify_votes(
    vote_totals: DataFrame, parties: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and party of its year, filling missing ``hlasy`` with 0 and setting ``is_filled``.

    ``vote_totals`` must have at most one row per key and ``strana_id``. A row with a null ``strana_id``
    contributes its key but no votes.
    """
    vote_maps = vote_totals.groupBy(*keys).agg(party_votes_map().alias("tally"))
    votes = F.try_element_at("tally", F.col("strana_id"))
    return join_low_cardinality(vote_maps, parties, ["year"], keys).select(
        *keys,
        "strana_id",
        F.coalesce(votes, F.lit(0)).alias("hlasy"),
        votes.isNull().alias("is_filled")
    )
