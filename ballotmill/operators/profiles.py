"""Vote profiles: an area's vote shares as a sparse vector keyed by party id.

Results may contain any number of parties. Jobs that need exact results use the sparse vectors directly. Models can
choose their features, so they use fixed-length dense vectors defined by a ``PartyIndex``. Only
``build_full_party_index`` guarantees a separate position for every party.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.functions.vectors import id_array, vector_argmax, vector_sum
from ballotmill.operators.ranking import get_top_n_per_group
from ballotmill.operators.votes import sum_votes

MAX_NAMED_PARTIES = 64

_HALF_WEIGHT_VOTES = 100


@dataclass(frozen=True)
class PartyIndex:
    """Feature vector layout: one position per ``named`` party in id order, then an optional "other" bucket."""

    named: list[int]
    has_others: bool

    def __len__(self) -> int:
        return len(self.named) + self.has_others

    def slot(self, party_id: Column) -> Column:
        """Return the party's 0-based index in the feature vector."""
        named_index = F.nullifzero(F.array_position(id_array(self.named), party_id)) - 1
        return F.coalesce(named_index, F.lit(len(self.named))).cast("int")

    def others(self, profile: Column) -> Column:
        """Return the profile entries that belong to the "other" bucket."""
        return F.filter(
            profile, lambda entry: ~F.array_contains(id_array(self.named), entry["key"])
        )

    def fold(self, profile: Column) -> Column:
        """Convert a sparse profile to a dense vector, or null if the profile is null."""

        def get_named_shares(share_map: Column) -> Column:
            return F.transform(
                id_array(self.named),
                lambda party_id: F.zeroifnull(F.try_element_at(share_map, party_id)),
            )

        # Wrap the map in a single-element array so it is built once rather than once per party.
        named_shares = F.transform(
            F.array(F.map_from_entries(profile)), get_named_shares
        )[0]
        shares_with_others = F.array_append(
            named_shares, vector_sum(self.others(profile)["value"])
        )
        return F.when(
            profile.isNotNull(), shares_with_others if self.has_others else named_shares
        )


def get_parties_with_votes(results: DataFrame) -> DataFrame:
    """Return ``year``, ``strana_id`` and ``hlasy`` for every party that received votes."""
    return sum_votes(results, ["year"]).filter(F.col("hlasy") > 0)


def build_party_indexes(
    results: DataFrame, years: Sequence[int], max_named_parties: int = MAX_NAMED_PARTIES
) -> dict[int, PartyIndex]:
    """Build a ``PartyIndex`` per year from the top ``max_named_parties`` parties by vote count."""
    rows = get_top_n_per_group(
        get_parties_with_votes(results),
        ["year"],
        [F.desc("hlasy"), "strana_id"],
        max_named_parties + 1,
    ).collect()
    rows.sort(key=lambda row: row.position)
    top_parties_by_year = {
        year: [row.strana_id for row in rows if row.year == year] for year in years
    }
    return {
        year: PartyIndex(sorted(ids[:max_named_parties]), len(ids) > max_named_parties)
        for year, ids in top_parties_by_year.items()
    }


def build_full_party_index(results: DataFrame, year: int) -> PartyIndex:
    """Build a ``PartyIndex`` of every party that received votes in ``year``."""
    parties = (
        get_parties_with_votes(results.filter(F.col("year") == year))
        .select("strana_id")
        .toArrow()
    )
    return PartyIndex(sorted(parties["strana_id"].to_pylist()), has_others=False)


def build_profiles(results: DataFrame, year: int, keys: Sequence[str]) -> DataFrame:
    """Compute the vote ``total`` and a sparse vector of party ``shares`` for each key with votes in ``year``."""

    def to_share_entry(votes: Column) -> Column:
        return F.struct(
            votes["strana_id"].alias("key"),
            (votes["hlasy"] / F.col("total")).alias("value"),
        )

    return (
        sum_votes(results.filter(F.col("year") == year), keys)
        .filter(F.col("hlasy") > 0)
        .groupBy(*keys)
        .agg(
            F.sum("hlasy").alias("total"),
            F.sort_array(F.collect_list(F.struct("strana_id", "hlasy"))).alias("votes"),
        )
        .select(*keys, "total", F.transform("votes", to_share_entry).alias("shares"))
    )


def build_profiles_by_year(
    results: DataFrame, years: Sequence[int], keys: Sequence[str], how: str
) -> DataFrame:
    """Build ``total_<year>`` and ``shares_<year>`` columns by joining the first year's profiles to the others.

    ``how`` is the join type. Each year's final aggregation groups by ``keys`` only, so the joins reuse that partitioning.
    """
    joined, *remaining_profiles = (
        build_profiles(results, year, keys).toDF(
            *keys, f"total_{year}", f"shares_{year}"
        )
        for year in years
    )
    for year_profiles in remaining_profiles:
        joined = joined.join(year_profiles, list(keys), how)
    return joined


def leading_party(profile: Column) -> Column:
    """Return the party with the largest share in a profile, breaking ties by the smallest id."""
    return F.get(profile["key"], vector_argmax(profile["value"]))


def history_features(
    years: Sequence[int], party_indexes: Mapping[int, PartyIndex]
) -> Column:
    """Concatenate each year's shares and a missing-value indicator. Years without votes are zero-filled."""
    feature_arrays = []
    for year in years:
        shares = F.col(f"shares_{year}")
        zeros = F.array_repeat(F.lit(0.0), len(party_indexes[year]))
        feature_arrays += [
            F.coalesce(party_indexes[year].fold(shares), zeros),
            F.array(shares.isNull().cast("double")),
        ]
    return F.concat(*feature_arrays)


def size_feature(total_votes: Column) -> Column:
    """Log-scale the vote total to roughly the range of a share, so one regularisation penalty suits both."""
    return F.log(total_votes) / 10


def reliability_weight(total_votes: Column) -> Column:
    """Return a weight from 0 to 1 that downweights noisy shares based on few votes."""
    return total_votes / (total_votes + _HALF_WEIGHT_VOTES)
