"""Project the final election result from a partial count."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR, PREVIOUS_YEAR
from ballotmill.functions.numbers import share_of_group_total
from ballotmill.operators.moments import compute_moments_by_label
from ballotmill.operators.profiles import (
    PartyIndex,
    build_party_indexes,
    build_profiles_by_year,
)
from ballotmill.operators.regression import fit_ridge
from ballotmill.operators.votes import get_valid_vote_rows, filter_precinct_rows
from ballotmill.sources.tables import Source, read_results, create_small_table

EARLY_REPORT_CUTOFF = datetime(2021, 11, 6, 15, 30, tzinfo=UTC)

_REPORTED, _EVERYWHERE = 0, 1


def count_night_projection(
    spark: SparkSession, source: Source, *, until: datetime = EARLY_REPORT_CUTOFF
) -> DataFrame:
    """Project the final shares from the rows reported up to ``until``.

    Villages report first, so early shares are biased. A regression from previous to latest shares
    is fitted on the reported precincts and applied to the previous national result. Rows after the
    cutoff are used only to compute ``final_share`` for comparison. On a very long ballot, the smallest
    parties are projected as one group, which is then split in proportion to their early votes.
    """
    results = filter_precinct_rows(
        read_results(spark, source, [PREVIOUS_YEAR, LATEST_YEAR])
    )
    is_latest = F.col("year") == LATEST_YEAR
    is_early = F.col("reported_at") <= F.lit(until)
    available_results = results.filter(~is_latest | is_early)
    party_indexes = build_party_indexes(available_results, [PREVIOUS_YEAR, LATEST_YEAR])
    projected = create_small_table(
        spark,
        enumerate(_project_shares(available_results, party_indexes)),
        "slot int, projected double",
    )
    return (
        get_valid_vote_rows(results.filter(is_latest))
        .groupBy("year", "strana_id")
        .agg(
            F.sum(F.when(is_early, F.col("hlasy"))).alias("early"),
            F.sum("hlasy").alias("final"),
        )
        .withColumns(
            {
                "early_share": share_of_group_total("early", "year"),
                "final_share": share_of_group_total("final", "year"),
            }
        )
        .filter(F.col("early") > 0)
        .withColumn("slot", party_indexes[LATEST_YEAR].slot(F.col("strana_id")))
        .join(projected, "slot", "left")
        .withColumn(
            "projected_share",
            F.coalesce(
                F.col("projected") * share_of_group_total("early", "slot"),
                "early_share",
            ),
        )
        .select("strana_id", "early_share", "final_share", "projected_share")
    )


def _project_shares(
    available_results: DataFrame, party_indexes: dict[int, PartyIndex]
) -> list[float]:
    """Return the projected share per latest party slot, or an empty list if no reported precinct has a previous result."""
    previous_total = F.col(f"total_{PREVIOUS_YEAR}")
    reported_total = F.col(f"total_{LATEST_YEAR}")
    previous_shares, reported_shares = (
        party_index.fold(F.col(f"shares_{year}"))
        for year, party_index in sorted(party_indexes.items())
    )

    # Downweight totals far from the previous election's, as they indicate a partial or duplicated report.
    sample_weight = (
        F.least(previous_total, reported_total)
        * (
            F.least(previous_total, reported_total)
            / F.greatest(previous_total, reported_total)
        )
        ** 2
    )
    role_structs = F.array(
        _build_role_struct(
            _REPORTED, F.concat(previous_shares, reported_shares), sample_weight
        ),
        _build_role_struct(_EVERYWHERE, previous_shares, previous_total),
    )
    precincts = build_profiles_by_year(
        available_results, [PREVIOUS_YEAR, LATEST_YEAR], ["obec_id", "okrsek"], "left"
    )
    moments = compute_moments_by_label(
        precincts.select(F.inline(role_structs)).dropna(),
        F.col("role"),
        F.col("vector"),
        F.col("weight"),
    )
    if _REPORTED not in moments:
        return []
    shares = (
        fit_ridge(moments[_REPORTED], len(party_indexes[LATEST_YEAR]))
        .predict(moments[_EVERYWHERE].mean)
        .clip(min=0)
    )
    return list(shares / shares.sum())


def _build_role_struct(role: int, vector: Column, weight: Column) -> Column:
    return F.struct(
        F.lit(role).alias("role"),
        vector.alias("vector"),
        weight.cast("double").alias("weight"),
    )
