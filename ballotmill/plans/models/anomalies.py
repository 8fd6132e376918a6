"""Detect precincts whose results deviate from their history and neighbouring precincts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR, YEARS
from ballotmill.functions.vectors import as_shares, id_array, vector_argmax, vector_sum
from ballotmill.operators.joins import join_skewed
from ballotmill.operators.ordering import position, with_window_columns
from ballotmill.operators.places import get_municipality_places
from ballotmill.operators.profiles import (
    PartyIndex,
    build_party_indexes,
    history_features,
    build_profiles,
    build_profiles_by_year,
    reliability_weight,
    size_feature,
    build_full_party_index,
)
from ballotmill.operators.regression import predict_sparse_out_of_fold
from ballotmill.operators.reuse import materialize
from ballotmill.operators.votes import filter_precinct_rows
from ballotmill.sources.tables import Source, read_results, read_summaries

_PRECINCT_KEYS = ["obec_id", "okrsek"]

# Weight of the district prior, in pseudo-votes, when smoothing a municipality's vote shares.
_DISTRICT_PRIOR_VOTES = 200


def precinct_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the latest election's precincts by deviation from their expected result.

    Expected shares are predicted out of fold from the precinct's earlier results and the votes in the
    rest of its municipality and district. ``score`` is the squared Hellinger distance from the prediction,
    normalised by the typical value for a precinct of that size, so about 1 is normal. ``strana_id`` is the
    party that deviates most from its expected share, and the first to review manually.
    """
    results = filter_precinct_rows(read_results(spark, source))
    party_index = build_full_party_index(results, LATEST_YEAR)
    districts = get_municipality_places(
        read_summaries(spark, source, [LATEST_YEAR])
    ).select("obec_id", "okres_id")
    residuals = materialize(
        _compute_residual_scores(
            _with_expected_shares(results, districts, party_index), party_index
        )
    )
    scored = residuals.withColumn(
        "score",
        F.zeroifnull(
            F.try_divide("misfit", _estimate_expected_residual_score(residuals))
        ),
    ).drop("misfit")
    return with_window_columns(
        scored, [], [-F.col("score"), *_PRECINCT_KEYS], position=position()
    )


def _with_expected_shares(
    results: DataFrame, districts: DataFrame, party_index: PartyIndex
) -> DataFrame:
    """Return each precinct's ``total`` and its observed (``targets``) and ``expected`` shares in ``party_index`` order."""
    party_indexes = build_party_indexes(results, YEARS)
    latest_index = party_indexes[LATEST_YEAR]
    earlier_years = YEARS[:-1]
    total = F.col("total")
    precincts = build_profiles(results, LATEST_YEAR, _PRECINCT_KEYS).withColumnRenamed(
        "shares", "targets"
    )
    precincts = materialize(
        precincts.withColumn("folded", latest_index.fold(F.col("targets")))
    )
    votes = F.transform("folded", lambda share: F.rint(share * total))
    precincts = _with_neighbour_shares(
        precincts.withColumn("votes", votes), districts, len(latest_index)
    )
    history = build_profiles_by_year(results, earlier_years, _PRECINCT_KEYS, "full")
    features = F.concat(
        history_features(earlier_years, party_indexes),
        "neighbours",
        F.array(size_feature(total)),
    )
    examples = precincts.join(history, _PRECINCT_KEYS, "left").select(
        *_PRECINCT_KEYS, total, features.alias("features"), "targets"
    )
    predictions = predict_sparse_out_of_fold(
        materialize(examples),
        _PRECINCT_KEYS,
        party_index.named,
        reliability_weight(total),
    )
    return predictions.withColumns(
        {
            "targets": party_index.fold(F.col("targets")),
            "expected": as_shares(F.col("prediction")),
        }
    )


def _compute_residual_scores(
    precincts: DataFrame, party_index: PartyIndex
) -> DataFrame:
    """Compute each precinct's residual score (``misfit``) and find the party that contributes most to it."""
    squared_residuals = F.zip_with(
        "targets",
        "expected",
        lambda observed, expected: (F.sqrt(observed) - F.sqrt(expected)) ** 2,
    )
    return (
        precincts.withColumn("gaps", squared_residuals)
        .withColumn("party_no", vector_argmax(F.col("gaps")))
        .select(
            *_PRECINCT_KEYS,
            F.col("total").alias("hlasy"),
            F.get(id_array(party_index.named), "party_no").alias("strana_id"),
            F.get("targets", "party_no").alias("observed_share"),
            F.get("expected", "party_no").alias("expected_share"),
            vector_sum(F.col("gaps")).alias("misfit"),
        )
    )


def _with_neighbour_shares(
    precincts: DataFrame, districts: DataFrame, n_parties: int
) -> DataFrame:
    """Add ``neighbours``: vote shares in the rest of the municipality, smoothed towards the rest of the district."""

    def sum_votes_by(df: DataFrame, key: str) -> DataFrame:
        votes = F.array(
            [F.sum(F.get("votes", slot)) for slot in range(n_parties)]
        ).cast("array<double>")
        return df.groupBy(key).agg(votes.alias("votes"))

    municipality_totals = materialize(
        sum_votes_by(precincts, "obec_id").join(districts, "obec_id", "left")
    )
    district_totals = sum_votes_by(municipality_totals, "okres_id").withColumnRenamed(
        "votes", "district_votes"
    )
    prior_shares = as_shares(
        F.zip_with(
            "district_votes",
            "votes",
            lambda district, municipality: district - municipality,
        )
    )
    smoothed_totals = join_skewed(
        municipality_totals, district_totals, ["okres_id"], ["obec_id"]
    ).select(
        "obec_id",
        F.zip_with(
            "votes",
            prior_shares,
            lambda votes, share: votes + _DISTRICT_PRIOR_VOTES * share,
        ).alias("around"),
    )
    neighbour_shares = as_shares(
        F.zip_with("around", "votes", lambda smoothed, precinct: smoothed - precinct)
    )
    return join_skewed(precincts, smoothed_totals, ["obec_id"], ["okrsek"]).withColumn(
        "neighbours", neighbour_shares
    )


def _estimate_expected_residual_score(residuals: DataFrame) -> Column:
    """Fit the expected residual score as a power law of precinct size, since small precincts are noisier."""
    log_size = F.log("hlasy")
    log_residual = F.log("misfit")
    slope, mean_log_size, mean_log_residual = (
        residuals.filter(F.col("misfit") > 0)
        .agg(F.regr_slope(log_residual, log_size), F.avg(log_size), F.avg(log_residual))
        .fillna(0)
        .first()
    )
    return F.exp(mean_log_residual + slope * (log_size - mean_log_size))
