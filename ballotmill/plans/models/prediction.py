"""Predict each municipality's latest election results from earlier elections.

All predictions are out of fold: the model is never trained on the outcome of the municipality it
predicts. The metrics these jobs write alongside their baselines are therefore held-out metrics.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR, PREVIOUS_YEAR, YEARS
from ballotmill.functions.vectors import as_shares, id_array
from ballotmill.operators.joins import broadcast_if_short, join_low_cardinality
from ballotmill.operators.places import get_municipality_turnout
from ballotmill.operators.profiles import (
    build_party_indexes,
    history_features,
    leading_party,
    build_profiles_by_year,
    reliability_weight,
    size_feature,
    build_full_party_index,
)
from ballotmill.operators.regression import (
    SparseTargetModel,
    predict_out_of_fold,
    predict_sparse_out_of_fold,
)
from ballotmill.operators.reuse import materialize
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import overwrite
from ballotmill.sources.tables import (
    Source,
    read_results,
    read_summaries,
    create_small_table,
)

_EARLIER_YEARS = YEARS[:-1]

# Scale factor at which the logistic function best approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702


def turnout_prediction(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Predict each municipality's latest turnout from its two earlier turnouts and its size.

    Writes the mean absolute error to ``turnout_prediction_error``, along with that of two baselines:
    the previous turnout and the mean turnout.
    """
    previous = F.col(f"turnout_{PREVIOUS_YEAR}")
    actual = F.col(f"turnout_{LATEST_YEAR}")
    history = (
        get_municipality_turnout(read_summaries(spark, source))
        .groupBy("obec_id")
        .agg(
            *(
                F.max(F.when(F.col("year") == year, F.col("turnout"))).alias(
                    f"turnout_{year}"
                )
                for year in YEARS
            ),
            F.max(F.when(F.col("year") == PREVIOUS_YEAR, F.col("volici"))).alias(
                "volici"
            ),
        )
        .filter(previous.isNotNull() & actual.isNotNull())
    )
    earliest = F.coalesce(f"turnout_{YEARS[0]}", previous)
    size = size_feature(F.col("volici"))
    is_new = F.isnull(f"turnout_{YEARS[0]}").cast("double")
    features = F.array(
        previous,
        earliest,
        is_new,
        size,
        previous * size,
        earliest * size,
        F.abs(previous - earliest),
    )
    examples = materialize(
        history.withColumns(
            {"features": features, "targets": F.array(actual - previous)}
        )
    )
    predicted = F.greatest(
        F.least(previous + F.get("prediction", 0), F.lit(1.0)), F.lit(0.0)
    )
    predictions = materialize(
        predict_out_of_fold(examples, ["obec_id"], 1).select(
            "obec_id", previous, actual, predicted.alias("predicted")
        )
    )

    errors = predictions.withColumn(
        "mean", predictions.agg(F.avg(actual)).scalar()
    ).agg(
        F.count("*").alias("n_municipalities"),
        F.avg(F.abs(actual - F.col("predicted"))).alias("model_error"),
        F.avg(F.abs(actual - previous)).alias("previous_turnout_error"),
        F.avg(F.abs(actual - F.col("mean"))).alias("mean_turnout_error"),
    )
    overwrite(
        errors,
        f"{resolve_output_folder(spark, out, 'turnout_prediction')}/turnout_prediction_error",
    )
    return predictions


def winner_prediction(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Predict each municipality's latest winner as the party with the largest predicted share.

    ``confidence`` is the probability that this party wins, given the model's error variance.
    Writes the model and majority-class baseline accuracies to ``winner_prediction_accuracy``.
    """
    results = read_results(spark, source)
    party_ids = build_full_party_index(results, LATEST_YEAR).named
    examples = _build_share_examples(results).dropna(subset="targets")
    predictions = materialize(
        predict_sparse_out_of_fold(
            examples,
            ["obec_id"],
            party_ids,
            F.col("weight"),
            _predict_leader_and_confidence,
        ).select(
            "obec_id",
            leading_party(F.col("targets")).alias("winner_id"),
            F.get(id_array(party_ids), F.get("prediction", 0).cast("int")).alias(
                "predicted_id"
            ),
            F.get("prediction", 1).alias("confidence"),
        )
    )
    accuracy = (
        predictions.groupBy("winner_id")
        .agg(
            F.count("*").alias("n_won"),
            F.count_if(F.col("predicted_id") == F.col("winner_id")).alias("n_right"),
        )
        .agg(
            F.sum("n_won").alias("n_municipalities"),
            (F.sum("n_right") / F.sum("n_won")).alias("model_accuracy"),
            (F.max("n_won") / F.sum("n_won")).alias("commonest_winner_accuracy"),
        )
    )
    overwrite(
        accuracy,
        f"{resolve_output_folder(spark, out, 'winner_prediction')}/winner_prediction_accuracy",
    )
    return predictions


def missing_share_imputation(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Impute the latest party shares for every municipality that voted in the previous election.

    Where results are missing, ``observed_share`` is null and ``imputed_share`` is a better fill value
    than zero. Writes the mean squared error on the observed shares to ``imputation_error``, along with
    that of a per-party mean imputation baseline.
    """
    results = read_results(spark, source)
    party_ids = build_full_party_index(results, LATEST_YEAR).named
    party_slots = [
        (LATEST_YEAR, party_id, slot) for slot, party_id in enumerate(party_ids)
    ]
    party_slots = broadcast_if_short(
        create_small_table(spark, party_slots, "year int, strana_id bigint, slot int")
    )
    imputed = predict_sparse_out_of_fold(
        _build_share_examples(results), ["obec_id"], party_ids, F.col("weight")
    ).select(
        F.lit(LATEST_YEAR).alias("year"),
        "obec_id",
        F.map_from_entries("targets").alias("observed"),
        as_shares(F.col("prediction")).alias("imputed"),
    )
    observed_share = F.when(
        F.col("observed").isNotNull(),
        F.zeroifnull(F.try_element_at("observed", "strana_id")),
    )
    shares = join_low_cardinality(
        materialize(imputed), party_slots, ["year"], ["obec_id"]
    ).select(
        "obec_id",
        "strana_id",
        observed_share.alias("observed_share"),
        F.get("imputed", "slot").alias("imputed_share"),
    )
    errors = (
        shares.dropna(subset="observed_share")
        .groupBy("strana_id")
        .agg(
            F.count("*").alias("n"),
            F.avg((F.col("imputed_share") - F.col("observed_share")) ** 2).alias(
                "model"
            ),
            F.var_pop("observed_share").alias("baseline"),
        )
        .agg(
            F.max("n").alias("n_municipalities"),
            F.avg("model").alias("model_error"),
            F.avg("baseline").alias("mean_share_error"),
        )
    )
    overwrite(
        errors,
        f"{resolve_output_folder(spark, out, 'missing_share_imputation')}/imputation_error",
    )
    return shares


def _build_share_examples(results: DataFrame) -> DataFrame:
    """Build one example per municipality: historical ``features``, latest shares as ``targets``, and a ``weight``."""
    party_indexes = build_party_indexes(
        results.filter(F.col("year") != LATEST_YEAR), _EARLIER_YEARS
    )
    years = [PREVIOUS_YEAR, *(year for year in YEARS if year != PREVIOUS_YEAR)]
    previous_total = F.col(f"total_{PREVIOUS_YEAR}")
    examples = build_profiles_by_year(results, years, ["obec_id"], "left").select(
        "obec_id",
        F.array_append(
            history_features(_EARLIER_YEARS, party_indexes),
            size_feature(previous_total),
        ).alias("features"),
        F.col(f"shares_{LATEST_YEAR}").alias("targets"),
        reliability_weight(F.least(previous_total, f"total_{LATEST_YEAR}")).alias(
            "weight"
        ),
    )
    return materialize(examples)


def _predict_leader_and_confidence(
    model: SparseTargetModel, features: np.ndarray
) -> np.ndarray:
    shares = model.predict(features)
    leader = shares.argmax(axis=1)
    z_scores = (shares.max(axis=1, keepdims=True) - shares) / np.sqrt(
        model.difference_variances(leader).clip(min=1e-12)
    )
    return np.column_stack(
        [leader, 1 / np.exp(-_LOGISTIC_SLOPE * z_scores).sum(axis=1)]
    )
