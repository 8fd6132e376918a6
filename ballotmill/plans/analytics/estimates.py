"""Estimates from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR, PRECINCT_KEY
from ballotmill.functions.numbers import share_of_group_total
from ballotmill.operators.ordering import group_size, position, with_window_columns
from ballotmill.operators.votes import (
    get_valid_vote_rows,
    filter_precinct_rows,
    sum_precinct_votes,
)
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import overwrite
from ballotmill.sources.tables import Source, read_results

# 2^15 registers give a standard error of 0.6% in 32 KB per sketch.
_SKETCH_BITS = 15

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_party_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct municipalities and precincts where each party received votes.

    The row with a null ``year`` holds the distinct counts across all elections. It is the union of
    the yearly HyperLogLog sketches, so the results are read only once.
    """
    sketch_inputs = {
        "n_municipalities": F.col("obec_id"),
        "n_precincts": F.when(
            F.col("okrsek").isNotNull(), F.xxhash64("obec_id", "okrsek")
        ),
    }
    return (
        get_valid_vote_rows(read_results(spark, source))
        .filter(F.col("hlasy") > 0)
        .groupBy("strana_id", "year")
        .agg(
            *(
                F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            )
        )
        .withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy("strana_id", "year")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            )
        )
    )


def approx_precinct_share_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate quantiles of each party's vote share across the precincts where it ran.

    Each quantile is an observed share with a rank error of at most ``n_precincts / accuracy``.
    """
    return (
        sum_precinct_votes(read_results(spark, source))
        .withColumn("share", share_of_group_total("hlasy", *PRECINCT_KEY))
        .dropna(subset="share")
        .groupBy("year", "strana_id")
        .agg(
            F.count("*").alias("n_precincts"),
            F.percentile_approx("share", list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def sampled_quick_count(
    spark: SparkSession,
    source: Source,
    *,
    year: int = LATEST_YEAR,
    one_in: int = 10,
    seed: int = 0,
    out: str | None = None,
) -> DataFrame:
    """Estimate national vote shares from a cluster sample of one in ``one_in`` precincts, rounded up.

    The sample takes the precincts with the smallest hash of their key and ``seed``, so it is
    deterministic regardless of row order or partitioning. It is written to ``sampled_precincts``.
    """
    results = filter_precinct_rows(read_results(spark, source, [year]))
    sampling_hash = F.xxhash64(F.lit(seed), "obec_id", "okrsek")
    precincts = get_valid_vote_rows(results).select(*PRECINCT_KEY).distinct()
    ranked = with_window_columns(
        precincts,
        ["year"],
        [sampling_hash, "obec_id", "okrsek"],
        position=position(),
        n_all=group_size(),
    )
    sampled_keys = ranked.filter(
        (F.col("position") - 1) * one_in < F.col("n_all")
    ).select(*PRECINCT_KEY)
    sample = overwrite(
        sampled_keys,
        f"{resolve_output_folder(spark, out, 'sampled_quick_count')}/sampled_precincts",
    )
    return (
        sum_precinct_votes(results)
        .join(sample.withColumn("is_drawn", F.lit(True)), list(PRECINCT_KEY), "left")
        .groupBy("year", "strana_id")
        .agg(
            F.sum(F.when(F.col("is_drawn"), F.col("hlasy")).otherwise(0)).alias("hlasy")
        )
        .select(
            "strana_id",
            F.lit(sample.count()).cast("bigint").alias("n_sampled"),
            share_of_group_total("hlasy", "year").alias("estimated_share"),
        )
    )
