"""The ``votes_summary`` view over all elections, and the exports derived from it.

The view follows SQL join semantics: keys match exactly, null keys never match, a municipality's region
comes from each year's summary, and duplicate dimension rows multiply votes. The regional report
computes similar totals with more lenient rules; ``report_route_differences`` compares the two.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_KEY
from ballotmill.functions.numbers import fails_strict_cast, to_int_strict
from ballotmill.operators.joins import (
    broadcast_if_short,
    deduplicate_with_counts,
    bloom_prefilter,
)
from ballotmill.session import run_concurrently
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import CSV, overwrite, quarantine, replace_partitions
from ballotmill.sources.tables import (
    RESULTS_SQL,
    SUMMARIES_SQL,
    Source,
    read_parties,
    read_regions,
    read_results,
    read_summaries,
)

VIEW_NAME = "votes_summary"
EXPORT_REGION = "CZ0201"


class InvalidVotesError(ValueError):
    """Raised when a result row has non-integer votes and ``fail_on_bad_votes`` is set."""


def votes_summary(
    spark: SparkSession,
    source: Source,
    *,
    fail_on_bad_votes: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Create the ``votes_summary`` view: votes per election, municipality and party, with names.

    Result rows with non-integer votes are quarantined in ``bad_votes``, or raise
    ``InvalidVotesError`` if ``fail_on_bad_votes`` is set. Zero, negative and null totals are kept.
    """
    return _create_and_publish_view(
        spark,
        source,
        fail_on_bad_votes,
        resolve_output_folder(spark, out, VIEW_NAME),
        lambda view: view,
    )


def region_export(
    spark: SparkSession,
    source: Source,
    *,
    region: str = EXPORT_REGION,
    fail_on_bad_votes: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Write one region's view rows with positive vote totals to the ``region_export`` CSV for a dashboard.

    ``region`` must match the stored code exactly. Invalid votes are handled as in ``votes_summary``.
    """
    folder = resolve_output_folder(spark, out, "region_export")
    export = partial(export_region, region=region, folder=folder)
    return _create_and_publish_view(
        spark, source, fail_on_bad_votes, folder, export, [region]
    )


def all_regions_export(
    spark: SparkSession,
    source: Source,
    *,
    regions: Sequence[str] | None = None,
    fail_on_bad_votes: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Write the view's rows with positive vote totals as CSV under ``region_exports``, partitioned by region.

    If ``regions`` is given, only those partitions are overwritten. Returns a manifest per region and year,
    computed from the written files. Invalid votes are handled as in ``votes_summary``.
    """
    folder = resolve_output_folder(spark, out, "all_regions_export")
    path = f"{folder}/region_exports"

    # Skip repartitioning by region to avoid skew: every task writes its own part of the largest region.
    def export(view: DataFrame) -> DataFrame:
        export_rows = view.filter(F.col("hlasy") > 0).withColumn(
            "region", F.col("kraj_id")
        )
        if regions is None:
            return overwrite(export_rows, path, CSV, partition_by=["region"])
        return replace_partitions(export_rows, path, "region", regions, CSV).filter(
            F.col("region").isin(*regions)
        )

    return (
        _create_and_publish_view(
            spark, source, fail_on_bad_votes, folder, export, regions
        )
        .groupBy("kraj_id", F.col("year").cast("int").alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("obec_id").alias("n_municipalities"),
            F.sum("hlasy").alias("hlasy"),
        )
    )


def read_unified_rows(
    spark: SparkSession, source: Source, region_codes: Sequence[str] | None = None
) -> DataFrame:
    """Build the view's rows from the source tables, excluding results with non-integer votes."""
    return build_unified_rows(
        _with_integer_votes(read_results(spark, source)),
        *_read_dimensions(spark, source),
        region_codes,
    )


def build_unified_rows(
    results: DataFrame,
    summaries: DataFrame,
    parties: DataFrame,
    regions: DataFrame,
    region_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Build the view's rows from results with numeric ``hlasy``, optionally filtered to ``region_codes``.

    Results are aggregated and dimensions deduplicated before joining, so the joins have no hot key and
    their output needs no second aggregation. Results outside ``region_codes`` are prefiltered at the
    scan. Callers should pass ``parties`` and ``regions`` through ``broadcast_if_short``.
    """
    if region_codes is not None:
        summaries = summaries.filter(F.col("kraj_id").isin(*region_codes))
        results = bloom_prefilter(results, summaries, "obec_id")
    vote_totals = results.groupBy(*MUNICIPALITY_KEY, "strana_id").agg(
        F.sum("hlasy").alias("hlasy")
    )
    places = deduplicate_with_counts(
        summaries.select(*MUNICIPALITY_KEY, "obec_nazev", "kraj_id"), "n_summaries"
    ).join(deduplicate_with_counts(regions, "n_regions"), "kraj_id")
    joined = vote_totals.join(places, list(MUNICIPALITY_KEY)).join(
        deduplicate_with_counts(parties, "n_parties"), "strana_id"
    )
    return joined.select(
        F.col("obec_id").cast("string"),
        "strana_id",
        "party_name",
        "kraj_id",
        "kraj_nazev",
        "obec_nazev",
        (
            F.col("hlasy")
            * F.col("n_summaries")
            * F.col("n_regions")
            * F.col("n_parties")
        ).alias("hlasy"),
        F.col("year").cast("string"),
    )


def filter_region_rows(view: DataFrame, region: str) -> DataFrame:
    """Return the region's rows with a positive vote total."""
    return view.filter((F.col("kraj_id") == region) & (F.col("hlasy") > 0))


def export_region(view: DataFrame, region: str, folder: str) -> DataFrame:
    """Overwrite ``region_export`` in ``folder`` with the given region's rows."""
    return overwrite(filter_region_rows(view, region), f"{folder}/region_export", CSV)


def _with_integer_votes(results: DataFrame) -> DataFrame:
    votes = F.col("hlasy")
    return results.filter(~fails_strict_cast(votes)).withColumn(
        "hlasy", to_int_strict(votes)
    )


def _read_dimensions(spark: SparkSession, source: Source) -> list[DataFrame]:
    return run_concurrently(
        spark,
        partial(read_summaries, spark, source),
        lambda: broadcast_if_short(read_parties(spark, source)),
        lambda: broadcast_if_short(read_regions(spark, source)),
    )


def _create_and_publish_view(
    spark: SparkSession,
    source: Source,
    fail_on_bad_votes: bool,
    folder: str,
    publish: Callable[[DataFrame], DataFrame],
    region_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Register the full view, then ``publish`` it (or only ``region_codes``) while quarantining invalid votes."""
    results = read_results(spark, source)
    invalid_rows = results.filter(fails_strict_cast(F.col("hlasy")))
    if fail_on_bad_votes and (sample_row := invalid_rows.first()):
        raise InvalidVotesError(f"hlasy is no integer in {sample_row.asDict()}")
    tables = _with_integer_votes(results), *_read_dimensions(spark, source)
    build_unified_rows(*tables).createOrReplaceTempView(VIEW_NAME)
    published, _ = run_concurrently(
        spark,
        lambda: publish(build_unified_rows(*tables, region_codes)),
        partial(
            quarantine,
            invalid_rows.withColumn("reason", F.lit("not_an_integer")),
            f"{folder}/bad_votes",
        ),
    )
    return published


STRICT_VOTES_SQL = (
    "TRY_CAST(regexp_extract(hlasy, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)"
)

VOTES_SUMMARY_SQL = f"""
SELECT obec_id::VARCHAR AS obec_id, strana_id, party_name, kraj_id, kraj_nazev, obec_nazev,
       sum(votes)::BIGINT AS hlasy, year::VARCHAR AS year
FROM (SELECT *, {STRICT_VOTES_SQL} AS votes FROM ({RESULTS_SQL}) WHERE hlasy IS NULL OR votes IS NOT NULL)
JOIN ({SUMMARIES_SQL}) USING (year, obec_id)
JOIN kraj_summary USING (kraj_id)
JOIN parties USING (strana_id)
GROUP BY ALL
"""

REGION_EXPORT_SQL = f"SELECT * FROM ({VOTES_SUMMARY_SQL}) WHERE kraj_id = '{EXPORT_REGION}' AND hlasy > 0"

EXPORT_MANIFEST_SQL = f"""
SELECT kraj_id, year::INTEGER AS year, count(*) AS n_rows, count(DISTINCT obec_id) AS n_municipalities,
       sum(hlasy)::BIGINT AS hlasy
FROM ({VOTES_SUMMARY_SQL}) WHERE hlasy > 0 GROUP BY ALL
"""
