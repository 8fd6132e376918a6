"""The regional report: one region's votes across all elections, its top parties and chart data.

The report is lenient: region codes are case-insensitive, joins are null-safe, unmatched rows are kept
and unparseable votes count as 0. A region consists of the municipalities that belong to it in the
membership year, regardless of their region in other years. Duplicate dimension rows multiply votes
through join fan-out; ``dimension_key_audit`` finds such rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR, MUNICIPALITY_KEY, YEARS
from ballotmill.functions.numbers import to_int_lenient
from ballotmill.operators.joins import (
    broadcast_if_short,
    deduplicate_with_counts,
    join_lookup,
    join_null_safe,
    bloom_prefilter,
)
from ballotmill.operators.ordering import position, with_window_columns
from ballotmill.operators.ranking import get_top_n
from ballotmill.operators.reuse import materialize
from ballotmill.session import run_concurrently
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import CSV, overwrite
from ballotmill.sources.tables import (
    RESULTS_SQL,
    SUMMARIES_SQL,
    Source,
    read_parties,
    read_regions,
    read_results,
    read_summaries,
    union_by_name,
)

REPORT_REGION = "CZ0311"
N_TOP_PARTIES = 5


def regional_report_run(
    spark: SparkSession,
    source: Source,
    *,
    region: str = REPORT_REGION,
    membership_year: int = LATEST_YEAR,
    out: str | None = None,
) -> DataFrame:
    """Build a region's export, preview, top five parties and chart series, aggregating the results only once.

    Writes the same export as ``regional_report``. Returns the union of the other three jobs' outputs, labeled by
    ``section``; columns that do not apply to a section are null.
    """
    votes = materialize(get_region_report_votes(spark, source, region, membership_year))
    _, preview, series = run_concurrently(
        spark,
        partial(
            _export_report,
            votes,
            resolve_output_folder(spark, out, "regional_report_run"),
        ),
        partial(
            regional_municipality_preview,
            spark,
            source,
            region=region,
            membership_year=membership_year,
        ),
        partial(_build_party_series, votes),
    )
    series = series.withColumnRenamed("point_no", "position")
    sections = {"preview": preview, "top": _get_top_parties(votes), "series": series}
    report = union_by_name(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return report.select(
        "section", "position", "party_name", *MUNICIPALITY_KEY, "obec_nazev", "hlasy"
    )


def regional_report(
    spark: SparkSession,
    source: Source,
    *,
    region: str = REPORT_REGION,
    membership_year: int = LATEST_YEAR,
    out: str | None = None,
) -> DataFrame:
    """Write a region's positive vote totals per election, municipality and party name as a sorted CSV.

    The output is ``election_results_filtered``; read its part files in name order to preserve the sort.
    ``region`` is trimmed and case-insensitive. Votes for party ids that share a name are summed.
    """
    votes = get_region_report_votes(spark, source, region, membership_year)
    return _export_report(votes, resolve_output_folder(spark, out, "regional_report"))


def regional_top_parties(
    spark: SparkSession,
    source: Source,
    *,
    region: str = REPORT_REGION,
    membership_year: int = LATEST_YEAR,
    limit: int = N_TOP_PARTIES,
) -> DataFrame:
    """Rank a region's top parties by total votes across all elections, breaking ties by name."""
    return _get_top_parties(
        get_region_report_votes(spark, source, region, membership_year), limit
    )


def regional_party_series(
    spark: SparkSession,
    source: Source,
    *,
    region: str = REPORT_REGION,
    membership_year: int = LATEST_YEAR,
) -> DataFrame:
    """Return each party's data points for the regional chart, numbered by year and then municipality."""
    return _build_party_series(
        get_region_report_votes(spark, source, region, membership_year)
    )


def regional_party_trend(
    spark: SparkSession,
    source: Source,
    *,
    region: str = REPORT_REGION,
    membership_year: int = LATEST_YEAR,
) -> DataFrame:
    """Aggregate the regional chart data to one point per party and election, for plotting trend lines."""
    return (
        get_region_report_votes(spark, source, region, membership_year)
        .groupBy("party_name", "year")
        .agg(F.sum("hlasy").alias("hlasy"), F.count("*").alias("n_municipalities"))
    )


def regional_municipality_preview(
    spark: SparkSession,
    source: Source,
    *,
    region: str = REPORT_REGION,
    membership_year: int = LATEST_YEAR,
    limit: int = 10,
) -> DataFrame:
    """Return a region's first municipalities by id, to verify the selected region before running the report."""
    places = with_region_names(
        read_summaries(spark, source, [membership_year]), read_regions(spark, source)
    )
    municipalities = _filter_by_region(places, region).select("obec_id", "obec_nazev")
    return get_top_n(
        municipalities,
        [F.asc_nulls_last("obec_id"), F.asc_nulls_last("obec_nazev")],
        limit,
    )


def enriched_results(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich every result row with party, municipality and region names, keeping unmatched rows."""
    results = read_results(spark, source).select(
        *MUNICIPALITY_KEY, "okrsek", "strana_id", "hlasy"
    )
    places = with_region_names(
        read_summaries(spark, source), read_regions(spark, source)
    )
    results_with_places = join_lookup(
        results, places, MUNICIPALITY_KEY, results.columns, "left"
    )
    enriched = join_null_safe(
        results_with_places,
        broadcast_if_short(read_parties(spark, source)),
        ["strana_id"],
        "left",
    )
    return enriched.select(
        *results.columns, "party_name", "obec_nazev", "kraj_id", "kraj_nazev"
    )


def votes_by_party_name(spark: SparkSession, source: Source) -> DataFrame:
    """Sum nationwide votes per election, municipality and party name, using the report's lenient rules.

    Every regional report is a subset of this table. Zero and negative totals are kept.
    """
    vote_totals = _sum_votes_lenient(read_results(spark, source))
    return _aggregate_by_party_name(
        spark,
        source,
        vote_totals.join(
            _count_place_matches(spark, source), list(MUNICIPALITY_KEY), "left"
        ),
    )


def get_region_report_votes(
    spark: SparkSession, source: Source, region: str, membership_year: int
) -> DataFrame:
    """Return the rows of the regional report, unsorted.

    Other regions' results are prefiltered at the scan. A single join then applies the exact membership filter
    and adds the weights for the vote totals.
    """
    municipality_ids = (
        _filter_by_region(read_summaries(spark, source, [membership_year]), region)
        .select("obec_id")
        .distinct()
    )
    municipality_years = municipality_ids.withColumn(
        "year", F.explode(F.lit(list(YEARS)))
    )
    weights = municipality_years.join(
        _count_place_matches(spark, source), list(MUNICIPALITY_KEY), "left"
    )
    vote_totals = _sum_votes_lenient(
        bloom_prefilter(read_results(spark, source), municipality_ids, "obec_id")
    )
    return _aggregate_by_party_name(
        spark, source, vote_totals.join(weights, list(MUNICIPALITY_KEY))
    ).filter(F.col("hlasy") > 0)


def with_region_names(summaries: DataFrame, regions: DataFrame) -> DataFrame:
    """Left-join region names to the summaries' places on the uppercased region code, one row per match."""
    places = summaries.select(
        *MUNICIPALITY_KEY, "obec_nazev", F.upper("kraj_id").alias("kraj_id")
    )
    region_names = broadcast_if_short(regions).withColumn("kraj_id", F.upper("kraj_id"))
    return join_null_safe(places, region_names, ["kraj_id"], "left")


def _filter_by_region(places: DataFrame, region: str) -> DataFrame:
    return places.filter(F.upper("kraj_id") == region.strip().upper())


def _export_report(votes: DataFrame, folder: str) -> DataFrame:
    return overwrite(
        votes.orderBy("year", "obec_id", "party_name"),
        f"{folder}/election_results_filtered",
        CSV,
    )


def _get_top_parties(votes: DataFrame, limit: int = N_TOP_PARTIES) -> DataFrame:
    totals = votes.groupBy("party_name").agg(F.sum("hlasy").alias("hlasy"))
    return get_top_n(totals, [F.desc("hlasy"), "party_name"], limit)


def _build_party_series(votes: DataFrame) -> DataFrame:
    series = with_window_columns(
        votes, ["party_name"], MUNICIPALITY_KEY, point_no=position()
    )
    return series.select("party_name", "point_no", *MUNICIPALITY_KEY, "hlasy")


def _sum_votes_lenient(results: DataFrame) -> DataFrame:
    municipality_results = results.filter(F.col("obec_id").isNotNull())
    return municipality_results.groupBy(*MUNICIPALITY_KEY, "strana_id").agg(
        F.sum(to_int_lenient(F.col("hlasy"))).alias("hlasy")
    )


def _count_place_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ``n_places``, the fan-out of the summary and region joins for each municipality and year."""
    places = with_region_names(
        read_summaries(spark, source), read_regions(spark, source)
    )
    return deduplicate_with_counts(places.select(*MUNICIPALITY_KEY), "n_places")


def _aggregate_by_party_name(
    spark: SparkSession, source: Source, vote_totals: DataFrame
) -> DataFrame:
    """Sum ``vote_totals`` by year, municipality and party name, weighted by the number of matching dimension rows."""
    parties = deduplicate_with_counts(
        broadcast_if_short(read_parties(spark, source)).dropna(subset="party_name"),
        "n_parties",
    )
    weighted_votes = (
        F.col("hlasy") * F.col("n_parties") * F.coalesce("n_places", F.lit(1))
    )
    return (
        join_null_safe(vote_totals, parties, ["strana_id"])
        .groupBy(*MUNICIPALITY_KEY, "party_name")
        .agg(F.sum(weighted_votes).alias("hlasy"))
        .select("obec_id", "party_name", "hlasy", "year")
    )


LENIENT_VOTES_SQL = r"""
coalesce(TRY_CAST(trunc(TRY_CAST(
    regexp_extract(hlasy, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(38, 18)
)) AS BIGINT), 0)
"""

_NAMED_PLACES_SQL = f"""
SELECT year, obec_id, obec_nazev, upper(summary.kraj_id) AS kraj_id, kraj_nazev
FROM ({SUMMARIES_SQL}) summary
LEFT JOIN kraj_summary ON upper(summary.kraj_id) IS NOT DISTINCT FROM upper(kraj_summary.kraj_id)
"""

ENRICHED_RESULTS_SQL = f"""
SELECT result.year, result.obec_id, okrsek, result.strana_id, hlasy, party_name, obec_nazev, kraj_id, kraj_nazev
FROM ({RESULTS_SQL}) result
LEFT JOIN ({_NAMED_PLACES_SQL}) place ON result.year = place.year AND result.obec_id IS NOT DISTINCT FROM place.obec_id
LEFT JOIN parties ON result.strana_id IS NOT DISTINCT FROM parties.strana_id
"""

VOTES_BY_PARTY_NAME_SQL = f"""
SELECT obec_id, party_name, sum({LENIENT_VOTES_SQL})::BIGINT AS hlasy, year
FROM ({ENRICHED_RESULTS_SQL}) WHERE obec_id IS NOT NULL AND party_name IS NOT NULL GROUP BY ALL
"""

REPORTS_OF_ALL_REGIONS_SQL = f"""
SELECT * FROM ({VOTES_BY_PARTY_NAME_SQL})
JOIN (SELECT DISTINCT obec_id, upper(kraj_id) AS region FROM election_summary_2021) USING (obec_id)
WHERE hlasy > 0
"""

REGIONAL_REPORT_SQL = f"SELECT * EXCLUDE (region) FROM ({REPORTS_OF_ALL_REGIONS_SQL}) WHERE region = '{REPORT_REGION}'"

REGIONAL_TOP_PARTIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY hlasy DESC, party_name))::INTEGER AS position, *
FROM (SELECT party_name, sum(hlasy)::BIGINT AS hlasy FROM ({REGIONAL_REPORT_SQL}) GROUP BY ALL)
QUALIFY position <= 5
"""

REGIONAL_PARTY_SERIES_SQL = f"""
SELECT party_name, row_number() OVER (PARTITION BY party_name ORDER BY year, obec_id) AS point_no, year, obec_id, hlasy
FROM ({REGIONAL_REPORT_SQL})
"""

REGIONAL_PARTY_TREND_SQL = f"""
SELECT party_name, year, sum(hlasy)::BIGINT AS hlasy, count(*) AS n_municipalities
FROM ({REGIONAL_REPORT_SQL}) GROUP BY ALL
"""

MUNICIPALITY_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY obec_id NULLS LAST, obec_nazev NULLS LAST))::INTEGER AS position,
       obec_id, obec_nazev
FROM ({_NAMED_PLACES_SQL}) WHERE year = 2021 AND kraj_id = '{REPORT_REGION}'
QUALIFY position <= 10
"""

FULL_REPORT_SQL = f"""
SELECT section, position::BIGINT AS position, party_name, year, obec_id, obec_nazev, hlasy FROM (
    SELECT 'preview' AS section, * FROM ({MUNICIPALITY_PREVIEW_SQL})
    UNION ALL BY NAME SELECT 'top' AS section, * FROM ({REGIONAL_TOP_PARTIES_SQL})
    UNION ALL BY NAME SELECT 'series' AS section, point_no AS position, * FROM ({REGIONAL_PARTY_SERIES_SQL})
)
"""
