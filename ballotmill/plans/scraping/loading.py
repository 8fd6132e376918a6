"""Load data extracted from municipality pages into typed result and summary tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import (
    MUNICIPALITY_KEY,
    MUNICIPALITY_TURNOUT_COLUMNS,
    LOCATION_COLUMNS,
    TURNOUT_COUNT_COLUMNS,
)
from ballotmill.functions.numbers import to_count, to_count_or_zero
from ballotmill.operators import extraction
from ballotmill.operators.fetches import join_pages, expand_links_by_year
from ballotmill.operators.joins import broadcast_if_short
from ballotmill.operators.places import get_party_ids
from ballotmill.operators.ranking import first_per_key
from ballotmill.operators.reuse import materialize
from ballotmill.plans.scraping.municipalities import (
    join_links_to_pages,
    read_current_pages,
)
from ballotmill.session import run_concurrently
from ballotmill.sources import schemas
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.link_lists import read_links
from ballotmill.sources.sinks import overwrite, quarantine
from ballotmill.sources.tables import Source, read_parties

RESULTS_TABLE = "results"
SUMMARIES_TABLE = "summaries"
REGIONS_TABLE = "regions"

_LOADED_RESULTS_SCHEMA = "year int, obec_id bigint, strana_id bigint, hlasy bigint"
_LOADED_SUMMARIES_SCHEMA = f"year int, kraj_nazev string, {schemas.SUMMARIES}"


def load_scraped_results(
    spark: SparkSession,
    source: Source,
    *,
    links_csv: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Load scraped party rows into the ``results`` table as votes per year, municipality and party ID.

    Names must match the party list exactly, and blank vote counts are treated as zero. Records with an
    unknown party or an unparseable vote count are quarantined in ``quarantine/results`` with their URL.
    Missing parties are not zero-filled.
    """
    links = read_links(spark, source, links_csv)
    pages = read_current_pages(spark, source, expand_links_by_year(links))
    return load_results(
        links,
        pages,
        read_parties(spark, source),
        resolve_output_folder(spark, out, "load_scraped_results"),
    )


def load_scraped_summaries(
    spark: SparkSession,
    source: Source,
    *,
    links_csv: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Load scraped turnout rows into the ``summaries`` table, one row per year and municipality.

    If a municipality has multiple links, the first in URL order is used. The distinct regions are
    written to ``regions``. Skipped pages and unparseable counts, which are loaded as null, are
    recorded in ``quarantine/summaries``.
    """
    links = read_links(spark, source, links_csv)
    pages = read_current_pages(spark, source, expand_links_by_year(links))
    return load_summaries(
        links, pages, resolve_output_folder(spark, out, "load_scraped_summaries")
    )


def read_loaded_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the results and summaries tables from ``folder``."""
    return (
        spark.read.schema(_LOADED_RESULTS_SCHEMA).parquet(f"{folder}/{RESULTS_TABLE}"),
        spark.read.schema(_LOADED_SUMMARIES_SCHEMA).parquet(
            f"{folder}/{SUMMARIES_TABLE}"
        ),
    )


def get_linked_party_rows(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``parties`` array per year for each distinct, non-null pair of municipality ID and URL."""
    distinct_links = links.select("obec_id", "url").dropna().distinct()
    return join_pages(
        expand_links_by_year(distinct_links), pages.select("url", "parties")
    )


def first_links(links: DataFrame) -> DataFrame:
    """Deduplicate links by municipality ID, keeping the first by URL and location. Null IDs and URLs are dropped."""
    return first_per_key(
        links.dropna(subset=["obec_id", "url"]), ["obec_id"], ["url", *LOCATION_COLUMNS]
    )


def load_results(
    links: DataFrame, pages: DataFrame, parties: DataFrame, folder: str
) -> DataFrame:
    """Write the results table from extracted ``pages`` and quarantine rejected records."""
    linked_pages = materialize(get_linked_party_rows(links, pages))
    reject_reason = F.when(F.isnull("strana_id"), "unknown_party").when(
        F.isnull("votes"), "unreadable_votes"
    )
    records = (
        linked_pages.select(*MUNICIPALITY_KEY, "url", F.inline("parties"))
        .join(get_party_ids(broadcast_if_short(parties)), "party_name", "left")
        .withColumn("votes", to_count_or_zero(F.col("hlasy")))
        .withColumn("reason", reject_reason)
    )
    results = (
        records.filter(F.isnull("reason"))
        .groupBy(*MUNICIPALITY_KEY, "strana_id")
        .agg(F.sum("votes").alias("hlasy"))
    )
    rejects = records.filter(F.col("reason").isNotNull()).select(
        *MUNICIPALITY_KEY, "url", "party_name", "hlasy", "reason"
    )
    written, _ = run_concurrently(
        links.sparkSession,
        partial(overwrite, results, f"{folder}/{RESULTS_TABLE}", partition_by=["year"]),
        partial(quarantine, rejects, f"{folder}/quarantine/{RESULTS_TABLE}"),
    )
    return written


def load_summaries(links: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """Write the summaries and regions tables from extracted ``pages`` and quarantine rejected records."""
    linked_pages = join_links_to_pages(
        expand_links_by_year(first_links(links)), pages, "numbers"
    )
    raw_turnout = linked_pages.filter(extraction.has_turnout()).select(
        "year",
        *LOCATION_COLUMNS,
        *extraction.turnout_cells(MUNICIPALITY_TURNOUT_COLUMNS),
        "url",
    )
    summaries = raw_turnout.withColumns(
        {name: to_count(F.col(name)) for name in TURNOUT_COUNT_COLUMNS}
    ).drop("url")

    page_key = [*MUNICIPALITY_KEY, "url"]
    skipped_pages = extraction.list_rejects(
        linked_pages, page_key, extraction.municipality_reject_reasons(), ["turnout"]
    )
    invalid_counts = raw_turnout.unpivot(
        page_key, list(TURNOUT_COUNT_COLUMNS), "cell", "text"
    ).filter(to_count(F.col("text")).isNull())
    rejects = skipped_pages.drop("extractor").unionByName(
        invalid_counts.withColumn("reason", F.lit("unreadable_count")),
        allowMissingColumns=True,
    )
    written, *_ = run_concurrently(
        links.sparkSession,
        partial(
            overwrite, summaries, f"{folder}/{SUMMARIES_TABLE}", partition_by=["year"]
        ),
        partial(
            overwrite,
            summaries.select("kraj_id", "kraj_nazev").distinct(),
            f"{folder}/{REGIONS_TABLE}",
        ),
        partial(quarantine, rejects, f"{folder}/quarantine/{SUMMARIES_TABLE}"),
    )
    return written
