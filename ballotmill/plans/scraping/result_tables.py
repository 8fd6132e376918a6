"""Build a complete set of source result tables from scraped pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import YEARS
from ballotmill.functions.numbers import to_count_or_zero
from ballotmill.operators.fetches import expand_links_by_year
from ballotmill.operators.ordering import position, with_window_columns
from ballotmill.operators.places import get_region_names
from ballotmill.operators.reuse import materialize
from ballotmill.plans.scraping.loading import (
    get_linked_party_rows,
    load_results,
    load_summaries,
    read_loaded_tables,
)
from ballotmill.plans.scraping.municipalities import read_current_pages
from ballotmill.plans.scraping.names import match_names
from ballotmill.session import run_concurrently
from ballotmill.sources.database import Database
from ballotmill.sources.folders import SharedPath, resolve_output_folder
from ballotmill.sources.link_lists import read_links
from ballotmill.sources.sinks import overwrite, read_back
from ballotmill.sources.stages import StageMarkers, fingerprint_files, fingerprint_rows
from ballotmill.sources.tables import (
    DATABASE_TABLES,
    Source,
    cast_to_declared_schema,
    read_parties,
    read_table,
    table_path,
)


def pages_to_result_tables(
    spark: SparkSession,
    source: Source,
    *,
    links_csv: str | None = None,
    party_source: str | None = None,
    max_distance: int = 3,
    out: str | None = None,
) -> DataFrame:
    """Write the eight result tables from the link list and the pages.

    ``out`` can then be used as the source for any report or for ``database_table_transfer``. It must not contain tables
    that this job did not write; an interrupted run is resumed. Pages have no precinct-level data, so ``okrsek`` is null.

    If ``party_source`` (a folder with a ``parties`` table) is given, each name is matched to the closest party within
    ``max_distance`` edits, and unmatched rows are written to ``loaded/quarantine``. Otherwise, sequential IDs are
    assigned to the sorted distinct names, so a misspelling becomes a separate party. Returns total votes per party.
    """
    folder = resolve_output_folder(spark, out, "pages_to_result_tables")
    markers_path = f"{folder}/_finished_tables"
    staging_path = f"{folder}/loaded"
    has_tables = any(
        SharedPath(spark, table_path(folder, table)).exists()
        for table in DATABASE_TABLES
    )
    if has_tables and not SharedPath(spark, markers_path).exists():
        raise FileExistsError(
            f"{folder} holds result tables that this job did not write; choose a new folder"
        )
    stages = StageMarkers(
        spark,
        markers_path,
        f"{_fingerprint_inputs(spark, source, links_csv, party_source)} {max_distance}",
    )

    links = read_links(spark, source, links_csv)
    extracted_pages = read_current_pages(
        spark, source, expand_links_by_year(links)
    ).drop("heading", "headings")
    stages.run("pages", overwrite, extracted_pages, f"{staging_path}/pages")
    pages = read_back(extracted_pages, f"{staging_path}/pages")
    scraped_names = _get_scraped_party_names(links, pages)

    def write_table(table: str, df: DataFrame) -> None:
        overwrite(
            cast_to_declared_schema(df, table).drop("název_strany"),
            table_path(folder, table),
        )

    def write_parties_and_results() -> None:
        if party_source:
            parties = read_parties(spark, party_source)
            party_lookup = match_names(
                scraped_names.toDF("scraped_name"), parties, max_distance
            )
            party_lookup = materialize(
                party_lookup.withColumnRenamed("scraped_name", "party_name")
            )
        else:
            parties = party_lookup = materialize(
                with_window_columns(
                    scraped_names, [], ["party_name"], strana_id=position()
                )
            )
        write_table("parties", parties)
        load_results(
            links, pages, party_lookup.select("strana_id", "party_name"), staging_path
        )

    run_concurrently(
        spark,
        stages.once("results", write_parties_and_results),
        stages.once("summaries", load_summaries, links, pages, staging_path),
    )
    results, summaries = read_loaded_tables(spark, staging_path)
    tables = {"kraj_summary": get_region_names(summaries)}
    for year in YEARS:
        tables[f"party_results_{year}"] = results.filter(F.col("year") == year)
        tables[f"election_summary_{year}"] = summaries.filter(F.col("year") == year)
    run_concurrently(
        spark,
        *(stages.once(table, write_table, table, df) for table, df in tables.items()),
    )
    vote_totals = results.groupBy("strana_id").agg(F.sum("hlasy").alias("hlasy"))
    return read_parties(spark, folder).join(vote_totals, "strana_id")


def _get_scraped_party_names(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the distinct party names that have a parseable vote count on a linked page."""
    records = get_linked_party_rows(links, pages).select(F.inline("parties"))
    return (
        records.filter(to_count_or_zero(F.col("hlasy")).isNotNull())
        .select("party_name")
        .distinct()
    )


def _fingerprint_inputs(
    spark: SparkSession, source: Source, links_csv: str | None, party_source: str | None
) -> str:
    tables = ["municipality_pages"] if links_csv else ["municipality_pages", "links"]
    paths = filter(
        None, [links_csv, party_source and table_path(party_source, "parties")]
    )
    if isinstance(source, Database):
        tables_fingerprint = fingerprint_rows(
            *(read_table(spark, source, table) for table in tables)
        )
        return tables_fingerprint + fingerprint_files(spark, *paths)
    return fingerprint_files(
        spark, *paths, *(table_path(source, table) for table in tables)
    )
