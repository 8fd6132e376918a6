"""End-to-end pipeline from the link list and stored pages to one region's export."""

from pyspark.sql import DataFrame, SparkSession

from ballotmill.elections import YEARS
from ballotmill.operators.fetches import expand_links_by_year
from ballotmill.operators.joins import broadcast_if_short
from ballotmill.plans.reporting.unified_view import (
    EXPORT_REGION,
    VIEW_NAME,
    export_region,
    build_unified_rows,
)
from ballotmill.plans.scraping.loading import (
    load_results,
    load_summaries,
    read_loaded_tables,
)
from ballotmill.plans.scraping.municipalities import page_rejects, read_current_pages
from ballotmill.session import run_concurrently
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.link_lists import read_links, write_yearly_links
from ballotmill.sources.sinks import overwrite, quarantine, read_back
from ballotmill.sources.stages import StageMarkers, fingerprint_files
from ballotmill.sources.tables import read_parties, read_regions, table_path


def pages_to_region_export(
    spark: SparkSession,
    source: str,
    *,
    region: str = EXPORT_REGION,
    links_csv: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Extract the pages, load them into tables, create the view over those tables and export one region.

    Each page is read once, into ``extracted_pages``. Every completed stage records a fingerprint of the
    inputs, so a run with the same ``out`` can resume after an interruption, or export another region,
    without rerunning completed stages. If the inputs have changed, all stages run again.
    """
    folder = resolve_output_folder(spark, out, "pages_to_region_export")
    links = read_links(spark, source, links_csv)
    parties = read_parties(spark, source)
    links_path = links_csv or table_path(source, "links")
    input_paths = [
        table_path(source, "municipality_pages"),
        table_path(source, "parties"),
        links_path,
    ]
    make_stage = StageMarkers(
        spark, f"{folder}/_finished", fingerprint_files(spark, *input_paths)
    ).once

    extracted_pages = read_current_pages(
        spark, source, expand_links_by_year(links)
    ).drop("heading", "headings")
    pages_path = f"{folder}/extracted_pages"
    run_concurrently(
        spark,
        make_stage(
            "links",
            write_yearly_links,
            expand_links_by_year(links),
            f"{folder}/odkazy",
            YEARS,
        ),
        make_stage("pages", overwrite, extracted_pages, pages_path),
    )
    pages = read_back(extracted_pages, pages_path)
    run_concurrently(
        spark,
        make_stage("results", load_results, links, pages, parties, folder),
        make_stage("summaries", load_summaries, links, pages, folder),
        make_stage(
            "rejects",
            quarantine,
            page_rejects(expand_links_by_year(links), pages),
            f"{folder}/quarantine/pages",
        ),
    )
    tables = *read_loaded_tables(spark, folder), *map(
        broadcast_if_short, [parties, read_regions(spark, source)]
    )
    build_unified_rows(*tables).createOrReplaceTempView(VIEW_NAME)
    return export_region(build_unified_rows(*tables, [region]), region, folder)
