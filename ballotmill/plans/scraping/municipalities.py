"""Extract turnout and party rows from municipality pages as strings, for every link and election."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_TURNOUT_COLUMNS, LOCATION_COLUMNS, YEARS
from ballotmill.functions import markup
from ballotmill.functions.numbers import to_count
from ballotmill.operators import extraction
from ballotmill.operators.densify import find_missing_pairs, collect_party_sets
from ballotmill.operators.fetches import (
    join_pages,
    get_latest_pages,
    get_latest_pages_for_links,
    expand_links_by_year,
)
from ballotmill.operators.reuse import materialize
from ballotmill.session import run_concurrently
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.link_lists import read_links, write_yearly_links
from ballotmill.sources.sinks import CSV, overwrite, quarantine, replace_partitions
from ballotmill.sources.tables import Source, read_table, union_by_name

# Composite key that identifies a link's municipality within a year. Comparisons are null-safe.
LINK_PLACE_KEYS = ("year", "kraj_id", "okres_id", "obec_id")


def read_current_pages(
    spark: SparkSession,
    source: Source,
    links: DataFrame | None = None,
    scan_all_tables: bool = False,
) -> DataFrame:
    """Parse the latest usable fetch of each municipality URL, restricted to the URLs in ``links`` if given."""
    fetches = read_table(spark, source, "municipality_pages")
    pages = (
        get_latest_pages(fetches)
        if links is None
        else get_latest_pages_for_links(links, fetches)
    )
    return extraction.extract_municipality_pages(pages, scan_all_tables)


def municipality_scrape_run(
    spark: SparkSession,
    source: Source,
    *,
    links_csv: str | None = None,
    years: Sequence[int] = YEARS,
    out: str | None = None,
) -> DataFrame:
    """Write the link, turnout and party files for every election in a single pass over the pages.

    ``odkazy``, ``ucast`` and ``strany`` match the outputs of the three standalone jobs, and ``page_rejects`` lists
    the URLs that produced no rows. Only the partitions for ``years`` are overwritten. Returns row counts and vote
    totals per election and municipality, computed from the written files.
    """
    folder = resolve_output_folder(spark, out, "municipality_scrape_run")
    links = expand_links_by_year(read_links(spark, source, links_csv), years)
    linked_pages = join_links_to_pages(
        links, read_current_pages(spark, source, links), "numbers", "parties"
    )
    rejects = extraction.list_rejects(
        linked_pages, ["year", "url"], extraction.municipality_reject_reasons()
    ).distinct()
    outputs = run_concurrently(
        spark,
        partial(
            write_yearly_links,
            linked_pages.select(links.columns),
            f"{folder}/odkazy",
            years,
        ),
        partial(
            replace_partitions,
            _extract_turnout_rows(linked_pages),
            f"{folder}/ucast",
            "year",
            years,
            CSV,
        ),
        partial(
            replace_partitions,
            _extract_party_rows(linked_pages),
            f"{folder}/strany",
            "year",
            years,
            CSV,
        ),
        partial(replace_partitions, rejects, f"{folder}/page_rejects", "year", years),
    )
    return _summarise_outputs(
        *(df.filter(F.col("year").isin(*years)) for df in outputs)
    )


def municipality_scrape_turnout(
    spark: SparkSession,
    source: Source,
    *,
    links_csv: str | None = None,
    years: Sequence[int] = YEARS,
    out: str | None = None,
) -> DataFrame:
    """Write the turnout row for every link and election as CSV under ``ucast``, partitioned by year.

    Links are read from ``links_csv`` if given, otherwise from the source table. Values are kept as
    they appear on the page. Pages that produce no row are recorded in ``skipped_pages/turnout``.
    Only the partitions for ``years`` are overwritten.
    """
    links = expand_links_by_year(read_links(spark, source, links_csv), years)
    linked_pages = join_links_to_pages(
        links, read_current_pages(spark, source, links), "numbers"
    )
    folder = resolve_output_folder(spark, out, "municipality_scrape_turnout")
    return _publish(
        _extract_turnout_rows(linked_pages),
        linked_pages,
        "turnout",
        folder,
        "ucast",
        years,
    )


def municipality_scrape_party_results(
    spark: SparkSession,
    source: Source,
    *,
    links_csv: str | None = None,
    years: Sequence[int] = YEARS,
    scan_all_tables: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Write the party rows for every link and election as CSV under ``strany``, zero-filling missing parties.

    Pages list only the parties on the local ballot. Each link, even one without a page, gets a zero
    row flagged ``is_filled`` for every party name that occurs in its year but not in its municipality.
    Pages that produce no rows are recorded in ``skipped_pages/parties``. Only the partitions for
    ``years`` are overwritten. ``scan_all_tables`` also treats the turnout row as a party, as a naive
    scan of the page would; use it to reproduce files that were generated that way.
    """
    links = expand_links_by_year(read_links(spark, source, links_csv), years)
    linked_pages = join_links_to_pages(
        links, read_current_pages(spark, source, links, scan_all_tables), "parties"
    )
    folder = resolve_output_folder(spark, out, "municipality_scrape_party_results")
    return _publish(
        _extract_party_rows(linked_pages),
        linked_pages,
        "parties",
        folder,
        "strany",
        years,
    )


def municipality_page_rejects(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Write the linked URLs that produce no turnout or no party rows, with the reject reason.

    The reasons are ``fetch_failed`` and ``parse_failed``, then ``no_table`` or ``too_few_cells`` for
    turnout and ``no_rows`` for parties.
    """
    links = expand_links_by_year(read_links(spark, source))
    rejects = page_rejects(links, read_current_pages(spark, source, links))
    return overwrite(
        rejects,
        f"{resolve_output_folder(spark, out, 'municipality_page_rejects')}/municipality_page_rejects",
    )


def page_rejects(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``url``, ``extractor`` and ``reason`` for each extraction failure among the URLs in ``links``."""
    linked_pages = links.select("url").distinct().join(pages, "url", "left")
    return extraction.list_rejects(
        linked_pages, ["url"], extraction.municipality_reject_reasons()
    )


def municipality_party_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sorted party names per municipality and year, and how many of that year's parties are missing."""
    links = expand_links_by_year(read_links(spark, source)).select(
        *LINK_PLACE_KEYS, "url"
    )
    names_by_url = read_current_pages(spark, source).select(
        "url", F.col("parties.party_name").alias("names")
    )
    observed = join_pages(links, names_by_url, "left").select(
        *LINK_PLACE_KEYS, F.explode_outer("names").alias("party_name")
    )
    party_sets = materialize(
        collect_party_sets(observed, LINK_PLACE_KEYS, "party_name")
    )
    yearly_party_counts = (
        party_sets.select("year", F.explode("parties").alias("party_name"))
        .groupBy("year")
        .agg(F.count_distinct("party_name").cast("int").alias("n_parties"))
    )
    return party_sets.join(F.broadcast(yearly_party_counts), "year", "left").select(
        *LINK_PLACE_KEYS,
        F.col("parties").alias("party_names"),
        (F.coalesce("n_parties", F.lit(0)) - F.size("parties")).alias("n_missing"),
    )


def page_table_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return one record of cell texts for each HTML table row of every current page.

    Use this as a starting point for data that the other jobs do not extract. Rows and tables are
    numbered from 0 in document order; a row belongs to its innermost table. Header rows have no
    data cells and are excluded.
    """
    page = F.col("page")

    def build_row_struct(row: Column, row_no: Column) -> Column:
        return F.struct(
            row_no.alias("row_no"),
            row["table_no"].alias("table_no"),
            F.get(page["tables"], row["table_no"])["id"].alias("table_id"),
            markup.get_cell_texts(page, row).alias("cells"),
            F.size(
                markup.get_cell_positions(page, row, extraction.NUMBER_CELL_CLASS)
            ).alias("n_number_cells"),
        )

    pages = extraction.with_outline(
        get_latest_pages(read_table(spark, source, "municipality_pages"))
    )
    return pages.select(
        "url", F.inline(F.transform(page["rows"], build_row_struct))
    ).filter(F.size("cells") > 0)


def join_links_to_pages(
    links: DataFrame, pages: DataFrame, *content_columns: str
) -> DataFrame:
    """Left join links to their page's status and ``content_columns``, materialized for reuse across outputs."""
    return materialize(
        join_pages(
            links,
            pages.select("url", *extraction.PAGE_STATUS_COLUMNS, *content_columns),
            "left",
        )
    )


def _extract_turnout_rows(linked_pages: DataFrame) -> DataFrame:
    cells = extraction.turnout_cells(MUNICIPALITY_TURNOUT_COLUMNS)
    return linked_pages.filter(extraction.has_turnout()).select(
        "year", *LOCATION_COLUMNS, *cells
    )


def _extract_party_rows(linked_pages: DataFrame) -> DataFrame:
    observed = linked_pages.select(
        "year", *LOCATION_COLUMNS, F.inline("parties"), F.lit(False).alias("is_filled")
    )
    zero_filled = find_missing_pairs(
        linked_pages.select("year", *LOCATION_COLUMNS),
        observed,
        LINK_PLACE_KEYS,
        "party_name",
    ).withColumns(
        {"hlasy": F.lit("0"), "procenta": F.lit("0"), "is_filled": F.lit(True)}
    )
    return extraction.with_blanks_as_zero(observed).unionByName(zero_filled)


def _summarise_outputs(
    links: DataFrame, turnout: DataFrame, parties: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Aggregate row counts and vote totals per year and municipality across the four outputs."""
    rejected_links = (
        links.select(*LINK_PLACE_KEYS, "url")
        .distinct()
        .join(rejects, ["year", "url"], "left_semi")
    )
    one = F.lit(1)
    n_filled = F.col("is_filled").cast("int")
    metric_specs = [
        (links, {"n_links": one}),
        (
            turnout,
            {"n_turnout_rows": one, "platne_hlasy": to_count(F.col("platne_hlasy"))},
        ),
        (
            parties,
            {
                "n_party_rows": one - n_filled,
                "n_filled_rows": n_filled,
                "hlasy": to_count(F.col("hlasy")),
            },
        ),
        (rejected_links, {"n_rejected_urls": one}),
    ]
    metric_names = [
        "n_links",
        "n_turnout_rows",
        "n_party_rows",
        "n_filled_rows",
        "n_rejected_urls",
        "hlasy",
        "platne_hlasy",
    ]
    metrics = union_by_name(
        df.withColumns(columns).select(*LINK_PLACE_KEYS, *columns)
        for df, columns in metric_specs
    )
    return metrics.groupBy(*LINK_PLACE_KEYS).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_names)
    )


def _publish(
    df: DataFrame,
    linked_pages: DataFrame,
    extractor: str,
    folder: str,
    output_name: str,
    years: Sequence[int],
) -> DataFrame:
    skipped_pages = extraction.list_rejects(
        linked_pages,
        ["year", "url"],
        extraction.municipality_reject_reasons(),
        [extractor],
    )
    written, _ = run_concurrently(
        df.sparkSession,
        partial(replace_partitions, df, f"{folder}/{output_name}", "year", years, CSV),
        partial(
            quarantine, skipped_pages, f"{folder}/skipped_pages/{extractor}", years
        ),
    )
    return written.filter(F.col("year").isin(*years))
