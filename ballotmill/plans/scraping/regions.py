"""Extract turnout, party results and vote count history from region pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import TURNOUT_COLUMNS
from ballotmill.functions.numbers import COUNT_DIGITS, to_count, to_non_negative_int
from ballotmill.functions.urls import REGION_URL_TEMPLATE, fill_template
from ballotmill.operators import extraction
from ballotmill.operators.fetches import FETCH_ORDER, get_latest_pages, is_plain_success
from ballotmill.operators.ordering import running_max, with_window_columns
from ballotmill.operators.reuse import materialize
from ballotmill.session import run_concurrently
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import CSV, overwrite, quarantine
from ballotmill.sources.tables import Source, read_table

FIRST_REGION, LAST_REGION = 1, 15
REGION_PAGES_YEAR = 2017

# Czech column headers that downstream dashboards expect in the two regional files.
TURNOUT_HEADER = (
    "Kraj ID",
    "Kraj Název",
    "Okrsky celkem",
    "Okrsky zpr",
    "Okrsky %",
    "Voliči",
    "Vydané obálky",
    "Účast (%)",
    "Odevzdané obálky",
    "Platné hlasy",
    "Platné hlasy (%)",
)
PARTY_HEADER = (
    "Kraj ID",
    "Město",
    "Číslo strany",
    "Název strany",
    "Hlasy celkem",
    "Hlasy v %",
)


def region_scrape_run(
    spark: SparkSession,
    source: Source,
    *,
    url_template: str = REGION_URL_TEMPLATE,
    first_region: int = FIRST_REGION,
    last_region: int = LAST_REGION,
    out: str | None = None,
) -> DataFrame:
    """Write both regional CSV files with Czech headers in a single pass over each region's latest page.

    The files are ``general_info`` and ``party_results``, and ``region_rejects`` records why a region is missing from
    either. Returns the extraction outcomes for each region, with row counts and vote totals from the written files.
    """
    folder = resolve_output_folder(spark, out, "region_scrape_run")
    reject_reasons = extraction.region_reject_reasons()
    pages = read_current_region_pages(
        spark, source, url_template, first_region, last_region
    )

    def write_csv(
        df: DataFrame, header: tuple[str, ...], output_name: str
    ) -> DataFrame:
        return overwrite(df.toDF(*header), f"{folder}/{output_name}", CSV).toDF(
            *df.columns
        )

    turnout, parties, _ = run_concurrently(
        spark,
        partial(
            write_csv, _extract_turnout_rows(pages), TURNOUT_HEADER, "general_info"
        ),
        partial(write_csv, _extract_party_rows(pages), PARTY_HEADER, "party_results"),
        partial(
            quarantine,
            extraction.list_rejects(pages, ["kraj_id", "url"], reject_reasons),
            f"{folder}/region_rejects",
        ),
    )
    outcomes = [
        F.coalesce(reason, F.lit("ok")).alias(f"{extractor}_outcome")
        for extractor, reason in reject_reasons.items()
    ]
    total_votes = F.sum(to_non_negative_int(F.col("hlasy"), COUNT_DIGITS)).alias(
        "hlasy"
    )
    return (
        pages.select("kraj_id", "fetch_id", *outcomes)
        .join(turnout.select("kraj_id", "platne_hlasy"), "kraj_id", "left")
        .join(
            parties.groupBy("kraj_id").agg(
                F.count("*").alias("n_party_rows"), total_votes
            ),
            "kraj_id",
            "left",
        )
        .fillna({"n_party_rows": 0, "hlasy": 0})
    )


def region_scrape_turnout(
    spark: SparkSession,
    source: Source,
    *,
    url_template: str = REGION_URL_TEMPLATE,
    first_region: int = FIRST_REGION,
    last_region: int = LAST_REGION,
    out: str | None = None,
) -> DataFrame:
    """Write the turnout row of each region's latest page to the CSV ``general_info``.

    Values remain strings, with thousands separators removed. A region whose page is missing or malformed
    is recorded in ``skipped_regions/turnout``; there is no fallback to an older page.
    """
    folder = resolve_output_folder(spark, out, "region_scrape_turnout")
    pages = read_current_region_pages(
        spark, source, url_template, first_region, last_region
    )
    return _publish(
        _extract_turnout_rows(pages), pages, "turnout", folder, "general_info"
    )


def region_scrape_party_results(
    spark: SparkSession,
    source: Source,
    *,
    url_template: str = REGION_URL_TEMPLATE,
    first_region: int = FIRST_REGION,
    last_region: int = LAST_REGION,
    out: str | None = None,
) -> DataFrame:
    """Write the first party table of each region's latest page to the CSV ``party_results``.

    Blank and malformed cells are passed through unchanged. Regions without rows are recorded in
    ``skipped_regions/parties``. Use ``region_results_all_tables`` to include the remaining party tables.
    """
    folder = resolve_output_folder(spark, out, "region_scrape_party_results")
    pages = read_current_region_pages(
        spark, source, url_template, first_region, last_region
    )
    return _publish(
        _extract_party_rows(pages), pages, "parties", folder, "party_results"
    )


def region_results_all_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Extract all party tables from every fetched region page that has a heading.

    Long party lists continue in a second table. ``table_no`` starts at 0 for the turnout table,
    and ``row_no`` is counted from the first header row of each table.
    """
    pages = (
        _read_all_region_pages(spark, source)
        .dropna(subset="heading")
        .select(
            "fetch_id", extraction.region_name().alias("kraj_nazev"), "party_tables"
        )
        .dropDuplicates(["fetch_id"])
    )
    party_tables = pages.select(
        "fetch_id",
        "kraj_nazev",
        F.posexplode("party_tables").alias("offset", "parties"),
    )
    party_rows = party_tables.select(
        "fetch_id",
        (F.col("offset") + 1).alias("table_no"),
        "kraj_nazev",
        F.inline("parties"),
    )
    return party_rows.select(
        "fetch_id", "table_no", "row_no", "kraj_nazev", *extraction.PARTY_COLUMNS
    )


def region_page_rejects(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Write every region fetch that produces no turnout or no party rows, with the first matching reject reason.

    The reasons are ``fetch_failed``, ``parse_failed``, ``no_heading``, ``no_table`` and ``too_few_cells``.
    """
    fetches = read_table(spark, source, "region_pages")
    pages = extraction.extract_region_pages(
        fetches.withColumn("html", F.when(is_plain_success(), F.col("html")))
    )
    rejects = extraction.list_rejects(
        pages, ["fetch_id", "url"], extraction.region_reject_reasons()
    )
    return overwrite(
        rejects.distinct(),
        f"{resolve_output_folder(spark, out, 'region_page_rejects')}/region_page_rejects",
    )


def region_count_history(spark: SparkSession, source: Source) -> DataFrame:
    """Track each region's vote count progress across fetches and flag stale pages.

    ``best_zpr`` is the running maximum of counted precincts per URL. A page that reports fewer was
    served from a cache and is flagged ``is_stale``. Pages with unparseable counts are excluded.
    """
    count_columns = ["okrsky_celkem", "okrsky_zpr", "platne_hlasy"]
    count_exprs = [
        to_count(extraction.turnout_cell(name)).alias(name) for name in count_columns
    ]
    snapshots = (
        _read_all_region_pages(spark, source)
        .filter(extraction.has_turnout())
        .select("fetch_id", "url", "fetched_at", *count_exprs)
        .dropna(subset=count_columns)
        .distinct()
    )
    history = with_window_columns(
        snapshots, ["url"], FETCH_ORDER, best_zpr=running_max(F.col("okrsky_zpr"))
    )
    return history.withColumn("is_stale", F.col("okrsky_zpr") < F.col("best_zpr"))


def _read_all_region_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Parse all successful region fetches. Callers deduplicate afterwards to avoid shuffling HTML."""
    return extraction.extract_region_pages(
        read_table(spark, source, "region_pages").filter(is_plain_success())
    )


def read_current_region_pages(
    spark: SparkSession,
    source: Source,
    url_template: str = REGION_URL_TEMPLATE,
    first_region: int = FIRST_REGION,
    last_region: int = LAST_REGION,
) -> DataFrame:
    """Return the latest parsed page for each region ID, with null page columns if the region has no page."""
    region_id = F.col("id")
    regions = spark.range(first_region, last_region + 1, numPartitions=1).select(
        region_id.cast("string").alias("kraj_id"),
        fill_template(url_template, region_id).alias("url"),
    )
    fetches = read_table(spark, source, "region_pages").filter(is_plain_success())
    pages = extraction.extract_region_pages(
        get_latest_pages(fetches.join(F.broadcast(regions), "url", "left_semi"))
    )
    return materialize(
        regions.join(pages, "url", "left").withColumn(
            "kraj_nazev", extraction.region_name()
        )
    )


def _extract_turnout_rows(pages: DataFrame) -> DataFrame:
    return _filter_valid_pages(pages, "turnout").select(
        "kraj_id", "kraj_nazev", *extraction.turnout_cells(TURNOUT_COLUMNS)
    )


def _extract_party_rows(pages: DataFrame) -> DataFrame:
    return (
        _filter_valid_pages(pages, "parties")
        .select("kraj_id", "kraj_nazev", F.inline(F.get("party_tables", 0)))
        .drop("row_no")
    )


def _filter_valid_pages(pages: DataFrame, extractor: str) -> DataFrame:
    return pages.filter(extraction.region_reject_reasons()[extractor].isNull())


def _publish(
    df: DataFrame, pages: DataFrame, extractor: str, folder: str, output_name: str
) -> DataFrame:
    skipped_regions = extraction.list_rejects(
        pages, ["kraj_id", "url"], extraction.region_reject_reasons(), [extractor]
    )
    written, _ = run_concurrently(
        df.sparkSession,
        partial(overwrite, df, f"{folder}/{output_name}", CSV),
        partial(quarantine, skipped_regions, f"{folder}/skipped_regions/{extractor}"),
    )
    return written
