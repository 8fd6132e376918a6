"""Crawl progress reporting and the queue of URLs still to fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.numbers import to_count
from ballotmill.functions.text import remove_white_space
from ballotmill.operators.extraction import turnout_cell
from ballotmill.operators.fetches import (
    FETCH_ORDER,
    USABLE_FETCHES_SQL,
    YEARLY_LINKS_SQL,
    join_pages,
    summarize_fetch_attempts,
    is_usable,
    expand_links_by_year,
)
from ballotmill.operators.ranking import last_per_key
from ballotmill.plans.scraping.municipalities import read_current_pages
from ballotmill.sources.link_lists import read_links
from ballotmill.sources.tables import Source, read_table


def link_page_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest usable fetch for each link and election, so any value can be traced to its source.

    The fetch columns are null for links with no usable fetch.
    """
    fetches = read_table(spark, source, "municipality_pages").filter(is_usable())
    latest_fetches = last_per_key(
        fetches.withColumn("n_bytes", F.octet_length("html")).drop("html"),
        ["url"],
        FETCH_ORDER,
    )
    return join_pages(
        expand_links_by_year(read_links(spark, source)), latest_fetches, "left"
    )


def refetch_queue(spark: SparkSession, source: Source) -> DataFrame:
    """List the linked URLs that still need to be fetched, with their attempt counts.

    ``reason`` is ``never_fetched``, ``failed`` (every fetch failed) or ``count_unfinished`` (the
    latest page shows that not all precincts have been counted).
    """
    total_precincts, counted_precincts = (
        to_count(remove_white_space(turnout_cell(name)))
        for name in ("okrsky_celkem", "okrsky_zpr")
    )
    pages = read_current_pages(spark, source).select(
        "url", "has_page", (counted_precincts < total_precincts).alias("is_unfinished")
    )
    attempts = summarize_fetch_attempts(read_table(spark, source, "municipality_pages"))
    reason = (
        F.when(F.isnull("n_attempts"), "never_fetched")
        .when(F.isnull("has_page"), "failed")
        .when(F.col("is_unfinished"), "count_unfinished")
    )
    return (
        expand_links_by_year(read_links(spark, source))
        .select("url")
        .distinct()
        .join(attempts.select("url", "n_attempts", "last_status"), "url", "left")
        .join(pages, "url", "left")
        .select(
            "url",
            reason.alias("reason"),
            F.zeroifnull("n_attempts").alias("n_attempts"),
            "last_status",
        )
        .filter(F.col("reason").isNotNull())
    )


def crawl_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the linked, attempted and successfully fetched URLs per election and region code."""
    urls = (
        expand_links_by_year(read_links(spark, source))
        .select("year", "kraj_id", "url")
        .distinct()
    )
    return (
        urls.join(
            summarize_fetch_attempts(read_table(spark, source, "municipality_pages")),
            "url",
            "left",
        )
        .groupBy("year", "kraj_id")
        .agg(
            F.count("*").alias("n_urls"),
            F.count("n_attempts").alias("n_fetched"),
            F.count_if("has_page").alias("n_usable"),
            F.coalesce(F.sum("n_attempts"), F.lit(0)).alias("n_attempts"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )


LINK_PAGE_LOOKUP_SQL = f"""
SELECT * FROM ({YEARLY_LINKS_SQL})
LEFT JOIN (
    SELECT url, fetch_id, fetched_at, status, strlen(html) AS n_bytes FROM ({USABLE_FETCHES_SQL})
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (url)
"""

CRAWL_COVERAGE_SQL = f"""
SELECT year, kraj_id,
       count(DISTINCT url) AS n_urls,
       count(DISTINCT url) FILTER (fetch_id IS NOT NULL) AS n_fetched,
       count(DISTINCT url) FILTER (html IS NOT NULL AND status NOT BETWEEN 400 AND 599) AS n_usable,
       count(DISTINCT fetch_id) AS n_attempts,
       max(fetched_at) AS last_fetched_at
FROM ({YEARLY_LINKS_SQL}) LEFT JOIN municipality_pages USING (url)
GROUP BY year, kraj_id
"""
