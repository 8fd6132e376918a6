"""Resolve each link to its latest usable page in the log of fetch attempts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.elections import YEARS
from ballotmill.functions.urls import url_for_year
from ballotmill.operators.joins import is_short, join_skewed
from ballotmill.operators.ranking import last_per_key

FETCH_ORDER = ("fetched_at", "fetch_id")


def has_failed() -> Column:
    """Check whether a fetch ended in a transport, client or server error."""
    return F.isnull("status") | F.col("status").between(400, 599)


def is_usable() -> Column:
    """Check whether a fetch returned HTML without an error. This is sufficient for municipality pages."""
    return ~has_failed() & F.col("html").isNotNull()


def is_plain_success() -> Column:
    """Check whether a fetch returned HTML with status 200. This is required for region pages."""
    return F.col("status").eqNullSafe(200) & F.col("html").isNotNull()


def expand_links_by_year(links: DataFrame, years: Iterable[int] = YEARS) -> DataFrame:
    """Explode each link with a non-null URL into one row per year, rewriting the URL for that year."""
    expanded = links.filter(F.col("url").isNotNull()).select(
        F.explode(F.lit(sorted(set(years)))).alias("year"), "*"
    )
    return expanded.withColumn("url", url_for_year(F.col("url"), F.col("year")))


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest usable fetch of each URL.

    Each task keeps only one page per URL before the shuffle, regardless of how often it was fetched.
    """
    return last_per_key(
        fetches.filter(is_usable()).select("url", *FETCH_ORDER, "html"),
        ["url"],
        FETCH_ORDER,
    )


def get_latest_pages_for_links(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return ``get_latest_pages`` for the URLs in ``links``. A small list is broadcast to filter at scan time."""
    urls = links.select("url")
    if is_short(urls):
        return get_latest_pages(fetches.join(F.broadcast(urls), "url", "left_semi"))
    # Avoid a semi join: Spark may push it below the deduplication and shuffle all HTML for a URL to one task.
    return get_latest_pages(fetches).join(urls.distinct().hint("merge"), "url")


def join_pages(links: DataFrame, pages: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``links``, which may have duplicate URLs, to ``pages``, which has one row per URL.

    Links are never broadcast: Spark estimates their size from the compressed file, but they are far larger in memory.
    """
    return join_skewed(links, pages, ["url"], links.columns, how, may_broadcast=False)


def summarize_fetch_attempts(fetches: DataFrame) -> DataFrame:
    """Aggregate per URL: ``n_attempts``, whether any attempt ``has_page``, and the last attempt's time and status."""
    attempts = fetches.groupBy("url", *FETCH_ORDER, "status").agg(
        F.bool_or(is_usable()).alias("has_page")
    )
    return attempts.groupBy("url").agg(
        F.count("*").alias("n_attempts"),
        F.bool_or("has_page").alias("has_page"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", F.struct(*FETCH_ORDER)).alias("last_status"),
    )


YEARLY_LINKS_SQL = """
SELECT year, links.* REPLACE (replace(url, 'ps2017nss', path) AS url)
FROM links, (VALUES (2013, 'ps2013'), (2017, 'ps2017nss'), (2021, 'ps2021')) elections(year, path)
WHERE url IS NOT NULL
"""

USABLE_FETCHES_SQL = """
SELECT DISTINCT * FROM municipality_pages WHERE html IS NOT NULL AND status NOT BETWEEN 400 AND 599
"""
