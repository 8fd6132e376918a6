"""Data quality audits for pages that extract without error but contain incorrect data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.numbers import to_count, to_count_or_zero
from ballotmill.functions.text import squeeze_white_space
from ballotmill.operators import extraction
from ballotmill.operators.fetches import join_pages, expand_links_by_year
from ballotmill.plans.scraping.municipalities import read_current_pages
from ballotmill.sources.link_lists import read_links
from ballotmill.sources.tables import Source


def page_totals_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the current pages whose party votes do not sum to their reported total of valid votes.

    A truncated page still yields party rows, and zero-filling then hides the missing ones; this audit
    reports it as a negative ``difference``. ``n_unreadable`` counts party rows with non-numeric votes.
    """
    votes = F.transform("parties.hlasy", to_count_or_zero)
    return (
        read_current_pages(spark, source)
        .filter(extraction.has_turnout())
        .withColumn("votes", F.array_compact(votes))
        .select(
            "url",
            "fetch_id",
            F.size("parties").alias("n_parties"),
            (F.size("parties") - F.size("votes")).alias("n_unreadable"),
            F.aggregate("votes", F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
                "hlasy"
            ),
            to_count(extraction.turnout_cell("platne_hlasy")).alias("platne_hlasy"),
        )
        .withColumn("difference", F.col("hlasy") - F.col("platne_hlasy"))
        .filter(F.col("difference") != 0)
    )


def page_heading_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the links whose region, district or municipality name does not match the page's headings.

    Extracted rows take their location from the 2017 link list, so a link to the wrong page, or a place
    that was renamed or reassigned in another year, would otherwise go unnoticed. Whitespace differences
    are ignored, and a name missing on either side is not compared.
    """

    def build_name_pair(column: str, label: str) -> Column:
        heading = F.get(F.filter("headings", lambda text: text.startswith(label)), 0)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("link_name"),
            F.substr(heading, F.lit(len(label) + 1)).alias("page_name"),
        )

    name_pairs = F.array(
        [
            build_name_pair(column, label)
            for column, label in extraction.HEADING_LABELS.items()
        ]
    )
    links = expand_links_by_year(read_links(spark, source))
    return (
        join_pages(links, read_current_pages(spark, source, links))
        .select("year", "obec_id", "url", F.inline(name_pairs))
        .filter(
            squeeze_white_space(F.col("link_name"))
            != squeeze_white_space(F.col("page_name"))
        )
        .distinct()
    )
