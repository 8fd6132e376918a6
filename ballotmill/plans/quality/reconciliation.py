"""Reconciliation checks between sources or pipelines that should produce the same vote counts.

Both sides are unioned and grouped rather than outer-joined: this takes one shuffle, allows partial
aggregation before it, and treats null keys as equal without extra handling.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR, MUNICIPALITY_KEY
from ballotmill.functions.numbers import to_count
from ballotmill.operators.fetches import join_pages, expand_links_by_year
from ballotmill.operators.joins import broadcast_if_short
from ballotmill.operators.places import get_party_names
from ballotmill.operators.votes import (
    VALID_VOTE_ROWS_SQL,
    get_valid_vote_rows,
    sum_municipality_votes,
)
from ballotmill.plans.reporting.regional import (
    REPORTS_OF_ALL_REGIONS_SQL,
    get_region_report_votes,
)
from ballotmill.plans.reporting.unified_view import (
    EXPORT_REGION,
    REGION_EXPORT_SQL,
    filter_region_rows,
    read_unified_rows,
)
from ballotmill.plans.scraping.loading import first_links, get_linked_party_rows
from ballotmill.plans.scraping.municipalities import read_current_pages
from ballotmill.plans.scraping.regions import (
    REGION_PAGES_YEAR,
    read_current_region_pages,
)
from ballotmill.sources.link_lists import read_links
from ballotmill.sources.tables import (
    SUMMARIES_SQL,
    Source,
    read_parties,
    read_results,
    read_summaries,
    union_by_name,
)


def valid_votes_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each municipality's summed party votes with the valid votes in its summary.

    ``status`` is ``no_results``, ``no_total``, ``match`` or ``differs``. If there are multiple
    summary rows, the maximum value is used.
    """
    votes = get_valid_vote_rows(read_results(spark, source)).select(
        *MUNICIPALITY_KEY, "hlasy"
    )
    reported_totals = (
        read_summaries(spark, source)
        .dropna(subset="obec_id")
        .select(*MUNICIPALITY_KEY, "platne_hlasy")
    )
    difference = F.col("hlasy") - F.col("platne_hlasy")
    status = (
        F.when(F.isnull("hlasy"), "no_results")
        .when(F.isnull("platne_hlasy"), "no_total")
        .when(difference == 0, "match")
        .otherwise("differs")
    )
    return (
        union_by_name([votes, reported_totals])
        .groupBy(*MUNICIPALITY_KEY)
        .agg(F.sum("hlasy").alias("hlasy"), F.max("platne_hlasy").alias("platne_hlasy"))
        .withColumns({"difference": difference, "status": status})
    )


def page_database_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List the parties whose votes on a municipality's pages differ from those in the result tables.

    Parties are matched by exact name, and a party missing on one side counts as 0 there. Municipalities
    without a page in a given year are not compared.
    """
    page_votes = (
        get_linked_party_rows(
            read_links(spark, source), read_current_pages(spark, source)
        )
        .select(*MUNICIPALITY_KEY, F.inline_outer("parties"))
        .select(
            *MUNICIPALITY_KEY,
            "party_name",
            F.zeroifnull(to_count(F.col("hlasy"))).alias("page_hlasy"),
        )
    )
    stored_votes = (
        sum_municipality_votes(read_results(spark, source))
        .join(
            get_party_names(broadcast_if_short(read_parties(spark, source))).dropna(),
            "strana_id",
        )
        .select(*MUNICIPALITY_KEY, "party_name", F.col("hlasy").alias("stored_hlasy"))
    )
    return (
        union_by_name([page_votes, stored_votes])
        .groupBy(*MUNICIPALITY_KEY, "party_name")
        .agg(
            F.sum("page_hlasy").alias("page_hlasy"),
            F.sum("stored_hlasy").alias("stored_hlasy"),
        )
        .withColumn(
            "has_page",
            F.count("page_hlasy").over(Window.partitionBy(*MUNICIPALITY_KEY)) > 0,
        )
        .fillna(0, ["page_hlasy", "stored_hlasy"])
        .filter(F.col("has_page") & (F.col("page_hlasy") != F.col("stored_hlasy")))
        .drop("has_page")
    )


def region_totals_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each party's votes on the region pages with the sum over that region's municipality pages.

    Regions and parties are matched by exact name, so a misspelling appears as a row with one side null.
    Each municipality is read from its first link, and only values that parse as counts are summed.
    """
    region_pages = read_current_region_pages(spark, source).dropna(subset="heading")
    region_votes = region_pages.select(
        "kraj_nazev", F.inline(F.flatten("party_tables"))
    )
    links = expand_links_by_year(
        first_links(read_links(spark, source)), [REGION_PAGES_YEAR]
    )
    municipality_votes = (
        join_pages(
            links, read_current_pages(spark, source, links).select("url", "parties")
        )
        .select("kraj_nazev", "obec_id", F.inline("parties"))
        .groupBy("kraj_nazev", "party_name", "obec_id")
        .agg(F.sum(to_count(F.col("hlasy"))).alias("local"))
    )
    return (
        union_by_name(
            [
                region_votes.select(
                    "kraj_nazev",
                    "party_name",
                    to_count(F.col("hlasy")).alias("regional"),
                ),
                municipality_votes,
            ]
        )
        .groupBy("kraj_nazev", "party_name")
        .agg(
            F.sum("regional").alias("region_hlasy"),
            F.sum("local").alias("municipality_hlasy"),
            (F.sum("regional") - F.sum("local")).alias("difference"),
            F.count("local").alias("n_municipalities"),
        )
        .dropna("all", subset=["region_hlasy", "municipality_hlasy"])
    )


def report_route_differences(
    spark: SparkSession, source: Source, *, region: str = EXPORT_REGION
) -> DataFrame:
    """List the mismatches between the regional report and the view's export for one region.

    The two differ in region membership, case sensitivity of region codes, null name handling and vote
    parsing. ``difference`` is ``report_only``, ``view_only`` or ``votes_differ``.
    """
    report_votes = get_region_report_votes(
        spark, source, region, LATEST_YEAR
    ).withColumnRenamed("hlasy", "report_hlasy")
    view_votes = filter_region_rows(
        read_unified_rows(spark, source, [region]), region
    ).select(
        F.col("year").cast("int"),
        F.col("obec_id").cast("bigint"),
        "party_name",
        F.col("hlasy").alias("view_hlasy"),
    )
    difference = (
        F.when(F.isnull("view_hlasy"), "report_only")
        .when(F.isnull("report_hlasy"), "view_only")
        .when(F.col("report_hlasy") != F.col("view_hlasy"), "votes_differ")
    )
    return (
        union_by_name([report_votes, view_votes])
        .groupBy(*MUNICIPALITY_KEY, "party_name")
        .agg(
            F.sum("report_hlasy").alias("report_hlasy"),
            F.sum("view_hlasy").alias("view_hlasy"),
        )
        .withColumn("difference", difference)
        .dropna(subset="difference")
    )


VALID_VOTES_RECONCILIATION_SQL = f"""
SELECT year, obec_id, hlasy, platne_hlasy, hlasy - platne_hlasy AS difference,
       CASE WHEN hlasy IS NULL THEN 'no_results' WHEN platne_hlasy IS NULL THEN 'no_total'
            WHEN hlasy = platne_hlasy THEN 'match' ELSE 'differs' END AS status
FROM (SELECT year, obec_id, sum(hlasy)::BIGINT AS hlasy FROM ({VALID_VOTE_ROWS_SQL}) GROUP BY ALL)
FULL JOIN (
    SELECT year, obec_id, max(platne_hlasy) AS platne_hlasy
    FROM ({SUMMARIES_SQL}) WHERE obec_id IS NOT NULL GROUP BY ALL
) USING (year, obec_id)
"""

REPORT_ROUTE_DIFFERENCES_SQL = f"""
WITH report AS (SELECT * FROM ({REPORTS_OF_ALL_REGIONS_SQL}) WHERE region = '{EXPORT_REGION}'), exported AS (
    SELECT year::INTEGER AS year, obec_id::BIGINT AS obec_id, party_name, sum(hlasy)::BIGINT AS hlasy
    FROM ({REGION_EXPORT_SQL}) GROUP BY ALL
)
SELECT coalesce(r.year, e.year) AS year, coalesce(r.obec_id, e.obec_id) AS obec_id,
       coalesce(r.party_name, e.party_name) AS party_name, r.hlasy AS report_hlasy, e.hlasy AS view_hlasy,
       CASE WHEN e.hlasy IS NULL THEN 'report_only' WHEN r.hlasy IS NULL THEN 'view_only'
            ELSE 'votes_differ' END AS difference
FROM report r
FULL JOIN exported e ON r.year = e.year AND r.obec_id = e.obec_id AND r.party_name IS NOT DISTINCT FROM e.party_name
WHERE r.hlasy IS DISTINCT FROM e.hlasy
"""
