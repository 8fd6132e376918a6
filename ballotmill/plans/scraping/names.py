"""Profile scraped party names and fuzzy match them to party IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions import markup
from ballotmill.functions.text import fold_name
from ballotmill.operators import extraction
from ballotmill.operators.fetches import get_latest_pages, expand_links_by_year
from ballotmill.operators.joins import broadcast_if_short
from ballotmill.plans.scraping.municipalities import read_current_pages
from ballotmill.sources.link_lists import read_links
from ballotmill.sources.tables import Source, read_parties, read_table


def scraped_party_names(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each party name per year by scanning all HTML table rows.

    The turnout row has enough cells to be misread as a party, with its precinct count as the name.
    ``n_turnout_rows`` counts these false positives, which the other jobs exclude.
    """
    page = F.col("page")

    def extract_party_mention(row: Column, row_no: Column) -> Column:
        return F.struct(
            F.when(
                extraction.is_party_row(row), markup.get_cell_text(page, row, 1)
            ).alias("party_name"),
            markup.is_row_within(page, row_no, extraction.TURNOUT_TABLE_ID).alias(
                "is_turnout"
            ),
        )

    pages = extraction.with_outline(
        get_latest_pages(read_table(spark, source, "municipality_pages"))
    )
    mentions = pages.select(
        "url", F.transform(page["rows"], extract_party_mention).alias("mentions")
    )
    urls = (
        expand_links_by_year(read_links(spark, source)).select("year", "url").distinct()
    )
    counts_per_page = (
        urls.join(mentions, "url")
        .select("year", "url", F.inline("mentions"))
        .dropna(subset="party_name")
        .groupBy("year", "url", "party_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_turnout").alias("n_turnout_rows"),
        )
    )
    return counts_per_page.groupBy("year", "party_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_pages"),
        F.sum("n_turnout_rows").alias("n_turnout_rows"),
    )


def party_name_matching(
    spark: SparkSession, source: Source, *, max_distance: int = 3
) -> DataFrame:
    """Fuzzy match each party name on the current pages to the ID of the closest party.

    Accents, case and spacing are ignored. A name stays unmatched if its Levenshtein distance to
    every party exceeds ``max_distance``.
    """
    mentions = read_current_pages(spark, source).select(
        F.explode("parties.party_name").alias("scraped_name")
    )
    name_counts = mentions.groupBy("scraped_name").agg(F.count("*").alias("n_rows"))
    return match_names(name_counts, read_parties(spark, source), max_distance)


def match_names(names: DataFrame, parties: DataFrame, max_distance: int) -> DataFrame:
    """Add the closest party's ``strana_id`` and edit ``distance`` to distinct ``scraped_name`` rows.

    Ties are broken by the lowest ID. Name length is the blocking key: a name is compared only with
    party names whose length is within ``max_distance`` of its own. No matches are lost, because each
    edit changes the length by at most one.
    """
    party_lookup = (
        broadcast_if_short(parties)
        .dropna()
        .select("strana_id", fold_name(F.col("party_name")).alias("known"))
    )
    length_range = F.sequence(
        F.length("known") - max_distance, F.length("known") + max_distance
    )
    normalized_names = names.withColumn(
        "folded", fold_name(F.col("scraped_name"))
    ).withColumn("length", F.length("folded"))
    candidates = normalized_names.join(
        party_lookup.withColumn("length", F.explode(length_range)), "length", "left"
    ).withColumn("distance", F.levenshtein("folded", "known", max_distance))
    best_match = F.min(
        F.when(F.col("distance") >= 0, F.struct("distance", "strana_id"))
    )
    matched = candidates.groupBy(names.columns).agg(best_match.alias("best"))
    return matched.select(*names.columns, "best.strana_id", "best.distance")
