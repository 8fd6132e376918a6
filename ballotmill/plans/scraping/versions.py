"""Detect page changes between consecutive fetches.

Fetches are compared by SHA-256 digest, so sorting them shuffles a few bytes per fetch instead of the HTML.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.numbers import to_count
from ballotmill.operators import ordering
from ballotmill.operators.extraction import extract_municipality_pages
from ballotmill.operators.fetches import FETCH_ORDER, USABLE_FETCHES_SQL, is_usable
from ballotmill.operators.joins import bloom_prefilter
from ballotmill.operators.reuse import materialize
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import overwrite
from ballotmill.sources.tables import Source, read_table


def page_store_compaction(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Compact the fetch log into ``page_versions``, an SCD Type 2 table with one row per page version.

    A version covers consecutive usable fetches of a URL with identical HTML; reverting to earlier
    content starts a new version. The ``html`` column is written but dropped from the returned DataFrame.
    """
    fetches = read_table(spark, source, "municipality_pages").filter(is_usable())
    version_starts = _get_changed_fetches(
        fetches, fetch_no=ordering.position(), n_of_url=ordering.group_size()
    )
    versions = ordering.with_window_columns(
        version_starts,
        ["url"],
        ["fetch_no"],
        version_no=ordering.position(),
        next=ordering.lead_value(F.struct("fetched_at", "fetch_no")),
    )
    page_versions = _with_html(versions, fetches).select(
        "url",
        "version_no",
        "fetch_id",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        (F.coalesce("next.fetch_no", F.col("n_of_url") + 1) - F.col("fetch_no")).alias(
            "n_fetches"
        ),
        F.octet_length("html").cast("bigint").alias("n_bytes"),
        "html",
    )
    return overwrite(
        page_versions,
        f"{resolve_output_folder(spark, out, 'page_store_compaction')}/page_versions",
    ).drop("html")


def page_revision_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parties whose vote counts differ between consecutive usable fetches of a URL.

    The old or new count is null if the party is absent or has only blank or unparseable votes. Only the
    pages immediately before and after an HTML change are parsed, and each is parsed once.
    """
    fetches = read_table(spark, source, "municipality_pages").filter(is_usable())
    revisions = _get_changed_fetches(
        fetches, old_id=ordering.lag_value(F.col("fetch_id"))
    ).dropna(subset="old_id")

    # A fetch is the new page in at most one revision and the old page in at most one.
    exploded_ids = F.explode(F.array("old_id", "fetch_id"))
    revision_fetches = revisions.select(
        "url", F.col("fetch_id").alias("revision"), exploded_ids.alias("fetch_id")
    )
    fetches_to_parse = revision_fetches.groupBy("fetch_id").agg(
        F.collect_list(F.struct("url", "revision")).alias("revisions")
    )
    records = (
        extract_municipality_pages(_with_html(fetches_to_parse, fetches))
        .select("fetch_id", "parties", F.inline("revisions"))
        .select(
            "url",
            "revision",
            (F.col("fetch_id") == F.col("revision")).alias("is_new"),
            F.inline("parties"),
        )
    )
    votes = to_count(F.col("hlasy"))
    is_new = F.col("is_new")
    return (
        records.groupBy("url", F.col("revision").alias("fetch_id"), "party_name")
        .agg(
            F.sum(F.when(~is_new, votes)).alias("old_hlasy"),
            F.sum(F.when(is_new, votes)).alias("new_hlasy"),
        )
        .filter(~F.col("old_hlasy").eqNullSafe(F.col("new_hlasy")))
    )


def _get_changed_fetches(
    fetches: DataFrame, **window_columns: ordering.RangeWindowFunction
) -> DataFrame:
    """Return each URL's first fetch and every fetch whose HTML differs from the previous one.

    ``window_columns`` are computed over all fetches of the URL, before unchanged ones are filtered out.
    """
    digest = F.col("digest")
    digests = fetches.select(
        "url", *FETCH_ORDER, F.unhex(F.sha2("html", 256)).alias("digest")
    ).distinct()
    windowed = ordering.with_window_columns(
        digests,
        ["url"],
        FETCH_ORDER,
        digest_before=ordering.lag_value(digest),
        **window_columns,
    )
    return windowed.filter(~digest.eqNullSafe(F.col("digest_before"))).drop(
        "digest", "digest_before"
    )


def _with_html(selected_fetches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join ``html`` to the selected fetches. A Bloom filter prunes other fetches at the scan, before deduplication."""
    selected_fetches = materialize(selected_fetches)
    html_bodies = bloom_prefilter(
        fetches.select("fetch_id", "html"), selected_fetches, "fetch_id"
    )
    return selected_fetches.join(html_bodies.dropDuplicates(["fetch_id"]), "fetch_id")


PAGE_VERSIONS_SQL = f"""
WITH marked AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS is_first
    FROM ({USABLE_FETCHES_SQL})
), numbered AS (
    SELECT *, (sum(is_first::INT) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id))::BIGINT AS version_no
    FROM marked
), versions AS (
    SELECT url, version_no, min(fetch_id) FILTER (is_first) AS fetch_id, min(fetched_at) AS valid_from,
           count(*) AS n_fetches, min(strlen(html)) AS n_bytes
    FROM numbered GROUP BY url, version_no
)
SELECT url, version_no, fetch_id, valid_from,
       lead(valid_from) OVER (PARTITION BY url ORDER BY version_no) AS valid_to, n_fetches, n_bytes
FROM versions
"""
