"""Validate and deduplicate precinct reports. A correction replaces the earlier count instead of adding to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.numbers import to_count
from ballotmill.operators.votes import (
    VALID_VOTE_ROWS_SQL,
    get_valid_vote_rows,
    filter_precinct_rows,
)
from ballotmill.sources.merge_table import MergeTable

REPORT_KEY = ("obec_id", "okrsek", "strana_id")
_REPORT_SCHEMA = "obec_id bigint, okrsek bigint, strana_id bigint, hlasy bigint, reported_at timestamp"


def valid_reports(results: DataFrame) -> DataFrame:
    """Return the typed result rows that have a complete key and a parseable vote count."""
    return get_valid_vote_rows(filter_precinct_rows(results)).select(
        *REPORT_KEY, "hlasy", "reported_at"
    )


def invalid_reports(results: DataFrame) -> DataFrame:
    """Return the raw result rows that have a null key or an unparseable vote count, adding a ``reason``."""
    has_null_key = F.greatest(*map(F.isnull, REPORT_KEY))
    reason = F.when(has_null_key, "null_key").when(
        to_count(F.col("hlasy")).isNull(), "unreadable_votes"
    )
    return results.withColumn("reason", reason).dropna(subset="reason")


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per precinct and party. Null timestamps rank oldest; the higher vote count wins ties."""
    latest = F.max(F.struct("reported_at", "hlasy")).alias("latest")
    return (
        reports.groupBy(*REPORT_KEY)
        .agg(latest)
        .select(*REPORT_KEY, "latest.hlasy", "latest.reported_at")
    )


def precinct_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the merge table that stores the latest reports of one election."""
    return MergeTable(
        spark, path, _REPORT_SCHEMA, current_reports, bucket_by=["obec_id", "okrsek"]
    )


CURRENT_REPORTS_SQL = f"""
SELECT year, obec_id, okrsek, strana_id, hlasy, reported_at
FROM ({VALID_VOTE_ROWS_SQL}) WHERE okrsek IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY year, obec_id, okrsek, strana_id ORDER BY reported_at DESC NULLS LAST, hlasy DESC
) = 1
"""
