"""Streaming aggregations of election results from incoming precinct reports.

State between batches is stored in Parquet tables rather than in per-municipality streaming state,
which would put all of the capital's precincts into one value in one task. The tables are bucketed,
and a batch reads only the affected buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR
from ballotmill.operators.corrections import (
    CURRENT_REPORTS_SQL,
    REPORT_KEY,
    current_reports,
    precinct_table,
    valid_reports,
)
from ballotmill.operators.joins import join_lookup, join_skewed
from ballotmill.operators.ordering import position, with_window_columns
from ballotmill.operators.places import PLACES_SQL, get_municipality_places
from ballotmill.operators.reuse import materialize
from ballotmill.operators.votes import VALID_VOTE_ROWS_SQL, get_valid_vote_rows
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.merge_table import MergeTable
from ballotmill.sources.tables import read_summaries
from ballotmill.streaming.runner import (
    UpsertTable,
    build_key_filter,
    read_stream,
    run_stream,
)

_REGION_TOTALS_SCHEMA = "kraj_id string, strana_id bigint, hlasy bigint, n_rows bigint, last_reported_at timestamp"
_MUNICIPALITY_TOTALS_SCHEMA = (
    "obec_id bigint, strana_id bigint, hlasy bigint, n_precincts bigint"
)
_FIRST_REPORTS_SCHEMA = "obec_id bigint, okrsek bigint, reported_at timestamp"
_COMPLETION_SCHEMA = (
    "obec_id bigint, n_reported bigint, n_expected bigint, completed_at timestamp"
)


def stream_region_party_totals(
    spark: SparkSession,
    source: str,
    *,
    year: int = LATEST_YEAR,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Publish the running totals per region and party to ``region_party_totals`` after each batch.

    Duplicate and corrected reports are all included in the sums. Each batch is pre-aggregated by
    municipality before it is joined to the summary.
    """
    path = f"{resolve_output_folder(spark, out, 'stream_region_party_totals')}/region_party_totals/{year}"
    totals_table = MergeTable(
        spark,
        path,
        _REGION_TOTALS_SCHEMA,
        lambda rows: _aggregate_totals(rows, "kraj_id"),
        max_changes=0,
    )
    regions_df = get_municipality_places(read_summaries(spark, source, [year]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.merge(
            _aggregate_totals(batch_df, "obec_id").join(regions_df, "obec_id", "left"),
            batch_id,
        )

    reports = get_valid_vote_rows(
        read_stream(spark, source, f"party_results_{year}", files_per_batch)
    ).select(
        "obec_id",
        "strana_id",
        "hlasy",
        F.lit(1).alias("n_rows"),
        F.col("reported_at").alias("last_reported_at"),
    )
    run_stream(reports, path, process_batch)
    return totals_table.read()


def stream_corrected_totals(
    spark: SparkSession,
    source: str,
    *,
    year: int = LATEST_YEAR,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain vote totals per municipality and party in ``corrected_totals``, applying corrections.

    Only a precinct's latest valid report counts. Each batch updates the totals by the delta between
    its reports and those they replace, so a city's other precincts are not re-aggregated.
    """
    path = f"{resolve_output_folder(spark, out, 'stream_corrected_totals')}/corrected_totals/{year}"
    current_reports_table = precinct_table(spark, f"{path}/current_reports")
    totals_table = MergeTable(
        spark, path, _MUNICIPALITY_TOTALS_SCHEMA, _apply_deltas, bucket_by=["obec_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            # Skip the lookup for the first batch: it is usually the largest and has no reports to replace.
            current_reports_table.merge(batch_df, batch_id)
            totals_table.merge(
                current_reports_table.read().withColumn("n_precincts", F.lit(1)),
                batch_id,
            )
            return
        # Merge the totals first: until they are committed, a replayed batch must still see the old reports.
        incoming_df = materialize(current_reports(batch_df))
        totals_table.merge(
            _compute_deltas(
                incoming_df,
                current_reports_table.look_up(
                    incoming_df, build_key_filter(incoming_df, REPORT_KEY)
                ),
            ),
            batch_id,
        )
        current_reports_table.merge(incoming_df, batch_id)

    run_stream(
        valid_reports(
            read_stream(spark, source, f"party_results_{year}", files_per_batch)
        ),
        path,
        process_batch,
    )
    return totals_table.read()


def stream_municipality_completion(
    spark: SparkSession,
    source: str,
    *,
    year: int = LATEST_YEAR,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain reported precinct counts and completion times in ``municipality_completion``.

    ``completed_at`` is when the number of distinct reporting precincts reached the summary's expected
    count, regardless of their votes. It can move earlier when a report arrives late.
    """
    path = f"{resolve_output_folder(spark, out, 'stream_municipality_completion')}/municipality_completion/{year}"
    first_reports_table = MergeTable(
        spark,
        f"{path}/first_reports",
        _FIRST_REPORTS_SCHEMA,
        _get_first_reports,
        bucket_by=["obec_id"],
    )
    completion_table = UpsertTable(spark, path, _COMPLETION_SCHEMA, ["obec_id"])
    summaries_df = read_summaries(spark, source, [year]).filter(
        F.col("okrsky_celkem") > 0
    )
    expected_counts_df = summaries_df.groupBy("obec_id").agg(
        F.max("okrsky_celkem").alias("n_expected")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_reports_table.merge(batch_df, batch_id)
        precincts_df = (
            _look_up_batch_precincts(batch_df, first_reports_table)
            if batch_id
            else first_reports_table.read()
        )
        joined_df = join_skewed(
            precincts_df, expected_counts_df, ["obec_id"], ["okrsek"], "left"
        )
        ranked_df = with_window_columns(
            joined_df, ["obec_id"], ["reported_at", "okrsek"], turn=position()
        )
        completion_df = ranked_df.groupBy("obec_id", "n_expected").agg(
            F.count("*").alias("n_reported"),
            F.max(
                F.when(F.col("turn") == F.col("n_expected"), F.col("reported_at"))
            ).alias("completed_at"),
        )
        completion_table.upsert(completion_df, batch_id)

    reports = read_stream(spark, source, f"party_results_{year}", files_per_batch)
    run_stream(
        reports.select("obec_id", "okrsek", "reported_at").dropna(), path, process_batch
    )
    return completion_table.read()


def _aggregate_totals(rows: DataFrame, location_col: str) -> DataFrame:
    return rows.groupBy(location_col, "strana_id").agg(
        F.sum("hlasy").alias("hlasy"),
        F.sum("n_rows").alias("n_rows"),
        F.max("last_reported_at").alias("last_reported_at"),
    )


def _compute_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute each incoming report's delta to its municipality's vote total and precinct count."""
    report_struct = F.struct("reported_at", "hlasy")
    return incoming_df.join(
        existing_df.select(*REPORT_KEY, report_struct.alias("old")),
        list(REPORT_KEY),
        "left",
    ).select(
        "obec_id",
        "strana_id",
        (F.greatest(report_struct, "old")["hlasy"] - F.zeroifnull("old.hlasy")).alias(
            "hlasy"
        ),
        F.isnull("old").cast("bigint").alias("n_precincts"),
    )


def _apply_deltas(rows: DataFrame) -> DataFrame:
    """Sum totals and their deltas. Every total has at least one precinct, so only no-op deltas are dropped."""
    return (
        rows.groupBy("obec_id", "strana_id")
        .agg(F.sum("hlasy").alias("hlasy"), F.sum("n_precincts").alias("n_precincts"))
        .filter((F.col("hlasy") != 0) | (F.col("n_precincts") != 0))
    )


def _get_first_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy("obec_id", "okrsek").agg(
        F.min("reported_at").alias("reported_at")
    )


def _look_up_batch_precincts(
    batch_df: DataFrame, first_reports_table: MergeTable
) -> DataFrame:
    keys_df = materialize(batch_df.select("obec_id").distinct())
    return first_reports_table.look_up(
        keys_df,
        lambda existing_df: join_lookup(
            existing_df, keys_df, ["obec_id"], ["okrsek"], "left_semi"
        ),
    )


REGION_PARTY_TOTALS_SQL = f"""
SELECT kraj_id, strana_id, sum(hlasy)::BIGINT AS hlasy, count(*) AS n_rows, max(reported_at) AS last_reported_at
FROM ({VALID_VOTE_ROWS_SQL}) LEFT JOIN ({PLACES_SQL}) USING (year, obec_id) WHERE year = 2021 GROUP BY ALL
"""

CORRECTED_TOTALS_SQL = f"""
SELECT obec_id, strana_id, sum(hlasy)::BIGINT AS hlasy, count(*) AS n_precincts
FROM ({CURRENT_REPORTS_SQL}) WHERE year = 2021 GROUP BY ALL
"""

MUNICIPALITY_COMPLETION_SQL = """
WITH precincts AS (
    SELECT obec_id, okrsek, min(reported_at) AS first_at FROM party_results_2021
    WHERE obec_id IS NOT NULL AND okrsek IS NOT NULL AND reported_at IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT obec_id, max(okrsky_celkem) AS n_expected FROM election_summary_2021 WHERE okrsky_celkem > 0 GROUP BY ALL
)
SELECT obec_id, count(*) AS n_reported, n_expected, list(first_at ORDER BY first_at)[n_expected] AS completed_at
FROM precincts LEFT JOIN expected USING (obec_id) GROUP BY obec_id, n_expected
"""
