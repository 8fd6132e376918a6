"""Streaming jobs that monitor a running crawl."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.numbers import integer_divide
from ballotmill.operators.fetches import has_failed
from ballotmill.operators.joins import join_lookup
from ballotmill.operators.ordering import running_min, with_window_columns
from ballotmill.operators.ranking import first_per_key
from ballotmill.operators.reuse import materialize
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.merge_table import MergeTable
from ballotmill.streaming.runner import (
    UpsertTable,
    deduplicate_fetches,
    read_stream,
    run_stream,
)

_MICROSECONDS_PER_SECOND = 1_000_000
_WINDOWS_SCHEMA = (
    "window_start timestamp, n_fetches bigint, n_transport_errors bigint, n_client_errors bigint, "
    "n_server_errors bigint, n_bytes bigint"
)
_ATTEMPTS_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp, status int"
_RECOVERIES_SCHEMA = (
    f"{_ATTEMPTS_SCHEMA}, recovered_at timestamp, recovered_fetch_id bigint"
)


def stream_fetch_health(
    spark: SparkSession,
    source: str,
    *,
    window_minutes: int = 15,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Upsert fetch, error and byte counts per time window into ``fetch_health`` to detect crawler blocking early."""
    path = f"{resolve_output_folder(spark, out, 'stream_fetch_health')}/fetch_health"
    fetches = read_stream(spark, source, "municipality_pages", files_per_batch)
    status = F.col("status")
    window_metrics = (
        deduplicate_fetches(
            fetches.select(
                "fetch_id",
                "fetched_at",
                status,
                F.octet_length("html").alias("n_bytes"),
            )
        )
        .groupBy(
            F.window("fetched_at", f"{window_minutes} minutes")["start"].alias(
                "window_start"
            )
        )
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(status.isNull()).alias("n_transport_errors"),
            F.count_if(status.between(400, 499)).alias("n_client_errors"),
            F.count_if(status.between(500, 599)).alias("n_server_errors"),
            F.sum(F.zeroifnull("n_bytes")).alias("n_bytes"),
        )
    )
    table = UpsertTable(spark, path, _WINDOWS_SCHEMA, ["window_start"], max_changes=0)
    run_stream(window_metrics, path, table.upsert, "update")
    return table.read()


def stream_fetch_recovery(
    spark: SparkSession,
    source: str,
    *,
    within_seconds: int = 3600,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain ``fetch_recoveries``, matching each failed fetch to the next successful fetch of its URL.

    The recovery columns are null if no success follows within ``within_seconds``. A success may
    arrive before its failure, so all attempts are stored, without their HTML, and each batch
    reprocesses those close in time. Both tables are bucketed by period to avoid a full history scan.
    """
    path = (
        f"{resolve_output_folder(spark, out, 'stream_fetch_recovery')}/fetch_recoveries"
    )
    bucket_keys = [_time_bucket(within_seconds)]
    attempts = MergeTable(
        spark,
        f"{path}/attempts",
        _ATTEMPTS_SCHEMA,
        lambda df: df.distinct(),
        bucket_by=bucket_keys,
    )
    keep_earliest = partial(
        first_per_key, keys=["fetch_id"], order=["recovered_at", "recovered_fetch_id"]
    )
    recoveries = MergeTable(
        spark, path, _RECOVERIES_SCHEMA, keep_earliest, bucket_by=bucket_keys
    )

    # A failure at the boundary of the reprocessed periods may not be matched to its success. This is
    # safe because the table keeps the earliest recovery found by any batch.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        attempts.merge(batch_df, batch_id)
        nearby_attempts = (
            _filter_nearby_attempts(batch_df, within_seconds, attempts)
            if batch_id
            else attempts.read()
        )
        recoveries.merge(
            find_first_recoveries(nearby_attempts, within_seconds), batch_id
        )

    run_stream(
        read_stream(spark, source, "municipality_pages", files_per_batch).drop("html"),
        path,
        process_batch,
    )
    delay = integer_divide(
        _microseconds_until(F.col("recovered_at")), F.lit(_MICROSECONDS_PER_SECOND)
    )
    return recoveries.read().select(
        "fetch_id", "url", "status", "recovered_fetch_id", delay.alias("wait_seconds")
    )


def find_first_recoveries(attempts: DataFrame, within_seconds: int) -> DataFrame:
    """Return the failed ``attempts`` with ``recovered_at`` and ``recovered_fetch_id``, null if unrecovered.

    A running minimum in descending time order finds the next success in one pass, whereas a
    self-join would pair every failure of a hot URL with every success. Failures sort first on tied
    timestamps, so a success must be strictly later.
    """
    success = F.when(~has_failed(), F.struct("fetched_at", "fetch_id"))
    latest_first = [-F.unix_micros("fetched_at"), ~has_failed(), F.col("fetch_id")]
    failures = with_window_columns(
        attempts, ["url"], latest_first, success=running_min(success)
    ).filter(has_failed())
    is_recovered = (
        _microseconds_until(F.col("success.fetched_at"))
        <= within_seconds * _MICROSECONDS_PER_SECOND
    )
    return failures.select(
        *attempts.columns,
        F.when(is_recovered, F.col("success.fetched_at")).alias("recovered_at"),
        F.when(is_recovered, F.col("success.fetch_id")).alias("recovered_fetch_id"),
    )


def _filter_nearby_attempts(
    df: DataFrame, seconds: int, attempts: MergeTable
) -> DataFrame:
    """Return the stored attempts that share a URL with a row of ``df`` in the same or an adjacent period."""
    period = _time_bucket(seconds)
    keys_df = materialize(
        df.select(
            "url", F.explode(F.sequence(period - 1, period + 1)).alias("period")
        ).distinct()
    )

    def filter_by_keys(stored_df: DataFrame) -> DataFrame:
        bucketed_df = stored_df.withColumn("period", period)
        return join_lookup(
            bucketed_df, keys_df, keys_df.columns, ["fetch_id"], "left_semi"
        ).drop("period")

    return attempts.look_up(
        keys_df.withColumn(
            "fetched_at", F.timestamp_seconds(F.col("period") * seconds)
        ),
        filter_by_keys,
    )


def _time_bucket(seconds: int) -> Column:
    return F.floor(F.unix_seconds("fetched_at") / seconds)


def _microseconds_until(end_time: Column) -> Column:
    return F.unix_micros(end_time) - F.unix_micros("fetched_at")


FETCH_HEALTH_SQL = """
SELECT to_timestamp(epoch_us(fetched_at) // 900000000 * 900) AS window_start, count(*) AS n_fetches,
       count(*) FILTER (status IS NULL) AS n_transport_errors,
       count(*) FILTER (status BETWEEN 400 AND 499) AS n_client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS n_server_errors,
       coalesce(sum(strlen(html)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM municipality_pages) GROUP BY ALL
"""

FETCH_RECOVERIES_SQL = """
WITH attempts AS (
    SELECT DISTINCT fetch_id, url, status, epoch_us(fetched_at) AS micros,
           coalesce(status BETWEEN 400 AND 599, true) AS failed
    FROM municipality_pages
)
SELECT failure.fetch_id, failure.url, failure.status, success.fetch_id AS recovered_fetch_id,
       (success.micros - failure.micros) // 1000000 AS wait_seconds
FROM attempts failure
LEFT JOIN attempts success ON success.url = failure.url AND NOT success.failed
    AND success.micros > failure.micros AND success.micros <= failure.micros + 3600000000
WHERE failure.failed
QUALIFY row_number() OVER (PARTITION BY failure.fetch_id ORDER BY success.micros, success.fetch_id) = 1
"""
