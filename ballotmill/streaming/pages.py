"""Streaming jobs that extract data from municipality pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_TURNOUT_COLUMNS
from ballotmill.functions.batches import limit_arrow_batch_size
from ballotmill.operators import extraction
from ballotmill.operators.fetches import FETCH_ORDER, get_latest_pages, is_usable
from ballotmill.operators.ranking import last_per_key
from ballotmill.operators.reuse import cached
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.merge_table import MergeTable
from ballotmill.streaming.runner import (
    AppendTable,
    deduplicate_fetches,
    read_stream,
    run_stream,
)

_CURRENT_PAGES_SCHEMA = (
    "url string, fetched_at timestamp, fetch_id bigint, "
    "parties array<struct<party_name: string, hlasy: string, procenta: string>>"
)


def stream_turnout_extraction(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Append the region name and turnout cells of each incoming fetch to ``turnout``, exactly once.

    A fetch that yields no row is written to ``turnout_rejects`` with the reject reason.
    """
    folder = resolve_output_folder(spark, out, "stream_turnout_extraction")
    fetch_columns = ["fetch_id", "url", "fetched_at"]
    fetches = read_stream(spark, source, "municipality_pages", files_per_batch)
    pages = extraction.extract_municipality_pages(
        fetches.withColumn("html", F.when(is_usable(), F.col("html")))
    )
    extracted_df = pages.select(
        *fetch_columns,
        extraction.region_name().alias("kraj_nazev"),
        *extraction.turnout_cells(MUNICIPALITY_TURNOUT_COLUMNS),
        extraction.municipality_reject_reasons()["turnout"].alias("reason"),
    )
    turnout = AppendTable(
        spark, f"{folder}/turnout", extracted_df.drop("reason").schema
    )
    rejects = AppendTable(
        spark,
        f"{folder}/turnout_rejects",
        extracted_df.select(*fetch_columns, "reason").schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            turnout.append(batch_df.filter(F.isnull("reason")), batch_id)
            rejects.append(batch_df.dropna(subset="reason"), batch_id)

    run_stream(deduplicate_fetches(extracted_df), turnout.path, process_batch)
    return turnout.read()


def stream_current_party_results(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain ``current_party_results`` with the party rows of each URL's latest usable page.

    A URL's rows are stored as one array, so a newer page replaces them atomically, even if it has
    fewer rows or none. An older page that arrives late has no effect.
    """
    path = f"{resolve_output_folder(spark, out, 'stream_current_party_results')}/current_party_results"
    keep_latest = partial(last_per_key, keys=["url"], order=FETCH_ORDER)
    table = MergeTable(
        spark, path, _CURRENT_PAGES_SCHEMA, keep_latest, bucket_by=["url"]
    )
    # A merge that compacts the table runs in this session, not in the stream's cloned session.
    limit_arrow_batch_size(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            extraction.extract_municipality_pages(get_latest_pages(batch_df)), batch_id
        )

    run_stream(
        read_stream(spark, source, "municipality_pages", files_per_batch).filter(
            is_usable()
        ),
        path,
        process_batch,
    )
    party_rows = table.read().select(
        "url", "fetch_id", F.posexplode("parties").alias("row_no", "party")
    )
    return extraction.with_blanks_as_zero(
        party_rows.select("url", "row_no", "fetch_id", "party.*")
    )
