"""Ingest and upsert municipality page links, and derive the link list for each election year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import YEARS
from ballotmill.operators.fetches import YEARLY_LINKS_SQL, expand_links_by_year
from ballotmill.operators.joins import join_skewed
from ballotmill.operators.reuse import materialize
from ballotmill.sources import schemas
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.link_lists import (
    LINK_HEADERS,
    parse_delivered_files,
    read_links,
    with_numeric_ids,
    write_yearly_links,
)
from ballotmill.sources.merge_table import MergeTable
from ballotmill.sources.sinks import quarantine
from ballotmill.sources.stages import StageMarkers, fingerprint_rows
from ballotmill.sources.tables import Source, read_table, union_by_name

_DELIVERY_ORDER = ("delivered_at", "file_name", "record_no")
_STORED_LINKS_SCHEMA = f"{schemas.LINKS}, delivered_at timestamp, file_name string, record_no int, was_listed boolean"


def yearly_link_export(
    spark: SparkSession,
    source: Source,
    *,
    links_csv: str | None = None,
    years: Sequence[int] = YEARS,
    out: str | None = None,
) -> DataFrame:
    """Derive each election's link list from the 2017 list and write it as CSV under ``odkazy``.

    Links are read from ``links_csv`` if given, otherwise from the source table. Links without a URL
    are dropped; no other cleaning is applied. Only the outputs for ``years`` are overwritten.
    """
    links = expand_links_by_year(read_links(spark, source, links_csv), years)
    written = write_yearly_links(
        links,
        f"{resolve_output_folder(spark, out, 'yearly_link_export')}/odkazy",
        years,
    )
    return written.filter(F.col("year").isin(*years))


def link_csv_read(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Parse all delivered link files into one DataFrame of strings, using each file's own header.

    Files with a missing column and records that are too long are quarantined in ``rejected_link_records``.
    """
    records = parse_delivered_files(read_table(spark, source, "link_files"))
    quarantine(
        _get_rejected_records(records),
        f"{resolve_output_folder(spark, out, 'link_csv_read')}/rejected_link_records",
    )
    return records.filter(F.isnull("reason")).select("file_name", *LINK_HEADERS)


def link_list_upsert(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Upsert the delivered files into ``link_list``, a stored copy of the link list.

    The latest valid record for a municipality replaces all of its rows. ``action`` is relative to the
    initial list: ``kept``, ``updated`` or ``inserted``. Deliveries may be applied in any order and
    across multiple runs with the same ``out``. Records without a URL or a numeric ID are quarantined
    in ``invalid_link_records``. Each delivery is identified by a fingerprint of its files, so resuming
    or replaying it is idempotent.
    """
    folder = resolve_output_folder(spark, out, "link_list_upsert")
    target_table = MergeTable(
        spark, f"{folder}/link_list", _STORED_LINKS_SCHEMA, _get_latest_links
    )
    files = read_table(spark, source, "link_files")
    records = with_numeric_ids(parse_delivered_files(files))
    reject_reason = F.when(F.isnull("url"), "no_url").when(
        F.isnull("obec_id"), "bad_obec_id"
    )
    records = materialize(
        records.withColumn("reason", F.coalesce("reason", reject_reason))
    )
    batch = records.filter(F.isnull("reason")).withColumn("was_listed", F.lit(False))
    if target_table.next_batch_id() == 0:
        batch = union_by_name(
            [read_links(spark, source).withColumn("was_listed", F.lit(True)), batch]
        )
    delivery_id = fingerprint_rows(files)
    stages = StageMarkers(spark, f"{folder}/_finished_links/{delivery_id}", delivery_id)
    stages.run(
        "quarantine",
        quarantine,
        _get_rejected_records(records),
        f"{folder}/invalid_link_records/delivery={delivery_id}",
    )
    stages.run("merge", target_table.merge, batch)
    action = (
        F.when(F.isnull("file_name"), "kept")
        .when(F.col("was_listed"), "updated")
        .otherwise("inserted")
    )
    return target_table.read().select(
        *LINK_HEADERS, "file_name", action.alias("action")
    )


def _get_latest_links(rows: DataFrame) -> DataFrame:
    """Return the latest delivered record for each municipality, or all of its original rows if it has none."""
    is_delivered = F.col("file_name").isNotNull()
    payload = F.struct(
        [name for name in rows.columns if name not in ("obec_id", "was_listed")]
    )
    latest_links = (
        rows.groupBy("obec_id")
        .agg(
            F.max_by(payload, F.when(is_delivered, F.struct(*_DELIVERY_ORDER))).alias(
                "newest"
            ),
            F.bool_or("was_listed").alias("was_listed"),
            F.bool_or(is_delivered).alias("is_replaced"),
        )
        .filter("is_replaced")
        .select("obec_id", "newest.*", "was_listed")
    )
    original_links = rows.filter(~is_delivered)
    unchanged_links = join_skewed(
        original_links,
        latest_links.select("obec_id"),
        ["obec_id"],
        list(LINK_HEADERS),
        "left_anti",
    )
    return unchanged_links.unionByName(latest_links)


def _get_rejected_records(records: DataFrame) -> DataFrame:
    return records.dropna(subset="reason").select(
        "file_name", "record_no", "record", "reason"
    )


YEARLY_LINK_EXPORT_SQL = f"""
SELECT year, kraj_id, kraj_nazev, okres_id, okres_nazev, obec_id, obec_nazev, url FROM ({YEARLY_LINKS_SQL})
"""
