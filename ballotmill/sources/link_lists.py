"""Read and write the link list as CSV, its delivery and export format."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.delimited import csv_fields, split_csv_records
from ballotmill.functions.numbers import to_non_negative_int
from ballotmill.sources.sinks import CSV, replace_partitions
from ballotmill.sources.tables import Source, read_table

# Maps each link list column to its CSV header.
LINK_HEADERS = {
    "kraj_id": "Kraj_ID",
    "kraj_nazev": "Kraj_Název",
    "okres_id": "Okres_ID",
    "okres_nazev": "Okres_Název",
    "obec_id": "Obec_ID",
    "obec_nazev": "Obec_Název",
    "url": "ps311_Obec_Link",
}

# Field values treated as null.
MISSING_VALUES = ("", "NA", "N/A", "null")

_MAX_ID_DIGITS = 18
_RECORDS_PER_BLOCK = 1000


def read_links(
    spark: SparkSession, source: Source, links_csv: str | None = None
) -> DataFrame:
    """Read the link list from ``links_csv`` by header name, or from the source table if no CSV is given."""
    if links_csv is None:
        return read_table(spark, source, "links")
    raw_df = spark.read.csv(
        str(links_csv), header=True, escape='"', multiLine=True, enforceSchema=False
    )
    return with_numeric_ids(
        raw_df.select(
            [
                _nullify_missing(raw_df[header]).alias(name)
                for name, header in LINK_HEADERS.items()
            ]
        )
    )


def write_yearly_links(
    yearly_links: DataFrame, path: str, years: Iterable[int]
) -> DataFrame:
    """Overwrite the CSV partitions for ``years`` and return all stored links."""
    stored_df = replace_partitions(
        yearly_links.withColumnsRenamed(LINK_HEADERS), path, "year", years, CSV
    )
    return stored_df.toDF(*yearly_links.columns)


def with_numeric_ids(links: DataFrame) -> DataFrame:
    """Cast the district and municipality ids to non-negative integers; invalid values become null."""
    return links.withColumns(
        {
            name: to_non_negative_int(F.col(name), _MAX_ID_DIGITS)
            for name in ("okres_id", "obec_id")
        }
    )


def parse_delivered_files(files: DataFrame) -> DataFrame:
    """Parse delivered CSV files into records, selecting the link columns by each file's own header.

    ``reason`` is null for a valid record. A record with more fields than its header is flagged
    ``too_many_fields``. A file that is empty or lacks a column yields one flagged row for its header.
    """
    records = F.col("records")
    header = F.col("header")
    has_required_columns = (
        F.size(F.array_except(F.lit(list(LINK_HEADERS.values())), header)) == 0
    )
    positions = [
        F.array_position(header, label).cast("int").alias(name)
        for name, label in LINK_HEADERS.items()
    ]
    validated_df = (
        files.withColumn("records", split_csv_records(F.col("content")))
        .withColumn("header", csv_fields(F.get(records, 0)))
        .withColumns(
            {
                "reason": F.when(header.isNull(), "empty_file").when(
                    ~has_required_columns, "missing_columns"
                ),
                "positions": F.struct(positions),
                "n_columns": F.size(header),
            }
        )
    )
    # Field parsing dominates the cost, so repartition to spread a large file's records across tasks.
    # Emitting the fields from a generator (explode) stops pushed-down filters from parsing them again.
    is_header = F.zeroifnull("record_no") == 0
    parsed_df = (
        validated_df.select(
            "*", F.posexplode_outer(records).alias("record_no", "record")
        )
        .filter(F.when(F.isnull("reason"), ~is_header).otherwise(is_header))
        .repartition("file_name", F.floor(F.col("record_no") / _RECORDS_PER_BLOCK))
        .withColumn("fields", F.explode(F.array(csv_fields(F.col("record")))))
    )
    return parsed_df.select(
        "file_name",
        "delivered_at",
        "record_no",
        "record",
        F.coalesce(
            "reason", F.when(F.size("fields") > F.col("n_columns"), "too_many_fields")
        ).alias("reason"),
        *(
            _nullify_missing(F.get("fields", F.col("positions")[name] - 1)).alias(name)
            for name in LINK_HEADERS
        ),
    )


def _nullify_missing(value: Column) -> Column:
    return F.when(~value.isin(*MISSING_VALUES), value)
