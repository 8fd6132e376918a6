"""Result table maintenance: union yearly results, upsert corrections and track municipality history."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.elections import LATEST_YEAR, YEARS_WITH_TIMESTAMPS, YEARS
from ballotmill.operators.corrections import (
    CURRENT_REPORTS_SQL,
    invalid_reports,
    precinct_table,
    valid_reports,
)
from ballotmill.operators.places import PLACES_SQL, get_municipality_places
from ballotmill.session import run_concurrently
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.sinks import quarantine, replace_partitions
from ballotmill.sources.stages import StageMarkers, fingerprint_rows
from ballotmill.sources.tables import (
    RESULTS_SQL,
    Source,
    read_results,
    read_summaries,
    union_by_name,
)


def yearly_results_union(
    spark: SparkSession,
    source: Source,
    *,
    years: Sequence[int] = YEARS,
    out: str | None = None,
) -> DataFrame:
    """Union the raw yearly result tables into ``party_results_by_year`` and return the full table.

    Columns are matched by name. Only ``years`` are loaded, each overwriting its existing partition.
    """
    path = f"{resolve_output_folder(spark, out, 'yearly_results_union')}/party_results_by_year"
    return replace_partitions(read_results(spark, source, years), path, "year", years)


def precinct_results_upsert(
    spark: SparkSession,
    source: Source,
    *,
    years: Sequence[int] = YEARS_WITH_TIMESTAMPS,
    out: str | None = None,
) -> DataFrame:
    """Upsert the source's reports into ``precinct_results``, keeping one current count per precinct and party.

    Each run processes one batch; use the same ``out`` for all of them. Batches may arrive in any order:
    the latest valid report is kept. Invalid rows are quarantined in ``invalid_reports``. A batch is
    identified by a fingerprint of its rows, so resuming or replaying it is idempotent.
    """
    folder = resolve_output_folder(spark, out, "precinct_results_upsert")

    def upsert_year(year: int) -> DataFrame:
        table = precinct_table(spark, f"{folder}/precinct_results/{year}")
        results = read_results(spark, source, [year]).drop("year")
        fingerprint = fingerprint_rows(results)
        batch_partition = f"year={year}/delivery={fingerprint}"
        stages = StageMarkers(
            spark, f"{folder}/_finished_reports/{batch_partition}", fingerprint
        )
        stages.run(
            "quarantine",
            quarantine,
            invalid_reports(results),
            f"{folder}/invalid_reports/{batch_partition}",
        )
        stages.run("merge", table.merge, valid_reports(results))
        return table.read().select(F.lit(year).alias("year"), "*")

    return union_by_name(
        run_concurrently(
            spark, *(partial(upsert_year, year) for year in sorted(set(years)))
        )
    )


def municipality_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build a type 2 slowly changing dimension of each municipality's name, district and region.

    Each row covers consecutive elections with the same attributes. It is closed when an attribute
    changes or the municipality is missing from an election.
    """
    tracked_cols = ["obec_nazev", "okres_id", "kraj_id"]
    election_index = F.array_position(F.lit(list(YEARS)), F.col("year"))
    island_id = election_index - F.row_number().over(
        Window.partitionBy("obec_id", *tracked_cols).orderBy("year")
    )
    return (
        get_municipality_places(read_summaries(spark, source))
        .withColumn("run", island_id)
        .groupBy("obec_id", *tracked_cols, "run")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .select(
            "obec_id",
            "first_year",
            "last_year",
            *tracked_cols,
            (F.col("last_year") == LATEST_YEAR).alias("is_current"),
        )
    )


YEARLY_RESULTS_UNION_SQL = f"SELECT year, obec_id, okrsek, strana_id, hlasy, procenta, reported_at FROM ({RESULTS_SQL})"

PRECINCT_RESULTS_SQL = (
    f"SELECT * FROM ({CURRENT_REPORTS_SQL}) WHERE year IN (2017, 2021)"
)

MUNICIPALITY_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, (year - 4, obec_nazev, okres_id, kraj_id) IS DISTINCT FROM
              lag((year, obec_nazev, okres_id, kraj_id)) OVER (PARTITION BY obec_id ORDER BY year) AS is_first
    FROM ({PLACES_SQL})
), runs AS (
    SELECT *, max(year) FILTER (is_first) OVER (PARTITION BY obec_id ORDER BY year) AS first_year FROM marked
)
SELECT obec_id, first_year, max(year) AS last_year, obec_nazev, okres_id, kraj_id, max(year) = 2021 AS is_current
FROM runs GROUP BY ALL
"""
