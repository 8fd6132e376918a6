"""Data quality checks for join keys that silently drop or duplicate votes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_KEY, YEARS
from ballotmill.functions.numbers import to_count
from ballotmill.operators.joins import broadcast_if_short, deduplicate_with_counts
from ballotmill.operators.votes import VOTE_COUNT_SQL
from ballotmill.sources.tables import (
    RESULTS_SQL,
    SUMMARIES_SQL,
    Source,
    read_parties,
    read_regions,
    read_results,
    read_summaries,
    union_by_name,
)


def dimension_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the null and duplicate keys in the party, region and summary tables.

    ``n_versions`` counts the distinct rows per key: 1 means the rows are identical, more means they conflict.
    Region codes are compared in upper case.
    """

    def get_row_versions(df: DataFrame, table_name: Column, key: Column) -> DataFrame:
        deduplicated = deduplicate_with_counts(df, "n_rows")
        return deduplicated.select(
            table_name.alias("table_name"),
            key.cast("string").alias("key_value"),
            "n_rows",
        )

    all_versions = union_by_name(
        [
            get_row_versions(
                read_parties(spark, source), F.lit("parties"), F.col("strana_id")
            ),
            get_row_versions(
                read_regions(spark, source), F.lit("kraj_summary"), F.upper("kraj_id")
            ),
            get_row_versions(
                read_summaries(spark, source),
                F.format_string("election_summary_%d", "year"),
                F.col("obec_id"),
            ),
        ]
    )
    return (
        all_versions.groupBy("table_name", "key_value")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.isnull("key_value") | (F.col("n_rows") > 1))
    )


def join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count all result rows by their outcome in the unified view's inner joins.

    Each row gets the first matching outcome: ``null_key``, ``no_summary``, ``no_region``, ``no_party``,
    ``multiplied`` or ``once``. ``n_joined`` is the row count after the joins, and ``hlasy`` is the
    sum of parseable votes before the joins.
    """
    result_totals = (
        read_results(spark, source)
        .groupBy(*MUNICIPALITY_KEY, "strana_id")
        .agg(
            F.count("*").alias("n_rows"), F.sum(to_count(F.col("hlasy"))).alias("hlasy")
        )
    )
    region_counts = deduplicate_with_counts(
        broadcast_if_short(read_regions(spark, source)).select("kraj_id"), "n_regions"
    )
    place_counts = (
        read_summaries(spark, source)
        .join(region_counts, "kraj_id", "left")
        .groupBy(*MUNICIPALITY_KEY)
        .agg(F.sum(F.zeroifnull("n_regions")).alias("n_places"))
    )
    party_counts = deduplicate_with_counts(
        broadcast_if_short(read_parties(spark, source)).select("strana_id"), "n_parties"
    )
    n_matches = F.zeroifnull(F.col("n_places") * F.col("n_parties"))
    outcome = (
        F.when(F.isnull("obec_id") | F.isnull("strana_id"), "null_key")
        .when(F.isnull("n_places"), "no_summary")
        .when(F.col("n_places") == 0, "no_region")
        .when(F.isnull("n_parties"), "no_party")
        .when(n_matches > 1, "multiplied")
        .otherwise("once")
    )
    return (
        result_totals.join(place_counts, list(MUNICIPALITY_KEY), "left")
        .join(party_counts, "strana_id", "left")
        .groupBy("year", outcome.alias("outcome"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_rows") * n_matches).alias("n_joined"),
            F.zeroifnull(F.sum("hlasy")).alias("hlasy"),
        )
    )


_AUDITED_KEYS = {
    "parties": "strana_id",
    "kraj_summary": "upper(kraj_id)",
    **{f"election_summary_{year}": "obec_id" for year in YEARS},
}

DIMENSION_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS n_rows,
           count(DISTINCT {table}) AS n_versions
    FROM {table} GROUP BY key_value HAVING key_value IS NULL OR n_rows > 1
    """ for table, key in _AUDITED_KEYS.items())

JOIN_LOSS_AUDIT_SQL = f"""
WITH summary AS ({SUMMARIES_SQL}), matched AS (
    SELECT *,
        (SELECT count(*) FROM summary s WHERE s.year = r.year AND s.obec_id = r.obec_id) AS n_summaries,
        (SELECT count(*) FROM summary s JOIN kraj_summary USING (kraj_id)
         WHERE s.year = r.year AND s.obec_id = r.obec_id) AS n_places,
        (SELECT count(*) FROM parties p WHERE p.strana_id = r.strana_id) AS n_parties
    FROM ({RESULTS_SQL}) r
)
SELECT year,
       CASE WHEN obec_id IS NULL OR strana_id IS NULL THEN 'null_key'
            WHEN n_summaries = 0 THEN 'no_summary'
            WHEN n_places = 0 THEN 'no_region'
            WHEN n_parties = 0 THEN 'no_party'
            WHEN n_places * n_parties > 1 THEN 'multiplied'
            ELSE 'once' END AS outcome,
       count(*) AS n_rows, sum(n_places * n_parties)::BIGINT AS n_joined,
       coalesce(sum({VOTE_COUNT_SQL}), 0)::BIGINT AS hlasy
FROM matched GROUP BY ALL
"""
