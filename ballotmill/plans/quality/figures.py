"""Data quality checks for unparseable or inconsistent numeric values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_KEY, TURNOUT_COUNT_COLUMNS
from ballotmill.functions.numbers import (
    fails_strict_cast,
    to_count_or_zero,
    to_hundredths,
    to_int_lenient,
    to_int_strict,
)
from ballotmill.operators.joins import deduplicate_with_counts, join_skewed
from ballotmill.operators.ordering import compute_exact_medians
from ballotmill.operators.places import (
    MUNICIPALITY_TURNOUT_SQL,
    get_municipality_turnout,
)
from ballotmill.operators.reuse import materialize
from ballotmill.operators.votes import VOTE_COUNT_SQL
from ballotmill.plans.reporting.regional import LENIENT_VOTES_SQL
from ballotmill.plans.reporting.unified_view import STRICT_VOTES_SQL
from ballotmill.sources.tables import (
    RESULTS_SQL,
    SUMMARIES_SQL,
    Source,
    read_results,
    read_summaries,
)


def vote_text_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Report the parsed values and row count for each distinct raw vote string.

    The regional report uses the ``lenient`` value, the unified view uses ``strict``, and the page
    loader uses ``cleaned``. Where these differ, so do the totals of those jobs.
    """
    raw_votes = F.col("hlasy")
    return deduplicate_with_counts(
        read_results(spark, source).select("year", "hlasy"), "n_rows"
    ).withColumns(
        {
            "lenient": to_int_lenient(raw_votes),
            "strict": to_int_strict(raw_votes),
            "strict_fails": fails_strict_cast(raw_votes),
            "cleaned": to_count_or_zero(raw_votes),
        }
    )


def turnout_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Count the summary rows that fail validation, per year, municipality and rule. See ``turnout_rules``."""
    violations = F.array_compact(
        F.array(
            [F.when(is_violated, rule) for rule, is_violated in turnout_rules().items()]
        )
    )
    return deduplicate_with_counts(
        read_summaries(spark, source).select(
            *MUNICIPALITY_KEY, F.explode(violations).alias("rule")
        ),
        "n_rows",
    )


def turnout_rules() -> dict[str, Column]:
    """Return the failure condition for each summary validation rule. A comparison with null is not a violation."""
    voters, issued = (
        F.col(name).cast("decimal(20,0)") for name in ("volici", "vydane_obalky")
    )
    turnout_hundredths = to_hundredths(F.col("ucast_pct"))
    return {
        "missing": F.greatest(*map(F.isnull, TURNOUT_COUNT_COLUMNS)),
        "precincts": F.col("okrsky_zpr") != F.col("okrsky_celkem"),
        "issued": F.col("vydane_obalky") > F.col("volici"),
        "returned": F.col("odevzdane_obalky") > F.col("vydane_obalky"),
        "valid": F.col("platne_hlasy") > F.col("odevzdane_obalky"),
        "percent_format": turnout_hundredths.isNull(),
        # Flag differences above 0.01 percentage points; cross-multiply to avoid rounding.
        "percent_value": (voters > 0)
        & (F.abs(turnout_hundredths * voters - 10_000 * issued) > voters),
    }


def turnout_outliers(
    spark: SparkSession, source: Source, *, threshold: float = 5.0
) -> DataFrame:
    """Score each municipality's turnout against its district to detect scraping errors and anomalies.

    ``score`` is the deviation from the district median divided by the median absolute deviation (MAD),
    so outliers cannot mask themselves by inflating the scale. It is null where the MAD is 0.
    """
    turnout = get_municipality_turnout(read_summaries(spark, source)).dropna(
        subset="okres_id"
    )
    deviation = F.col("turnout") - F.col("district_median")
    with_median = _with_district_median(
        turnout.select(*MUNICIPALITY_KEY, "okres_id", "turnout"),
        "turnout",
        "district_median",
    )
    with_mad = _with_district_median(
        with_median.withColumn("distance", F.abs(deviation)), "distance", "spread"
    )
    score = F.try_divide(deviation, "spread")
    return with_mad.select(
        *MUNICIPALITY_KEY,
        "okres_id",
        "turnout",
        "district_median",
        score.alias("score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_outlier"),
    )


def _with_district_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    district_keys = ["year", "okres_id"]
    df = materialize(df)
    medians = compute_exact_medians(
        df.select(*district_keys, value_col, "obec_id"),
        district_keys,
        value_col,
        "obec_id",
    )
    return join_skewed(
        df, medians.withColumnRenamed("median", output_col), district_keys, ["obec_id"]
    )


VOTE_TEXT_CONVERSION_SQL = f"""
SELECT year, hlasy, count(*) AS n_rows, {LENIENT_VOTES_SQL} AS lenient, {STRICT_VOTES_SQL} AS strict,
       hlasy IS NOT NULL AND {STRICT_VOTES_SQL} IS NULL AS strict_fails,
       CASE WHEN trim(hlasy, ' ' || chr(160)) = '' THEN 0 ELSE {VOTE_COUNT_SQL} END AS cleaned
FROM ({RESULTS_SQL}) GROUP BY year, hlasy
"""

TURNOUT_VALIDATION_SQL = f"""
WITH figures AS (
    SELECT *,
        TRY_CAST(replace(regexp_extract(ucast_pct, '^[0-9]{{1,3}},[0-9][0-9]$'), ',', '') AS HUGEINT) AS hundredths
    FROM ({SUMMARIES_SQL})
), checks AS (
    SELECT year, obec_id, unnest([
        CASE WHEN okrsky_celkem IS NULL OR okrsky_zpr IS NULL OR volici IS NULL OR vydane_obalky IS NULL
                  OR odevzdane_obalky IS NULL OR platne_hlasy IS NULL THEN 'missing' END,
        CASE WHEN okrsky_zpr <> okrsky_celkem THEN 'precincts' END,
        CASE WHEN vydane_obalky > volici THEN 'issued' END,
        CASE WHEN odevzdane_obalky > vydane_obalky THEN 'returned' END,
        CASE WHEN platne_hlasy > odevzdane_obalky THEN 'valid' END,
        CASE WHEN hundredths IS NULL THEN 'percent_format' END,
        CASE WHEN volici > 0 AND abs(hundredths * volici - 10000::HUGEINT * vydane_obalky) > volici
             THEN 'percent_value' END
    ]) AS rule
    FROM figures
)
SELECT year, obec_id, rule, count(*) AS n_rows FROM checks WHERE rule IS NOT NULL GROUP BY ALL
"""

TURNOUT_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT year, obec_id, okres_id, turnout, median(turnout) OVER (PARTITION BY year, okres_id) AS district_median
    FROM ({MUNICIPALITY_TURNOUT_SQL}) WHERE okres_id IS NOT NULL
), scored AS (
    SELECT *, (turnout - district_median)
              / nullif(median(abs(turnout - district_median)) OVER (PARTITION BY year, okres_id), 0) AS score
    FROM centred
)
SELECT *, coalesce(abs(score) > 5, false) AS is_outlier FROM scored
"""
