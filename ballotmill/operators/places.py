"""Deduplicate dimension tables with repeated or conflicting records to one row per key.

Conflicts are resolved by taking the minimum value, so results do not depend on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.elections import MUNICIPALITY_KEY
from ballotmill.sources.tables import SUMMARIES_SQL

AREA_KEYS = ("year", "level", "kraj_id", "okres_id")


def get_municipality_places(summaries: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the name, district and normalised region code per year and municipality, plus any ``aggregates``."""
    return (
        summaries.filter(F.col("obec_id").isNotNull())
        .groupBy(*MUNICIPALITY_KEY)
        .agg(
            F.min("obec_nazev").alias("obec_nazev"),
            F.min("okres_id").alias("okres_id"),
            F.min(_clean_region_code()).alias("kraj_id"),
            *aggregates,
        )
    )


def get_municipality_turnout(summaries: DataFrame) -> DataFrame:
    """Return ``volici``, ``vydane_obalky`` and the resulting ``turnout`` per year and municipality.

    Counts come from the valid row with the most registered voters. Municipalities with no valid
    rows are excluded.
    """
    voters = F.col("volici")
    issued_envelopes = F.col("vydane_obalky")
    turnout_counts = F.max(
        F.when(
            (voters > 0) & issued_envelopes.between(0, voters),
            F.struct(voters, issued_envelopes),
        )
    )
    return (
        get_municipality_places(summaries, turnout_counts.alias("figures"))
        .filter(F.col("figures").isNotNull())
        .select(*MUNICIPALITY_KEY, "kraj_id", "okres_id", "figures.*")
        .withColumn("turnout", issued_envelopes / voters)
    )


def get_party_names(parties: DataFrame) -> DataFrame:
    """Return one ``party_name`` per non-null ``strana_id``."""
    return (
        parties.dropna(subset="strana_id")
        .groupBy("strana_id")
        .agg(F.min("party_name").alias("party_name"))
    )


def get_party_ids(parties: DataFrame) -> DataFrame:
    """Return one non-null ``strana_id`` per non-null ``party_name``."""
    return (
        parties.dropna()
        .groupBy("party_name")
        .agg(F.min("strana_id").alias("strana_id"))
    )


def get_region_names(regions: DataFrame) -> DataFrame:
    """Return one ``kraj_nazev`` per non-null normalised region code."""
    by_code = regions.dropna(subset="kraj_id").groupBy(
        _clean_region_code().alias("kraj_id")
    )
    return by_code.agg(F.min("kraj_nazev").alias("kraj_nazev"))


def explode_area_levels(df: DataFrame) -> DataFrame:
    """Explode each row into district, region and country rows for grouping by ``AREA_KEYS``."""
    level = F.col("level")
    return df.withColumn(
        "level", F.explode(F.lit(["district", "region", "country"]))
    ).withColumns(
        {
            "kraj_id": F.when(level != "country", F.col("kraj_id")),
            "okres_id": F.when(level == "district", F.col("okres_id")),
        }
    )


def _clean_region_code() -> Column:
    return F.upper(F.trim("kraj_id"))


PLACES_SQL = f"""
SELECT year, obec_id, min(obec_nazev) AS obec_nazev, min(okres_id) AS okres_id,
       min(upper(trim(kraj_id, ' '))) AS kraj_id
FROM ({SUMMARIES_SQL}) WHERE obec_id IS NOT NULL GROUP BY year, obec_id
"""

MUNICIPALITY_TURNOUT_SQL = f"""
SELECT year, obec_id, place.kraj_id, place.okres_id, volici, vydane_obalky, vydane_obalky / volici AS turnout
FROM ({SUMMARIES_SQL}) JOIN ({PLACES_SQL}) place USING (year, obec_id)
WHERE volici > 0 AND vydane_obalky BETWEEN 0 AND volici
QUALIFY row_number() OVER (PARTITION BY year, obec_id ORDER BY volici DESC, vydane_obalky DESC) = 1
"""

PARTY_NAMES_SQL = (
    "SELECT strana_id, min(party_name) AS party_name FROM parties GROUP BY strana_id"
)
