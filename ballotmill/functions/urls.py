"""URL helpers for result pages."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

REGION_URL_TEMPLATE = "https://vysledky.example/pls/ps2017nss/ps311?xjazyk=CZ&xkraj={}"

# The URL path segment that identifies each election. Link lists use the 2017 URLs.
ELECTION_PATHS = {2013: "ps2013", 2017: "ps2017nss", 2021: "ps2021"}
LINK_LIST_YEAR = 2017


def url_for_year(
    url: Column, year: Column, paths: Mapping[int, str] = ELECTION_PATHS
) -> Column:
    """Rewrite a link list URL for the given election year, leaving it unchanged if the year is not in ``paths``."""
    source_path = F.lit(paths[LINK_LIST_YEAR])
    target_path = F.coalesce(
        *(F.when(year == path_year, path) for path_year, path in paths.items()),
        source_path
    )
    return F.replace(url, source_path, target_path)


def fill_template(template: str, value: Column) -> Column:
    """Substitute ``value`` for the ``{}`` placeholder. Percent signs in the template are treated as literals."""
    return F.replace(F.lit(template), F.lit("{}"), value.cast("string"))
