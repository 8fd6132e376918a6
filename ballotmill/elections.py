"""Election years and column groups shared across jobs.

Column names are Czech, as in the published results: kraj (region), okres (district), obec
(municipality), okrsek (precinct), strana (party), hlasy (votes) and nazev (name).
"""

from itertools import pairwise

YEARS = (2013, 2017, 2021)
PREVIOUS_YEAR, LATEST_YEAR = YEARS[-2:]
CONSECUTIVE_YEAR_PAIRS = tuple(pairwise(YEARS))

# Elections whose results include a reporting timestamp for each precinct.
YEARS_WITH_TIMESTAMPS = (2017, 2021)

LOCATION_COLUMNS = (
    "kraj_id",
    "kraj_nazev",
    "okres_id",
    "okres_nazev",
    "obec_id",
    "obec_nazev",
)

# The cells of a page's turnout row, from left to right.
TURNOUT_COLUMNS = (
    "okrsky_celkem",
    "okrsky_zpr",
    "okrsky_pct",
    "volici",
    "vydane_obalky",
    "ucast_pct",
    "odevzdane_obalky",
    "platne_hlasy",
    "platne_hlasy_pct",
)
MUNICIPALITY_TURNOUT_COLUMNS = TURNOUT_COLUMNS[:8]
TURNOUT_COUNT_COLUMNS = tuple(
    name for name in TURNOUT_COLUMNS if not name.endswith("_pct")
)

MUNICIPALITY_KEY = ("year", "obec_id")
PRECINCT_KEY = ("year", "obec_id", "okrsek")
