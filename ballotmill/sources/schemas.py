"""Declared schemas of the input tables. All columns are nullable and rows may be duplicated."""

import re

LINKS = (
    "kraj_id string, kraj_nazev string, okres_id bigint, okres_nazev string, "
    "obec_id bigint, obec_nazev string, url string"
)
LINK_FILES = "file_name string, delivered_at timestamp, content string"
FETCHES = "fetch_id bigint, url string, fetched_at timestamp, status int, html string"
RESULTS = "obec_id bigint, okrsek bigint, strana_id bigint, hlasy string, procenta string, reported_at timestamp"
SUMMARIES = (
    "obec_id bigint, obec_nazev string, kraj_id string, okres_id bigint, okres_nazev string, "
    "okrsky_celkem bigint, okrsky_zpr bigint, okrsky_pct string, volici bigint, vydane_obalky bigint, "
    "ucast_pct string, odevzdane_obalky bigint, platne_hlasy bigint"
)
REGIONS = "kraj_id string, kraj_nazev string"

# A party list has one of the two name columns.
PARTIES = "strana_id bigint, party_name string, `název_strany` string"

_SCHEMAS_BY_TABLE = {
    "links": LINKS,
    "link_files": LINK_FILES,
    "municipality_pages": FETCHES,
    "region_pages": FETCHES,
    "party_results": RESULTS,
    "election_summary": SUMMARIES,
    "kraj_summary": REGIONS,
    "parties": PARTIES,
}


def get_schema(table: str) -> str:
    """Return a table's DDL schema, ignoring any year suffix in its name."""
    return _SCHEMAS_BY_TABLE[re.sub(r"_\d{4}$", "", table)]
