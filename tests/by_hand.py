"""Row-by-row Python reference implementations of the page and link jobs, used to verify the Spark jobs.

Pages are parsed into a full DOM tree with the standard library's HTML parser, which ballotmill itself does not use.
"""

import csv
import io
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache, cached_property
from html.parser import HTMLParser
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq

from ballotmill.elections import LOCATION_COLUMNS
from ballotmill.sources.link_lists import LINK_HEADERS

URL_PATHS_BY_YEAR = {2013: "ps2013", 2017: "ps2017nss", 2021: "ps2021"}
REGION_REJECT_REASONS = ["fetch_failed", "no_heading", "no_table", "too_few_cells"]


class Element:
    def __init__(self, name, attributes, parent):
        self.name = name
        self.parent = parent
        self.children = []
        self.id = attributes.get("id")
        self.classes = (attributes.get("class") or "").split()

    def all(self, name):
        elements = [child for child in self.children if isinstance(child, Element)]
        return [
            element
            for child in elements
            for element in [child] * (child.name == name) + child.all(name)
        ]

    def around(self, name):
        return (
            [self.parent] * (self.parent.name == name) + self.parent.around(name)
            if self.parent
            else []
        )

    def raw_text(self):
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )

    def texts(self, name="td", token=None):
        return [
            element.raw_text().strip()
            for element in self.all(name)
            if token is None or token in element.classes
        ]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {}, None)

    def handle_starttag(self, tag, attrs):
        self.current.children.append(Element(tag, dict(attrs), self.current))
        if tag not in ("br", "meta", "img", "hr"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        if open_elements := [self.current] * (
            self.current.name == tag
        ) + self.current.around(tag):
            self.current = open_elements[0].parent

    def handle_data(self, data):
        if self.current.name not in ("script", "style"):
            self.current.children.append(data)


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def count(text):
    digits = (text or "").replace(" ", "").replace("\xa0", "")
    return int(digits) if re.fullmatch("[0-9]{1,9}", digits) else None


def is_in_turnout_table(row):
    return any(table.id == "ps311_t1" for table in row.around("table"))


def find_turnout_table(html):
    return next(
        (table for table in tree(html).all("table") if table.id == "ps311_t1"), None
    )


def extract_number_cells(html):
    return (
        find_turnout_table(html).texts(token="cislo")
        if find_turnout_table(html)
        else []
    )


def extract_party_rows(html, blank="0"):
    rows = [row.texts() for row in tree(html).all("tr") if not is_in_turnout_table(row)]
    return [
        (cells[1], cells[2] or blank, cells[3] or blank)
        for cells in rows
        if len(cells) >= 4
    ]


def extract_heading(html):
    return next((text.replace("Kraj: ", "") for text in tree(html).texts("h3")), None)


def extract_region_turnout(html):
    rows = find_turnout_table(html).all("tr")[2:3] if find_turnout_table(html) else []
    return [text.replace("\xa0", "") for row in rows for text in row.texts()]


def extract_region_party_tables(html):
    return [
        [
            (row_no, *cells[:2], *(text.replace("\xa0", "") for text in cells[2:4]))
            for row_no, cells in enumerate(row.texts() for row in table.all("tr"))
            if row_no >= 2 and len(cells) >= 4
        ]
        for table in tree(html).all("table")
        if "table" in table.classes
    ][1:]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def normalize_name(name):
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", name)
        if unicodedata.category(c)[0] != "M"
    )
    return " ".join(unaccented.lower().split())


def is_usable(fetch):
    return (
        fetch.html is not None
        and fetch.status is not None
        and not 400 <= fetch.status <= 599
    )


def is_ok(fetch):
    return fetch.html is not None and fetch.status == 200


def get_place_values(link):
    return tuple(getattr(link, name) for name in LOCATION_COLUMNS)


def expand_links_by_year(links):
    valid_links = [link for link in links if link.url is not None]
    return [
        (year, link, link.url.replace("ps2017nss", path))
        for link in valid_links
        for year, path in URL_PATHS_BY_YEAR.items()
    ]


class SourceTables:
    """Loads the tables in a source directory as lists of records."""

    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def fetches(self, name):
        fetches_by_id = {fetch.fetch_id: fetch for fetch in self.table(name)}
        return sorted(
            fetches_by_id.values(), key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
        )

    @cached_property
    def attempts(self):
        fetches_by_url = defaultdict(list)
        for fetch in self.fetches("municipality_pages"):
            fetches_by_url[fetch.url].append(fetch)
        return fetches_by_url

    @cached_property
    def current(self):
        return {
            fetch.url: fetch
            for fetch in self.fetches("municipality_pages")
            if is_usable(fetch)
        }

    @cached_property
    def yearly(self):
        return expand_links_by_year(self.table("links"))

    @cached_property
    def named_parties(self):
        rows = [(party.strana_id, party.party_name) for party in self.table("parties")]
        return [row for row in rows if None not in row]

    def html(self, url):
        return self.current[url].html if url in self.current else ""

    def region_pages(self):
        latest_html = {
            fetch.url: fetch.html
            for fetch in self.fetches("region_pages")
            if is_ok(fetch)
        }
        for region_no in range(1, 16):
            html = latest_html.get(
                f"https://vysledky.example/pls/ps2017nss/ps311?xjazyk=CZ&xkraj={region_no}",
                "",
            )
            if extract_heading(html) is not None:
                yield str(region_no), html

    def first_links(self):
        links = [
            link
            for link in self.table("links")
            if link.obec_id is not None and link.url is not None
        ]
        links.sort(
            key=lambda link: [
                (value is None, value) for value in (link.url, *get_place_values(link))
            ],
            reverse=True,
        )
        return {link.obec_id: link for link in links}.values()

    def names_found(self):
        names_by_place = defaultdict(set)
        names_by_year = defaultdict(set)
        for year, link, url in self.yearly:
            names = {name for name, *_ in extract_party_rows(self.html(url))}
            names_by_place[year, link.kraj_id, link.okres_id, link.obec_id] |= names
            names_by_year[year] |= names
        return names_by_place, names_by_year

    def municipality_pages(self):
        unique_links = {
            (link.obec_id, link.url): link
            for link in self.table("links")
            if link.obec_id is not None
        }
        yearly_links = expand_links_by_year(unique_links.values())
        return [
            (year, link.obec_id, self.html(url))
            for year, link, url in yearly_links
            if url in self.current
        ]

    def deliveries(self):
        for file in sorted(
            self.table("link_files"),
            key=lambda file: (file.delivered_at, file.file_name),
        ):
            buffer = io.StringIO(
                file.content.removeprefix("\N{BYTE ORDER MARK}"), newline=""
            )
            header, *records = [record for record in csv.reader(buffer) if record] or [
                []
            ]
            for record in records:
                if set(LINK_HEADERS.values()) <= set(header) and len(record) <= len(
                    header
                ):
                    values = {
                        k: v
                        for k, v in zip(header, record)
                        if v not in ("", "NA", "N/A", "null")
                    }
                    yield file.file_name, {
                        name: values.get(csv_column)
                        for name, csv_column in LINK_HEADERS.items()
                    }


class ExpectedResults(SourceTables):
    """Computes the expected output rows, with one method per job."""

    def link_csv_read(self):
        return [
            (file_name, *values.values()) for file_name, values in self.deliveries()
        ]

    def link_list_upsert(self):
        existing_links, upserts = self.table("links"), {}
        existing_ids = {link.obec_id for link in existing_links}
        for file_name, values in self.deliveries():
            for name in ("okres_id", "obec_id"):
                values[name] = (
                    int(values[name])
                    if re.fullmatch("[0-9]{1,18}", values[name] or "")
                    else None
                )
            if values["url"] is not None and values["obec_id"] is not None:
                action = "updated" if values["obec_id"] in existing_ids else "inserted"
                upserts[values["obec_id"]] = (*values.values(), file_name, action)
        unchanged_rows = [
            (*get_place_values(link), link.url, None, "kept")
            for link in existing_links
            if link.obec_id not in upserts
        ]
        return [*unchanged_rows, *upserts.values()]

    def region_scrape_turnout(self):
        pages = [
            (region_no, extract_heading(html), extract_region_turnout(html))
            for region_no, html in self.region_pages()
        ]
        return [
            (region_no, name, *cells[:9])
            for region_no, name, cells in pages
            if len(cells) >= 9
        ]

    def region_scrape_party_results(self):
        for region_no, html in self.region_pages():
            for table in extract_region_party_tables(html)[:1]:
                yield from (
                    (region_no, extract_heading(html), *cells) for _, *cells in table
                )

    def region_results_all_tables(self):
        for fetch in self.fetches("region_pages"):
            if is_ok(fetch) and (name := extract_heading(fetch.html)) is not None:
                for table_no, table in enumerate(
                    extract_region_party_tables(fetch.html), 1
                ):
                    yield from (
                        (fetch.fetch_id, table_no, row_no, name, *cells)
                        for row_no, *cells in table
                    )

    def region_page_rejects(self):
        for fetch in self.fetches("region_pages"):
            html = fetch.html or ""
            tables = extract_region_party_tables(html)
            for extractor, has_table, has_cells in (
                (
                    "turnout",
                    find_turnout_table(html),
                    len(extract_region_turnout(html)) >= 9,
                ),
                ("parties", tables, tables and tables[0]),
            ):
                checks = [
                    is_ok(fetch),
                    extract_heading(html) is not None,
                    has_table,
                    has_cells,
                ]
                reject_reasons = [
                    reason
                    for reason, passed in zip(REGION_REJECT_REASONS, checks)
                    if not passed
                ]
                yield from (
                    (fetch.fetch_id, fetch.url, extractor, reason)
                    for reason in reject_reasons[:1]
                )

    def region_scrape_run(self):
        latest_fetch_ids = {
            fetch.url: fetch.fetch_id
            for fetch in self.fetches("region_pages")
            if is_ok(fetch)
        }
        reject_reasons = {
            (fetch_id, extractor): reason
            for fetch_id, _, extractor, reason in self.region_page_rejects()
        }
        reject_reasons |= {
            (None, extractor): "fetch_failed" for extractor in ("turnout", "parties")
        }
        valid_votes = {row[0]: row[9] for row in self.region_scrape_turnout()}
        party_rows = list(self.region_scrape_party_results())
        for region_no in map(str, range(1, 16)):
            fetch_id = latest_fetch_ids.get(
                f"https://vysledky.example/pls/ps2017nss/ps311?xjazyk=CZ&xkraj={region_no}"
            )
            outcomes = [
                reject_reasons.get((fetch_id, extractor), "ok")
                for extractor in ("turnout", "parties")
            ]
            votes = [row[4] for row in party_rows if row[0] == region_no]
            total_votes = sum(
                int(text) for text in votes if re.fullmatch("[0-9]{1,9}", text)
            )
            yield region_no, fetch_id, *outcomes, valid_votes.get(region_no), len(
                votes
            ), total_votes

    def municipality_scrape_run(self):
        names_by_place, names_by_year = self.names_found()
        rejected_urls = {url for url, *_ in self.municipality_page_rejects()}
        urls_by_place = defaultdict(list)
        for year, link, url in self.yearly:
            urls_by_place[year, link.kraj_id, link.okres_id, link.obec_id].append(url)
        for key, urls in urls_by_place.items():
            valid_votes = [
                cells[7]
                for url in urls
                if len(cells := extract_number_cells(self.html(url))) >= 9
            ]
            votes = [
                row[1] for url in urls for row in extract_party_rows(self.html(url))
            ]
            n_filled = len(urls) * len(names_by_year[key[0]] - names_by_place[key])
            totals = [
                sum(count(text) or 0 for text in texts)
                for texts in (votes, valid_votes)
            ]
            yield *key, len(urls), len(valid_votes), len(votes), n_filled, len(
                rejected_urls & set(urls)
            ), *totals

    def region_totals_reconciliation(self):
        region_votes = Counter()
        municipality_votes = defaultdict(Counter)
        for _, html in self.region_pages():
            for _, _, name, votes, _ in sum(extract_region_party_tables(html), []):
                if count(votes) is not None:
                    region_votes[extract_heading(html), name] += count(votes)
        for link in self.first_links():
            for name, votes, _ in extract_party_rows(self.html(link.url), blank=""):
                if count(votes) is not None:
                    municipality_votes[link.kraj_nazev, name][link.obec_id] += count(
                        votes
                    )
        for key in {*region_votes, *municipality_votes}:
            totals = region_votes.get(key), (
                municipality_votes[key].total() if municipality_votes[key] else None
            )
            yield *key, *totals, None if None in totals else totals[0] - totals[1], len(
                municipality_votes[key]
            )

    def region_count_history(self):
        max_counted_by_url = Counter()
        for fetch in filter(is_ok, self.fetches("region_pages")):
            cells = extract_region_turnout(fetch.html)
            if len(cells) >= 9 and None not in (
                counts := [count(cells[i]) for i in (0, 1, 7)]
            ):
                max_counted_by_url[fetch.url] = running_max = max(
                    max_counted_by_url[fetch.url], counts[1]
                )
                yield fetch.fetch_id, fetch.url, fetch.fetched_at, *counts, running_max, counts[
                    1
                ] < running_max

    def municipality_scrape_turnout(self):
        pages = [
            (year, link, extract_number_cells(self.html(url)))
            for year, link, url in self.yearly
        ]
        return [
            (year, *get_place_values(link), *cells[:8])
            for year, link, cells in pages
            if len(cells) >= 9
        ]

    def municipality_scrape_party_results(self):
        names_by_place, names_by_year = self.names_found()
        for year, link, url in self.yearly:
            yield from (
                (year, *get_place_values(link), *row, False)
                for row in extract_party_rows(self.html(url))
            )
            missing_names = (
                names_by_year[year]
                - names_by_place[year, link.kraj_id, link.okres_id, link.obec_id]
            )
            yield from (
                (year, *get_place_values(link), name, "0", "0", True)
                for name in missing_names
            )

    def municipality_party_sets(self):
        names_by_place, names_by_year = self.names_found()
        return [
            (*key, sorted(names), len(names_by_year[key[0]] - names))
            for key, names in names_by_place.items()
        ]

    def municipality_page_rejects(self):
        for url in {url for *_, url in self.yearly}:
            html = self.html(url)
            fetch_error = url not in self.current and "fetch_failed"
            if len(extract_number_cells(html)) < 9:
                yield url, "turnout", fetch_error or (
                    "too_few_cells" if find_turnout_table(html) else "no_table"
                )
            if not extract_party_rows(html):
                yield url, "parties", fetch_error or "no_rows"

    def page_table_rows(self):
        for url, fetch in self.current.items():
            tables = tree(fetch.html).all("table")
            for row_no, row in enumerate(tree(fetch.html).all("tr")):
                ancestor_tables = [
                    (tables.index(table), table.id) for table in row.around("table")
                ] + [(None, None)]
                if row.texts():
                    yield url, row_no, *ancestor_tables[0], row.texts(), len(
                        row.texts(token="cislo")
                    )

    def scraped_party_names(self):
        occurrences = defaultdict(list)
        for year, url in {(year, url) for year, _, url in self.yearly}:
            for row in tree(self.html(url)).all("tr"):
                if len(row.texts()) >= 4:
                    occurrences[year, row.texts()[1]].append(
                        (url, is_in_turnout_table(row))
                    )
        return [
            (
                *key,
                len(rows),
                len(dict(rows)),
                sum(in_turnout for _, in_turnout in rows),
            )
            for key, rows in occurrences.items()
        ]

    def party_name_matching(self):
        name_counts = Counter(
            name
            for fetch in self.current.values()
            for name, *_ in extract_party_rows(fetch.html)
        )
        for name, n_rows in name_counts.items():
            distance, party_id = min(
                (edit_distance(normalize_name(name), normalize_name(candidate)), i)
                for i, candidate in self.named_parties
            )
            yield (
                (name, n_rows, party_id, distance)
                if distance <= 3
                else (name, n_rows, None, None)
            )

    def load_scraped_results(self):
        party_ids = {
            name: party_id
            for party_id, name in sorted(self.named_parties, reverse=True)
        }
        totals = Counter()
        for year, obec_id, html in self.municipality_pages():
            for name, votes, _ in extract_party_rows(html):
                if name in party_ids and count(votes) is not None:
                    totals[year, obec_id, party_ids[name]] += count(votes)
        return [(*key, votes) for key, votes in totals.items()]

    def load_scraped_summaries(self):
        for year, link, url in expand_links_by_year(self.first_links()):
            if len(cells := extract_number_cells(self.html(url))) >= 9:
                yield year, *get_place_values(link), *(
                    text if i in (2, 5) else count(text)
                    for i, text in enumerate(cells[:8])
                )

    def pages_to_region_export(self):
        municipality_names = {
            (row[0], row[5]): row[6]
            for row in self.load_scraped_summaries()
            if row[1] == "CZ0201"
        }
        regions = [
            region.kraj_nazev
            for region in self.table("kraj_summary")
            if region.kraj_id == "CZ0201"
        ]
        parties, totals = self.table("parties"), Counter()
        for year, obec_id, party_id, votes in self.load_scraped_results():
            for name in [
                row.party_name
                for row in parties
                if row.strana_id == party_id and (year, obec_id) in municipality_names
            ]:
                for region in regions:
                    totals[
                        str(year),
                        str(obec_id),
                        party_id,
                        name,
                        "CZ0201",
                        region,
                        municipality_names[year, obec_id],
                    ] += votes
        return [
            (*key, votes, year) for (year, *key), votes in totals.items() if votes > 0
        ]

    def pages_to_result_tables(self):
        totals = Counter()
        for *_, html in self.municipality_pages():
            for name, votes, _ in extract_party_rows(html):
                if count(votes) is not None:
                    totals[name] += count(votes)
        return [
            (party_id, name, totals[name])
            for party_id, name in enumerate(sorted(totals), 1)
        ]

    def refetch_queue(self):
        for url in {url for *_, url in self.yearly}:
            attempts = self.attempts.get(url)
            counts = [
                count("".join(text.split()))
                for text in extract_number_cells(self.html(url))[:2]
            ]
            if not attempts:
                yield url, "never_fetched", 0, None
            elif url not in self.current:
                yield url, "failed", len(attempts), attempts[-1].status
            elif len(counts) == 2 and None not in counts and counts[1] < counts[0]:
                yield url, "count_unfinished", len(attempts), attempts[-1].status

    def page_revision_changes(self):
        def sum_votes_by_party(fetch):
            totals = Counter()
            for name, votes, _ in extract_party_rows(fetch.html, blank=""):
                if count(votes) is not None:
                    totals[name] += count(votes)
            return totals

        for url, attempts in self.attempts.items():
            for prev_fetch, fetch in pairwise(filter(is_usable, attempts)):
                old_votes, new_votes = sum_votes_by_party(
                    prev_fetch
                ), sum_votes_by_party(fetch)
                changed_names = [
                    name
                    for name in {*old_votes, *new_votes}
                    if old_votes.get(name) != new_votes.get(name)
                ]
                yield from (
                    (
                        url,
                        fetch.fetch_id,
                        name,
                        old_votes.get(name),
                        new_votes.get(name),
                    )
                    for name in changed_names
                )

    def page_database_reconciliation(self):
        party_names = dict(sorted(self.named_parties, reverse=True))
        page_votes = Counter()
        db_votes = Counter()
        for year, obec_id, html in self.municipality_pages():
            for name, votes, _ in extract_party_rows(html):
                page_votes[year, obec_id, name] += count(votes) or 0
        page_keys = {(year, obec_id) for year, obec_id, _ in self.municipality_pages()}
        for year in URL_PATHS_BY_YEAR:
            for row in self.table(f"party_results_{year}"):
                if row.strana_id in party_names and (year, row.obec_id) in page_keys:
                    db_votes[year, row.obec_id, party_names[row.strana_id]] += (
                        count(row.hlasy) or 0
                    )
        return [
            (*key, page_votes[key], db_votes[key])
            for key in {*page_votes, *db_votes}
            if page_votes[key] != db_votes[key]
        ]

    def page_totals_audit(self):
        for url, fetch in self.current.items():
            cells = extract_number_cells(fetch.html)
            votes = [count(text) for _, text, _ in extract_party_rows(fetch.html)]
            total_votes = sum(filter(None, votes))
            valid_votes = count(cells[7]) if len(cells) >= 9 else None
            if valid_votes not in (None, total_votes):
                yield url, fetch.fetch_id, len(votes), votes.count(
                    None
                ), total_votes, valid_votes, total_votes - valid_votes

    def page_heading_audit(self):
        mismatches = set()
        for year, link, url in self.yearly:
            for level in ("Kraj", "Okres", "Obec"):
                column = f"{level.lower()}_nazev"
                expected_name, headings = getattr(link, column), tree(
                    self.html(url)
                ).texts("h3")
                page_names = [
                    text.partition(": ")[2]
                    for text in headings
                    if text.startswith(f"{level}: ")
                ]
                if (
                    page_names
                    and expected_name is not None
                    and page_names[0].split() != expected_name.split()
                ):
                    mismatches.add(
                        (year, link.obec_id, url, column, expected_name, page_names[0])
                    )
        return mismatches

    def stream_turnout_extraction(self):
        for fetch in filter(is_usable, self.fetches("municipality_pages")):
            if len(cells := extract_number_cells(fetch.html)) >= 9:
                yield fetch.fetch_id, fetch.url, fetch.fetched_at, extract_heading(
                    fetch.html
                ), *cells[:8]

    def stream_current_party_results(self):
        for url, fetch in self.current.items():
            yield from (
                (url, row_no, fetch.fetch_id, *row)
                for row_no, row in enumerate(extract_party_rows(fetch.html))
            )


REFERENCE_JOBS = [name for name in vars(ExpectedResults) if not name.startswith("_")]


def compute_expected_rows(job: str, folder: str) -> list[tuple]:
    return list(getattr(ExpectedResults(folder), job)())
