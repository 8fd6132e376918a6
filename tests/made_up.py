"""Input tables for tests. All places, parties, pages and figures are synthetic, including the corrupted data."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ballotmill.elections import YEARS
from ballotmill.functions.urls import ELECTION_PATHS, REGION_URL_TEMPLATE
from ballotmill.sources.link_lists import LINK_HEADERS
from ballotmill.sources.schemas import get_schema
from ballotmill.sources.tables import DATABASE_TABLES

TABLES = ("links", "link_files", "municipality_pages", "region_pages", *DATABASE_TABLES)
POLLS_CLOSE = datetime(2021, 11, 6, 14, tzinfo=UTC)
TURNOUT_CELLS = (
    "4",
    "4",
    "100,00",
    "2&nbsp;500",
    "1&nbsp;600",
    "64,00",
    "1&nbsp;598",
    "1&nbsp;590",
    "99,50",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_HEADER_ROWS = "<tr><th>h</th></tr><tr><th>h</th></tr>"


def minutes_after_close(minutes: float) -> datetime:
    return POLLS_CLOSE + timedelta(minutes=minutes)


def build_result_url(obec_id: int, year: int = 2017) -> str:
    return f"https://results.example/{ELECTION_PATHS[year]}/ps311?obec={obec_id}"


def to_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in schema order. Missing values are null."""
    columns = [
        column.split()
        for column in get_schema(table_name).split(", ")
        if "`" not in column
    ]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    arrow_table = pa.Table.from_pylist(records, schema)
    if table_name == "party_results_2013":
        return arrow_table.select(
            ["obec_id", "strana_id", "okrsek", "procenta", "hlasy"]
        )
    return arrow_table


def write_source(folder: Path, **tables) -> str:
    """Write the source tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def build_result_page(
    *party_tables,
    turnout=TURNOUT_CELLS,
    heading="<h3> Kraj: Alfa </h3><h3>Obec: Lhota</h3>",
) -> str:
    """Build an HTML result page with a turnout table and one table for each list of party rows."""

    def render_row(cells, attributes=""):
        return (
            "<tr>"
            + "".join(f"<td{attributes}>{cell}</td>" for cell in cells)
            + "</tr>\n"
        )

    turnout_row = render_row(turnout, ' class="cislo"')
    tables = [f'<table id="ps311_t1" class="table">{_HEADER_ROWS}{turnout_row}</table>']
    tables += [
        f'<table class="table wide">{_HEADER_ROWS}{"".join(map(render_row, rows))}</table>'
        for rows in party_tables
    ]
    return f"<html><body>{heading}{'<br>'.join(tables)}</body></html>"


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all source tables from low-cardinality values so that duplicate keys and ties are common."""
    rng = random.Random(seed)

    def pick_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    obec_ids = [9, 10, -3, 0, *range(5_000_000_001, 5_000_000_019)]
    region_codes = [
        "CZ0201",
        "CZ0201",
        "CZ0311",
        "CZ0311",
        "cz0311",
        "cz0201",
        "CZ0201 ",
        "CZ0400",
        "CZ0999",
    ]
    place_names = [
        "Lhota",
        "lhota",
        'Ves, "Dolní"',
        " Újezd ",
        "Brod\nnad Řekou",
        "Zá\\hoří",
        "",
        "𝔸",
        "ｚ",
    ]
    party_names = [
        "Modří",
        "Žlutí",
        "Šedí & spol.",
        "Strana zelených luk",
        "Strana zelených lip",
    ]
    dirty_votes = [
        " 12 ",
        "007",
        "12.7",
        "12,5",
        "-3",
        "+5",
        "4e1",
        "12d",
        "-",
        "",
        " ",
        "inf",
        "NaN",
        "1" * 22,
        "1\xa0234",
    ]
    dirty_votes += [
        "2147483648",
        "999999999",
        ".5",
        "5.",
        "1e-2",
        "7\n",
        "\t7",
        "٣",
        "1 2",
    ]

    def random_obec_id():
        return obec_ids[4] if rng.random() < 0.3 else pick_or_null(*obec_ids)

    def random_timestamp():
        return minutes_after_close(
            rng.choice([0, 10, 60, 70, 90, 90, 120, 1500])
            + rng.choice([0, 0, 0, 1e-3, 9.999])
        )

    def make_result_row():
        votes = (
            pick_or_null(*dirty_votes)
            if rng.random() < 0.2
            else rng.choice(["0", "0", "1", "10", "10", "20", "50"])
        )
        return (
            random_obec_id(),
            pick_or_null(1, 1, 2, 3),
            pick_or_null(1, 2, 3, 4, 5, 6, 99),
            votes,
            pick_or_null("1,00"),
            pick_or_null(random_timestamp()),
        )

    def make_summary_row():
        place_fields = (
            random_obec_id(),
            pick_or_null(*place_names),
            pick_or_null(*region_codes),
            pick_or_null(1, 1, 2, 3),
            pick_or_null("Okres"),
        )
        voter_counts = pick_or_null(0, 100, 200, 300, 300, -5), pick_or_null(
            0, 50, 100, 150, 199, 400, -1
        )
        turnout_pct = pick_or_null(
            "50,00",
            "33,33",
            "33,34",
            "33,35",
            "66,33",
            "50.00",
            "5,0",
            "50,00\n",
            "1000,00",
        )
        return (
            *place_fields,
            pick_or_null(0, 1, 2, 3),
            pick_or_null(1, 2),
            "100,00",
            *voter_counts,
            turnout_pct,
            pick_or_null(50, 100),
            pick_or_null(20, 50, 120),
        )

    def make_link_row():
        obec_id = rng.choice(obec_ids)
        url = pick_or_null(
            *[build_result_url(obec_id)] * 6,
            build_result_url(obec_ids[4]),
            build_result_url(obec_id) + " ",
            f"archive/{obec_id}",
        )
        return (
            pick_or_null(*region_codes[:5]),
            pick_or_null("Alfa", "Alfa ", "Beta"),
            pick_or_null(1, 2),
            pick_or_null("Okres"),
            pick_or_null(obec_id),
            pick_or_null(*place_names),
            url,
        )

    def make_party_rows():
        name_variants = [
            *party_names,
            "<a href='#'>Modří</a>",
            " MODRI\n",
            "Zlut&iacute;",
            "Strana  zelenych lup",
            "-",
            "",
        ]
        votes = ["5", "17", "1&#160;200", "", "&nbsp;", "-", " 3 ", "1 0", "1234567890"]
        return [
            [
                party_number,
                rng.choice(name_variants),
                rng.choice(votes),
                rng.choice(["1,00", ""]),
            ][: rng.choice([3, 4, 4, 4])]
            for party_number in range(rng.choice([0, 2, 4, 5]))
        ]

    def make_edge_case_page():
        counted_precincts = rng.choice(["4", "4", "2", "3", "-", "1\t", " 0 1"])
        html = build_result_page(
            make_party_rows(),
            make_party_rows(),
            turnout=(TURNOUT_CELLS[0], counted_precincts, *TURNOUT_CELLS[2:])[
                : rng.choice([8, *[9] * 7])
            ],
        )
        decoy_html = build_result_page([["0", "Decoy", "1", "1"]])
        corruptions = [
            lambda: html.replace("h3", "h2"),
            lambda: html.replace("ps311_t1", "PS311_T1"),
            lambda: html.replace('"cislo"', '"cislo2"', 1),
            lambda: html.replace("<td", "<TD")
            .replace("class=", "CLASS = ")
            .replace("</td>", "</Td >"),
            lambda: html.replace(
                "<body>",
                f"<body><!-- {decoy_html} --><script>show('{decoy_html}')</script>",
            ),
            lambda: html.replace("<br>", "<table><tr><td>", 1),
            lambda: html.replace("<body>", "<body><table class=table><tr><td>"),
            lambda: html.replace("</table>", "", 1),
            lambda: html.replace("</td>", ""),
            lambda: html[: html.index(">", rng.randrange(len(html) - 1)) + 1],
            lambda: "",
        ]
        return rng.choice(corruptions)() if rng.random() < 0.45 else html

    def make_fetch_rows(urls, count):
        page_versions = {
            url: [make_edge_case_page(), make_edge_case_page()] for url in urls
        }
        rows = []
        for fetch_id in rng.sample(range(-50, 10_000), count):
            url = urls[0] if rng.random() < 0.3 else rng.choice(urls)
            rows.append(
                (
                    fetch_id,
                    url,
                    random_timestamp(),
                    pick_or_null(*[200] * 8, 203, 304, 404, 599, 600),
                    pick_or_null(*page_versions[url]),
                )
            )
        return rng.sample(rows + rows[:20], count + 20)

    def make_link_file(file_number):
        columns = rng.sample([*LINK_HEADERS, "note"], rng.choice([8, 8, 8, 8, 7]))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow([LINK_HEADERS.get(name, name) for name in columns])
        for _ in range(rng.randrange(5)):
            values = dict(zip(LINK_HEADERS, make_link_row()), note="x\r\ny")
            values[rng.choice(columns)] = rng.choice(
                ["NA", "N/A", "null", "na", " 7", "007", "x7", "1" * 19, "77"]
            )
            fields = [values[name] for name in columns]
            writer.writerows(
                rng.choice(
                    [
                        [fields],
                        [fields],
                        [fields, fields],
                        [fields[:5]],
                        [[*fields, ""]],
                        [[], fields],
                    ]
                )
            )
        return (
            f"links_{file_number}.csv",
            minutes_after_close(rng.randrange(3)),
            rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue(),
        )

    urls = [
        build_result_url(obec_id, year)
        for obec_id in obec_ids[4:] + obec_ids[:3]
        for year in YEARS
    ] + ["archive/9", "unlinked"]
    return {
        "links": [make_link_row() for _ in range(30)] + [make_link_row()] * 2,
        "link_files": [make_link_file(file_number) for file_number in range(12)]
        + [("empty.csv", minutes_after_close(0), "")],
        "municipality_pages": make_fetch_rows(urls, 260),
        "region_pages": make_fetch_rows(
            [REGION_URL_TEMPLATE.format(n) for n in (*range(1, 15), 0, 16, "01")], 80
        ),
        **{
            f"party_results_{year}": [make_result_row() for _ in range(260)]
            + [make_result_row()] * 3
            for year in YEARS
        },
        **{
            f"election_summary_{year}": [make_summary_row() for _ in range(45)]
            + [make_summary_row()] * 2
            for year in YEARS
        },
        "parties": [
            *enumerate(party_names, 1),
            (1, "Modří"),
            (2, "Žlutí nově"),
            (6, None),
            (7, "Modří"),
            (None, "Jiní"),
        ],
        "kraj_summary": [
            ("CZ0201", "Alfa"),
            ("CZ0201", "Alfa"),
            ("CZ0201", None),
            ("cz0311", "Beta"),
            ("CZ0311", ""),
        ]
        + [(None, "Nikde"), ("CZ0400", None), ("CZ0201 ", "Mezera")],
    }
