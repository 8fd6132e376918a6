"""Tests for column expressions. All text and markup is synthetic, including the malformed inputs."""

import csv
import io
import re
import sys
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballotmill.functions import markup, numbers, text
from ballotmill.functions.delimited import csv_fields, split_csv_records
from ballotmill.functions.outline import parse_page_outline
from ballotmill.functions.urls import fill_template, url_for_year
from ballotmill.functions.vectors import as_shares
from tests import by_hand

TABLE_TAGS = [
    "<table>",
    "<TABLE id=a class='x  table'>",
    '<table title="a>b<td>" ID="&#97;">',
    "</table>",
]
CELL_TAGS = [
    "<td>",
    "<td\nclass = cislo>",
    '<td class="r cislo">',
    "<td class=Cislo>",
    "<td/>",
    "</td>",
]
TAGS_WITH_SLASHES = [
    "<td data-u=a/b/>",
    "<td data-u=a/b />",
    "<td data-u='a'/>",
    "<td nowrap/>",
    "<b title=/>",
]
OTHER_TAGS = [
    "<tr>",
    "</TR >",
    "<th>",
    "</th>",
    "<h3>",
    "</h3>",
    "<b>",
    "</b>",
    "<br>",
    "</p>",
    "<!DOCTYPE html>",
]
EMBEDDED_MARKUP = [
    "<a href='?a=<tr>'>",
    "<!-- <td> -->",
    "<script>if (a<b) '<td>'</script>",
    "<STYLE>td>b{}</style >",
]
TEXT_FRAGMENTS = ["x", "ž", " ", "1 < 2 ", "a>b", "&nbsp;", "&lt;td&gt;"]


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"n int, value {data_type}"
    ).coalesce(1)
    return [
        result
        for _, result in sorted(df.select("n", expression(F.col("value"))).collect())
    ]


def text_batch_strategy(*fragments):
    """Return a strategy for batches of random strings, since a Spark job checks hundreds as fast as one."""
    return st.randoms(use_true_random=True).map(
        lambda rng: [
            "".join(rng.choices(fragments, k=rng.randrange(len(fragments))))
            for _ in range(300)
        ]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_vote_count_parsers_handle_edge_cases(spark, configured, ansi):
    expected = {
        "12": (12, 12, 12),
        " 007 ": (7, 7, 7),
        "+5": (5, 5, None),
        "-3.9": (-3, None, None),
        "4e1": (40, None, None),
        "1\xa0234": (0, None, 1234),
        "12,5": (0, None, None),
        "12d": (0, None, None),
        "7\n": (0, None, None),
        "٣": (0, None, None),
        "inf": (0, None, None),
        "": (0, None, 0),
        None: (0, None, None),
        "-2147483648": (-(2**31), -(2**31), None),
        "2147483648": (2**31, None, None),
        "9223372036854775807.9": (2**63 - 1, None, None),
        "9223372036854775808": (0, None, None),
        "0." + "9" * 40: (0, None, None),
        "0." + "0" * 50 + "25e52": (25, None, None),
        "0" * 30 + "1": (1, 1, None),
        "1e99999999999": (0, None, None),
        "1e2147483647": (0, None, None),
    }

    def apply_parsers(votes):
        return F.struct(
            numbers.to_int_lenient(votes),
            numbers.to_int_strict(votes),
            numbers.to_count_or_zero(votes),
        )

    with configured({"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(
                zip(
                    expected,
                    map(tuple, evaluate_expression(spark, apply_parsers, expected)),
                )
            )
            == expected
        )


@given(text_batch_strategy("0", "1", "95", "000", ".", "e", "-", " "))
def test_to_int_lenient_matches_decimal_truncation(spark, values):
    def expected_int(value):
        if not re.fullmatch(r" *-?(\d+\.?\d*|\.\d+)(e-?0*\d{1,6})? *", value):
            return 0
        return int(Decimal(value)) if -(2**63) - 1 < Decimal(value) < 2**63 else 0

    assert evaluate_expression(spark, numbers.to_int_lenient, values) == [
        expected_int(value) for value in values
    ]


def test_whitespace_handling_matches_python(spark):
    whitespace = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    padded = f"{whitespace}a{whitespace}\N{ZERO WIDTH SPACE}{whitespace}"
    assert evaluate_expression(spark, text.squeeze_white_space, [padded]) == [
        " ".join(padded.split())
    ]
    assert evaluate_expression(spark, texts("cells"), [f"<td>{padded}"]) == [
        [padded.strip()]
    ]


def test_fold_name_normalises_accents_case_and_whitespace(spark):
    names = [" ŽLUTÍ\xa0\t lidé ", "Z\N{COMBINING CARON}luti lide", "", None]
    assert evaluate_expression(spark, text.fold_name, names) == [
        "zluti lide",
        "zluti lide",
        "",
        None,
    ]


def test_builds_urls_from_year_and_template(spark):
    url = F.lit("x/ps2017nss/y?back=ps2017nss&PS2017NSS")
    assert evaluate_expression(
        spark, lambda year: url_for_year(url, year), [2013, 1999], "int"
    ) == [
        "x/ps2013/y?back=ps2013&PS2017NSS",
        "x/ps2017nss/y?back=ps2017nss&PS2017NSS",
    ]
    assert evaluate_expression(
        spark, lambda number: fill_template("a%20b?n={}", number), [7], "int"
    ) == ["a%20b?n=7"]


def test_shares_are_clipped_and_normalised(spark):
    assert evaluate_expression(
        spark, as_shares, [[3.0, -1.0, 1.0], [0.0, -2.0]], "array<double>"
    ) == [[0.75, 0, 0.25], [0.5, 0.5]]


@given(
    text_batch_strategy(
        "a",
        "ž ",
        "\\",
        ",",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        ',"',
        '",',
        "#",
        "'",
        "\t",
    )
)
def test_csv_parsing_matches_stdlib(spark, file_contents):
    expected = [
        [record for record in csv.reader(io.StringIO(content, newline="")) if record]
        for content in file_contents
    ]
    assert (
        evaluate_expression(
            spark,
            lambda content: F.transform(split_csv_records(content), csv_fields),
            file_contents,
        )
        == expected
    )


def test_long_csv_field_is_not_truncated(spark):
    value = 'a,"\n' * 100_000
    content = '\N{BYTE ORDER MARK}x,"' + value.replace('"', '""') + '"\r\n'
    assert evaluate_expression(
        spark,
        lambda column: F.transform(split_csv_records(column), csv_fields),
        [content],
    ) == [[["x", value]]]


@given(
    text_batch_strategy(
        *TABLE_TAGS,
        *CELL_TAGS,
        *TAGS_WITH_SLASHES,
        *OTHER_TAGS,
        *EMBEDDED_MARKUP,
        *TEXT_FRAGMENTS,
    )
)
def test_outline_matches_reference_parse_tree(spark, pages):
    def summarise_outline(page):
        tables = F.transform(
            page["tables"],
            lambda table: F.struct(
                table["id"],
                F.size(markup.get_table_rows(page, table)),
                markup.get_cell_texts(page, table, "cislo"),
            ),
        )
        rows = F.transform(
            page["rows"],
            lambda row: F.struct(row["table_no"], markup.get_cell_texts(page, row)),
        )
        headings = markup.get_element_texts(page, "headings")
        return F.struct(
            headings, tables, rows, F.size(markup.tables_with_class(page, "table"))
        )

    summaries = evaluate_expression(
        spark,
        lambda html: F.transform(F.array(parse_page_outline(html)), summarise_outline)[
            0
        ],
        pages,
    )
    for html, summary in zip(pages, summaries):
        root = by_hand.tree(html)
        tables = root.all("table")
        assert summary == (
            root.texts("h3"),
            [
                (table.id, len(table.all("tr")), table.texts(token="cislo"))
                for table in tables
            ],
            [
                (next(map(tables.index, row.around("table")), None), row.texts())
                for row in root.all("tr")
            ],
            sum("table" in table.classes for table in tables),
        ), html


def texts(outline_field, heading_tag="h3"):
    def extract_texts(html):
        return F.transform(
            F.array(parse_page_outline(html, heading_tag)),
            lambda page: markup.get_element_texts(page, outline_field),
        )[0]

    return extract_texts


def test_trailing_slash_in_unquoted_attribute_does_not_close_tag(spark):
    assert evaluate_expression(
        spark, texts("cells"), ["<td data-u=a/b/>12</td>", "<td data-u=a/b />12</td>"]
    ) == [["12"], [""]]


def test_outline_size_is_linear_for_unclosed_cells(spark):
    page = "<h3><td>" * 5000 + "x" * 1_000_000
    (outline_size,) = evaluate_expression(
        spark, lambda html: F.length(F.to_json(parse_page_outline(html))), [page]
    )
    assert outline_size < 4 * len(page)


def test_truncated_page_preserves_preceding_content(spark):
    pages = [
        "<td>12</t",
        "<td>12<td cla",
        "<td>12<!-- <td>3",
        "<td>12<script><td>3",
        "",
        None,
    ]
    assert evaluate_expression(spark, texts("cells"), pages) == [["12"]] * 4 + [
        [],
        None,
    ]


def test_invalid_html_entity_is_left_unchanged(spark):
    entity = f"&#{'9' * 5000};"
    assert evaluate_expression(spark, texts("cells"), [f"<td>{entity}"]) == [[entity]]


def test_heading_tag_is_configurable(spark):
    page = "<h3>b</h3><H1> a <i>&amp;</i> c</H1>"
    assert evaluate_expression(spark, texts("headings", "h1"), [page]) == [["a & c"]]
