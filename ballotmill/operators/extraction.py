"""Extract turnout and party rows from result pages, with reject reasons for pages that yield none.

A page has a turnout table followed by party tables, each starting with two header rows. Turnout
and parties are extracted independently, so a failure in one never affects the other.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.elections import TURNOUT_COLUMNS
from ballotmill.functions import markup
from ballotmill.functions.batches import limit_arrow_batch_size
from ballotmill.functions.outline import parse_page_outline
from ballotmill.functions.text import blank_to_zero, delete_text, remove_nbsp

# HTML IDs, classes and labels that identify the parts of a result page.
TURNOUT_TABLE_ID = "ps311_t1"
RESULT_TABLE_CLASS = "table"
NUMBER_CELL_CLASS = "cislo"
HEADING_LABELS = {
    "kraj_nazev": "Kraj: ",
    "okres_nazev": "Okres: ",
    "obec_nazev": "Obec: ",
}

HEADER_ROWS = 2
PARTY_COLUMNS = ("strana_cislo", "party_name", "hlasy", "procenta")
EXTRACTORS = ("turnout", "parties")

# Columns that indicate whether a municipality page was fetched and parsed successfully.
PAGE_STATUS_COLUMNS = ("has_page", "parse_error")


def with_outline(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its parsed outline in a ``page`` column."""
    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("page", parse_page_outline(F.col("html"))).drop("html")


def extract_municipality_pages(
    pages: DataFrame, scan_all_tables: bool = False
) -> DataFrame:
    """Replace ``html`` with the fields extracted from a municipality page.

    ``numbers`` holds the text of the turnout table's first nine numeric cells, or null if the table is missing.
    ``parties`` holds the name, votes and percentage of every row with enough cells, excluding the turnout
    table unless ``scan_all_tables`` is set. ``heading`` is the first of the ``headings``. Spark prunes
    unused columns, so they are never computed.
    """
    page = F.col("page")

    def should_include_row(row: Column, row_no: Column) -> Column:
        return is_party_row(row) & (
            F.lit(scan_all_tables)
            | ~markup.is_row_within(page, row_no, TURNOUT_TABLE_ID)
        )

    def parse_party_row(row: Column) -> Column:
        _, name, votes, percentage = _party_cells(page, row)
        return F.struct(
            name.alias("party_name"), votes.alias("hlasy"), percentage.alias("procenta")
        )

    return (
        with_outline(pages)
        .withColumn("turnout_table", markup.table_with_id(page, TURNOUT_TABLE_ID))
        .withColumns(
            {
                "has_page": page.isNotNull(),
                "parse_error": page["error"],
                "heading": markup.get_element_text(page, "headings", 0),
                "headings": markup.get_element_texts(page, "headings"),
                "numbers": markup.get_cell_texts(
                    page,
                    F.col("turnout_table"),
                    NUMBER_CELL_CLASS,
                    len(TURNOUT_COLUMNS),
                ),
                "parties": F.transform(
                    F.filter(page["rows"], should_include_row), parse_party_row
                ),
            }
        )
        .drop("page", "turnout_table")
    )


def with_blanks_as_zero(party_rows: DataFrame) -> DataFrame:
    """Replace blank votes and percentages from a municipality page with ``"0"``."""
    return party_rows.withColumns(
        {name: blank_to_zero(F.col(name)) for name in ("hlasy", "procenta")}
    )


def municipality_reject_reasons() -> dict[str, Column]:
    """Return each extractor's reject reason for an extracted or missing municipality page, null if it yields rows."""
    page_failure = _page_failure_reason()
    return {
        "turnout": page_failure.when(F.isnull("numbers"), "no_table").when(
            ~has_turnout(), "too_few_cells"
        ),
        "parties": page_failure.when(F.size("parties") == 0, "no_rows"),
    }


def extract_region_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the fields extracted from a region page.

    ``numbers`` holds the cell text of the turnout table's first data row; it is empty if there is no such
    row and null if the table is missing. ``party_tables`` holds the party rows, with their ``row_no``, of
    each result table after the first. Thousands separators are stripped from numbers.
    """
    page = F.col("page")
    turnout_table = F.col("turnout_table")
    numbers = F.transform(
        markup.get_cell_texts(page, F.col("turnout_row"), limit=len(TURNOUT_COLUMNS)),
        remove_nbsp,
    )
    party_tables = F.filter(
        markup.tables_with_class(page, RESULT_TABLE_CLASS),
        lambda _, table_no: table_no > 0,
    )

    def parse_party_row(row: Column, row_no: Column) -> Column:
        number, name, votes, percentage = _party_cells(page, row)
        cells = (number, name, remove_nbsp(votes), remove_nbsp(percentage))
        record = F.struct(
            row_no.alias("row_no"),
            *(cell.alias(name) for cell, name in zip(cells, PARTY_COLUMNS))
        )
        return F.when((row_no >= HEADER_ROWS) & is_party_row(row), record)

    return (
        with_outline(pages)
        .withColumn("turnout_table", markup.table_with_id(page, TURNOUT_TABLE_ID))
        .withColumn(
            "turnout_row",
            F.get(markup.get_table_rows(page, turnout_table), HEADER_ROWS),
        )
        .withColumns(
            {
                "has_page": page.isNotNull(),
                "parse_error": page["error"],
                "heading": markup.get_element_text(page, "headings", 0),
                "numbers": F.when(
                    turnout_table.isNotNull(), F.coalesce(numbers, F.array())
                ),
                "party_tables": F.transform(
                    party_tables,
                    lambda table: F.array_compact(
                        F.transform(markup.get_table_rows(page, table), parse_party_row)
                    ),
                ),
            }
        )
        .drop("page", "turnout_table", "turnout_row")
    )


def region_reject_reasons() -> dict[str, Column]:
    """Return each extractor's reject reason for an extracted or missing region page, null if it yields rows."""
    page_failure = _page_failure_reason().when(F.isnull("heading"), "no_heading")
    parties = F.get("party_tables", 0)
    return {
        "turnout": page_failure.when(F.isnull("numbers"), "no_table").when(
            ~has_turnout(), "too_few_cells"
        ),
        "parties": page_failure.when(parties.isNull(), "no_table").when(
            F.size(parties) == 0, "too_few_cells"
        ),
    }


def list_rejects(
    pages: DataFrame,
    keys: Sequence[str],
    reasons: dict[str, Column],
    extractors: Iterable[str] = EXTRACTORS,
) -> DataFrame:
    """Return one row of ``keys``, ``extractor`` and ``reason`` for each extractor that fails on a page."""
    outcomes = F.array(
        [
            F.struct(F.lit(name).alias("extractor"), reasons[name].alias("reason"))
            for name in extractors
        ]
    )
    return pages.select(*keys, F.inline(outcomes)).filter(F.col("reason").isNotNull())


def has_turnout() -> Column:
    """Check whether an extracted page has a complete turnout row."""
    return F.size("numbers") >= len(TURNOUT_COLUMNS)


def turnout_cell(name: str) -> Column:
    """Return the cell text for one of an extracted page's ``TURNOUT_COLUMNS``."""
    return F.get("numbers", TURNOUT_COLUMNS.index(name))


def turnout_cells(names: Iterable[str]) -> list[Column]:
    """Return the text of the given turnout cells, each aliased to its column name."""
    return [turnout_cell(name).alias(name) for name in names]


def region_name() -> Column:
    """Return the region name from an extracted page's first heading, or null."""
    return delete_text(F.col("heading"), HEADING_LABELS["kraj_nazev"])


def is_party_row(row: Column) -> Column:
    """Check whether an outline row has enough cells to be a party row."""
    return markup.cell_count(row) >= len(PARTY_COLUMNS)


def _page_failure_reason() -> Column:
    is_missing = ~F.col("has_page").eqNullSafe(True)
    return F.when(is_missing, "fetch_failed").when(
        F.col("parse_error").isNotNull(), "parse_failed"
    )


def _party_cells(page: Column, row: Column) -> list[Column]:
    return [
        markup.get_cell_text(page, row, position)
        for position in range(len(PARTY_COLUMNS))
    ]
