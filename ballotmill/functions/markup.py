"""Selectors for a parsed page outline.

An element's descendants are contiguous in the outline's arrays, so every lookup is a native
``slice`` or ``filter``, regardless of nesting depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def table_with_id(page: Column, table_id: str) -> Column:
    """Return the first table with the given id, or null if there is none."""
    return F.get(F.filter(page["tables"], lambda table: table["id"] == table_id), 0)


def tables_with_class(page: Column, css_class: str) -> Column:
    """Return the tables that have the given CSS class."""
    return F.filter(
        page["tables"], lambda table: _has_class(table["classes"], css_class)
    )


def get_table_rows(page: Column, table: Column) -> Column:
    """Return the rows of a table, including nested rows."""
    return F.slice(
        page["rows"], table["first_row"] + 1, table["end_row"] - table["first_row"]
    )


def is_row_within(page: Column, row_no: Column, table_id: str) -> Column:
    """Check whether row ``row_no`` of the page is a descendant of a table with the given id."""
    return F.exists(
        page["tables"],
        lambda table: (row_no >= table["first_row"])
        & (row_no < table["end_row"])
        & table["id"].eqNullSafe(table_id),
    )


def cell_count(element: Column) -> Column:
    """Return the number of cells in a table or row, including nested cells."""
    return element["end_cell"] - element["first_cell"]


def get_cell_positions(
    page: Column, element: Column, css_class: str | None = None
) -> Column:
    """Return the cell positions of a table or row, including nested cells, optionally filtered by CSS class."""

    def is_match(position: Column) -> Column:
        in_range = position < element["end_cell"]
        return (
            in_range & _has_class(F.get(page["cell_classes"], position), css_class)
            if css_class
            else in_range
        )

    return F.filter(F.sequence(element["first_cell"], element["end_cell"]), is_match)


def get_element_text(page: Column, field: str, position: Column | int) -> Column:
    """Return the decoded, stripped text of an element in ``cells`` or ``headings``, including its descendants."""
    byte_range = F.get(page["nested"][field], position)
    nested_text = F.substr(
        page["nested"]["text"], byte_range["start"] + 1, byte_range["length"]
    )
    return F.coalesce(F.get(page[field], position), nested_text.cast("string"))


def get_element_texts(page: Column, field: str) -> Column:
    """Return the text of every element in a page's ``cells`` or ``headings``."""
    return F.transform(
        page[field], lambda _, position: get_element_text(page, field, position)
    )


def get_cell_texts(
    page: Column,
    element: Column,
    css_class: str | None = None,
    limit: int | None = None,
) -> Column:
    """Return the cell texts of a table or row. Outer cells repeat nested text, so set ``limit`` where possible."""
    positions = get_cell_positions(page, element, css_class)
    return F.transform(
        F.slice(positions, 1, limit) if limit else positions,
        lambda i: get_element_text(page, "cells", i),
    )


def get_cell_text(page: Column, row: Column, position: int) -> Column:
    """Return the cell text at a zero-based position in a row. The caller must ensure the position is in bounds."""
    return get_element_text(page, "cells", row["first_cell"] + position)


def _has_class(classes: Column, css_class: str) -> Column:
    return classes.contains(f" {css_class} ")
