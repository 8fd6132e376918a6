"""Cleaning and normalization of scraped text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Matches the same characters as ``str.isspace``: Unicode whitespace and the four information separators.
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def delete_text(text: Column, substring: str) -> Column:
    """Remove every literal occurrence of ``substring``."""
    return F.replace(text, F.lit(substring))


def remove_nbsp(text: Column) -> Column:
    """Remove no-break spaces, which are used as thousands separators."""
    return delete_text(text, NO_BREAK_SPACE)


def remove_white_space(text: Column) -> Column:
    """Remove all whitespace characters."""
    return F.regexp_replace(text, _WHITE_SPACE, "")


def squeeze_white_space(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{_WHITE_SPACE}+", " "))


def blank_to_zero(text: Column) -> Column:
    """Replace an empty string with ``"0"``, leaving other values unchanged."""
    return F.when(text == "", "0").otherwise(text)


def fold_name(name: Column) -> Column:
    """Normalize a name for matching: strip accents, lowercase, and collapse and trim whitespace.

    Spark has no Unicode decomposition, so that step is a Python UDF. Apply it to distinct names, not to every row.
    """
    decomposed = F.arrow_udf(_normalize_nfd, "string")(name)
    return squeeze_white_space(F.lower(F.regexp_replace(decomposed, r"\p{M}", "")))


def _normalize_nfd(names: pa.Array) -> pa.Array:
    return pa.array(
        [name and unicodedata.normalize("NFD", name) for name in names.to_pylist()],
        pa.string(),
    )
