"""Numeric parsing for string columns.

Votes are stored as raw text, and consumers differ in how strictly they parse it. None of
these expressions raises on malformed input, whether or not the session is in ANSI mode.
"""

import string

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from ballotmill.functions.text import blank_to_zero, delete_text, remove_nbsp

_DECIMAL = r"\A *([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *\z"
COUNT_DIGITS = 9
_BIGINT_DIGITS = 19


def is_digits(text: Column, max_digits: int) -> Column:
    """Check whether the text is one to ``max_digits`` ASCII digits. Several times faster than a regex."""
    return F.octet_length(text).between(1, max_digits) & (
        F.ltrim(text, F.lit(string.digits)) == ""
    )


def to_non_negative_int(text: Column, max_digits: int) -> Column:
    """Parse one to ``max_digits`` ASCII digits as a bigint, returning null for any other input."""
    return F.when(is_digits(text, max_digits), text.cast("bigint"))


def to_count(text: Column) -> Column:
    """Parse a count of one to nine digits, ignoring spaces and no-break spaces. Return null if invalid."""
    # Fast path: nearly all values are plain digits, so the fallback is rarely evaluated.
    return F.coalesce(
        to_non_negative_int(text, COUNT_DIGITS),
        to_non_negative_int(_remove_separators(text), COUNT_DIGITS),
    )


def to_count_or_zero(text: Column) -> Column:
    """Parse a count like ``to_count``, but treat a blank as 0, as the result pages do."""
    return to_non_negative_int(blank_to_zero(_remove_separators(text)), COUNT_DIGITS)


def to_int_strict(text: Column) -> Column:
    """Parse a 32-bit integer like a SQL database: digits with optional sign and padding. Return null if invalid."""
    return F.when(
        is_digits(text, COUNT_DIGITS) | text.rlike(r"\A *[+-]?[0-9]+ *\z"),
        text.try_cast("int"),
    )


def fails_strict_cast(text: Column) -> Column:
    """Check whether a database's integer cast would raise. Null casts to null and is not a failure."""
    return text.isNotNull() & to_int_strict(text).isNull()


def to_int_lenient(text: Column) -> Column:
    """Parse any decimal number and truncate it toward zero. Return 0 for null, invalid input or 64-bit overflow.

    The decimal point is shifted with string operations, because a cast to double or decimal would round
    ``0.999...`` up before truncation.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    n_int_digits = F.length(digits) - F.length(fraction) + shift
    truncated = F.concat(sign, F.rpad(digits, n_int_digits.cast("int"), "0")).try_cast(
        "bigint"
    )
    return F.coalesce(
        to_non_negative_int(text, COUNT_DIGITS),
        F.when(n_int_digits.between(1, _BIGINT_DIGITS), truncated),
        F.lit(0),
    )


def to_hundredths(percentage: Column) -> Column:
    """Parse a percentage such as ``62,43`` as 6243, returning null for any other format."""
    return F.when(
        percentage.rlike(r"\A[0-9]{1,3},[0-9]{2}\z"),
        delete_text(percentage, ",").cast("bigint"),
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide using integer arithmetic to avoid floating-point rounding."""
    return F.call_function("div", dividend.cast("bigint"), divisor.cast("bigint"))


def share_of_group_total(value_col: str, *group_cols: str) -> Column:
    """Divide ``value_col`` by its group total; null if the total is 0. Intended for groups with one row per party."""
    return F.try_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*group_cols))
    )


def _remove_separators(text: Column) -> Column:
    return remove_nbsp(delete_text(text, " "))
