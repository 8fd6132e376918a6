"""Parsing of CSV content stored in a string column.

Spark's CSV reader reads files and applies one header to all of them. Deliveries arrive as column values,
each with its own column order, so they are split into records and fields with regular expressions. All
quantifiers are possessive, which keeps matching linear and avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(content: Column) -> Column:
    """Split CSV content into non-empty records, header first, dropping the byte-order mark and line terminators."""
    return F.regexp_extract_all(
        F.regexp_replace(content, r"\A\x{FEFF}", ""), F.lit(_RECORD), 0
    )


def csv_fields(record: Column) -> Column:
    """Split a record into field values. Quotes are escaped by doubling; backslashes are literal."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
