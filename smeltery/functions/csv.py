"""Column expressions for parsing CSV lines with an unknown number of fields.

Spark's built-in CSV parser needs a fixed schema and cannot distinguish empty from missing fields.
Fields are comma-delimited and not trimmed. Quoted fields may contain commas and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_QUOTED_FIELD = rf'\A"({_QUOTED_TEXT})"?'


def has_text(line: Column | str) -> Column:
    """Check whether a line contains anything besides spaces, tabs and other control characters."""
    return rlike(line, lit(r"[^\x00-\x20]"))


def strip_line_ending(line_col: str) -> Column:
    """Strip the trailing carriage return of a CRLF line ending. Any others are field data."""
    stripped = left(line_col, length(line_col) - 1)
    return when(col(line_col).endswith("\r"), stripped).otherwise(col(line_col))


def parse_header(line: Column) -> Column:
    """Parse column names from a header, ignoring a byte order mark. Null yields no names."""
    return parse_fields(regexp_replace(coalesce(line, lit("")), "^\ufeff+", ""))


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain split."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def parse_field(field: Column) -> Column:
    """Unquote and unescape a field from `split_fields`, returning null if it is empty."""
    unquoted = replace(regexp_replace(field, _QUOTED_FIELD, "$1"), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def parse_fields(line: Column) -> Column:
    """Parse a line into an array of field values, with null for empty fields."""
    return transform(split_fields(line), parse_field)
