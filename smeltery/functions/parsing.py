"""Strict string parsers that return null for malformed input instead of raising.

Spark's casts are lenient: they trim whitespace and accept `2024-1-5 noon` as a date and `1d` or
`NaN` as a number. Each parser therefore validates the whole string against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, lit, right, rlike, when
from pyspark.sql.types import DataType

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?"
_OFFSET = r"[+-](?:0\d|1[0-4]):[0-5]\d"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike `^...$`, this rejects a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def _cast_if_matches(text: Column, pattern: str, type_name: str) -> Column:
    return when(is_full_match(text, pattern), text.try_cast(type_name))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DAY, "date")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return _cast_if_matches(text, _INTEGER, "int")


def parse_bigint(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return _cast_if_matches(text, _INTEGER, "bigint")


def parse_double(text: Column) -> Column:
    """Parse a double with an optional sign, decimal point and exponent."""
    return _cast_if_matches(text, _DECIMAL, "double")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with a T or space separator, converting to UTC if it has an offset."""
    local_ts = text.try_cast("timestamp_ntz")
    return when(is_full_match(text, f"{_DAY}[T ]{_TIME}Z?"), local_ts).when(
        is_full_match(text, f"{_DAY}[T ]{_TIME}{_OFFSET}"),
        convert_timezone(right(text, lit(len("+00:00"))), lit("UTC"), local_ts),
    )


_PARSERS = {
    "string": lambda text: text,
    "date": parse_date,
    "int": parse_int,
    "bigint": parse_bigint,
    "double": parse_double,
    "timestamp_ntz": parse_timestamp,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` with the strict parser for `data_type`."""
    return _PARSERS[data_type.simpleString()](text)
