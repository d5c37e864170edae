"""Date keys and timezone-naive timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    dayofmonth,
    expr,
    hour,
    make_dt_interval,
    when,
)


def as_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    if timestamp.tzinfo is None:
        return timestamp
    return timestamp.astimezone(timezone.utc).replace(tzinfo=None)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return as_utc(datetime.now(timezone.utc))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would interpret `timestamp` in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(timestamp).isoformat()}'")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: str) -> Column:
    """Convert a yyyyMMdd integer key to a date, or null if it is not a valid date."""
    year = expr(f"{key} div 10000")
    month = expr(f"{key} div 100 % 100")
    day = col(key) % 100
    # Date arithmetic is much cheaper than string parsing, but invalid dates roll over.
    month_offset = ((year - 1) * 12 + month - 1).cast("int")
    candidate = date_add(add_months(expr("DATE '0001-01-01'"), month_offset), day - 1)
    is_valid = (
        year.between(1000, 9999)
        & (F.month(candidate) == month)
        & (F.day(candidate) == day)
    )
    return when(is_valid, candidate)


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")
