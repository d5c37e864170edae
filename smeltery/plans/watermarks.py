"""High watermarks: the change timestamp up to which each source has been loaded.

The log is append-only, and the most recently written row is the current watermark. This lets an
operator rewind a watermark by appending a row.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, struct

from smeltery.functions.dates import seconds_between, timestamp_literal
from smeltery.functions.parsing import parse_timestamp

# Default for a source whose watermark is missing or unparseable.
INITIAL_WATERMARK = datetime(1900, 1, 1)
WRITE_ORDER = ("updated_at", "last_watermark")
SECONDS_PER_HOUR = 3600


class Watermark(NamedTuple):
    """A source's watermark and its write time, which is None if it was never written."""

    value: datetime = INITIAL_WATERMARK
    written_at: datetime | None = None


def get_current_watermark(watermark_log: DataFrame, source_name: str) -> Watermark:
    """Return the watermark the next load starts after, as a constant for predicate pushdown."""
    watermarks = watermark_log.filter(col("source_name") == source_name)
    latest = watermarks.orderBy(*map(desc, WRITE_ORDER)).limit(1)
    row = latest.select(parse_timestamp(col("last_watermark")), "updated_at").first()
    return (
        Watermark() if row is None else Watermark(row[0] or INITIAL_WATERMARK, row[1])
    )


def get_watermark_status(watermark_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each source's current watermark, its lag and how many times it was rewound."""
    write_order_window = Window.partitionBy("source_name").orderBy(*WRITE_ORDER)
    watermarks = watermark_log.withColumn(
        "watermark", parse_timestamp(col("last_watermark"))
    )
    source_stats = (
        watermarks.withColumn(
            "set_back", col("watermark") < lag("watermark").over(write_order_window)
        )
        .groupBy("source_name")
        .agg(
            F.max(struct(*WRITE_ORDER, "watermark")).alias("last"),
            count("*").alias("marks"),
            count_if("set_back").alias("setbacks"),
        )
    )
    lag_seconds = seconds_between(col("last.watermark"), timestamp_literal(as_of))
    return source_stats.select(
        "source_name",
        "last.last_watermark",
        "last.updated_at",
        "last.watermark",
        (lag_seconds / SECONDS_PER_HOUR).alias("lag_hours"),
        "marks",
        "setbacks",
    )
