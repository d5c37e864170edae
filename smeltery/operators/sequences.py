"""Skew-resistant window operators over each key's time-ordered rows.

Two passes avoid sending all rows for a key to a single task. The first partitions by key and hour.
Only the first and last row of each hour then lack a neighbour, so the second pass partitions those
boundary rows by key alone and leaves all other rows partitioned by key and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from smeltery.functions.dates import truncate_to_hour


def with_previous(
    rows: DataFrame, key: str, timestamp_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct of `columns` from the key's preceding row, or null if it has none."""
    values = struct(*columns)
    hourly_window = Window.partitionBy(key, "_hour").orderBy(timestamp_col)
    with_neighbours = rows.withColumn(
        "_hour", truncate_to_hour(timestamp_col)
    ).withColumns(
        {
            "previous": lag(values).over(hourly_window),
            "_next": lead(timestamp_col).over(hourly_window),
        }
    )
    boundary_window = Window.partitionBy(key, _hour_if_interior("_next")).orderBy(
        timestamp_col
    )
    previous = coalesce("previous", lag(values).over(boundary_window))
    return with_neighbours.withColumn("previous", previous).drop("_hour", "_next")


def collapse_into_periods(
    rows: DataFrame,
    key: str,
    timestamp_col: str,
    tracked: Sequence[str],
    few_per_key: bool = False,
) -> DataFrame:
    """Collapse consecutive rows with equal `tracked` values (null-safe) into their first row.

    `timestamp_col` must be unique per key. Adds `until`, the start of the key's next period;
    `previous`, the tracked values of the preceding period; and `row_count`, the number of rows
    collapsed. Set `few_per_key` to skip the hourly pass when each key is known to have few rows,
    such as one per load.
    """
    state = struct(*tracked)
    periods = rows.withColumns(
        {
            "previous": lit(None).cast(rows.select(*tracked).schema.toNullable()),
            "until": lit(None).cast(rows.schema[timestamp_col].dataType),
            "row_count": lit(1),
        }
    )
    if few_per_key:
        return _collapse_unchanged(periods, [key], timestamp_col, state)
    periods = _collapse_unchanged(
        periods.withColumn("_hour", truncate_to_hour(timestamp_col)),
        [key, "_hour"],
        timestamp_col,
        state,
    )
    periods = periods.withColumn("_hour", _hour_if_interior("until"))
    return _collapse_unchanged(periods, [key, "_hour"], timestamp_col, state).drop(
        "_hour"
    )


def _hour_if_interior(next_col: str) -> Column:
    """Return `_hour` for rows with both neighbours in the same hour, or null for boundary rows."""
    return when(isnotnull("previous") & isnotnull(next_col), col("_hour"))


def _collapse_unchanged(
    rows: DataFrame, partition_cols: Sequence[str], timestamp_col: str, state: Column
) -> DataFrame:
    """Fill in missing `previous` and `until` per partition, then collapse runs of equal `state`."""
    ordered_window = Window.partitionBy(*partition_cols).orderBy(timestamp_col)
    period_window = Window.partitionBy(*partition_cols, "_period")
    is_period_start = ~state.eqNullSafe(col("previous"))
    return (
        rows.withColumns(
            {
                "previous": coalesce("previous", lag(state).over(ordered_window)),
                "until": coalesce("until", lead(timestamp_col).over(ordered_window)),
            }
        )
        .withColumn("_period", count_if(is_period_start).over(ordered_window))
        .withColumns(
            {
                "until": max_by("until", timestamp_col).over(period_window),
                "row_count": F.sum("row_count").over(period_window),
            }
        )
        .filter(is_period_start)
        .drop("_period")
    )
