"""Point-in-time lookups against an SCD Type 2 dimension.

Versions may overlap or have gaps. When several are effective, the one with the latest start takes
precedence, so an older version that was never closed applies again once a later one ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    desc,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    trunc,
    when,
)

from smeltery.operators.joins import lookup
from smeltery.scratch import materialize

# Up to this many versions per key, the join costs no more per row than one monthly bucket would.
MAX_UNBUCKETED_VERSIONS = 31


def is_effective_at(timestamp: Column) -> Column:
    """Return whether a version has started and not yet ended at `timestamp`."""
    has_ended = coalesce(col("effective_to") <= timestamp, lit(False))
    return (col("effective_from") <= timestamp) & ~has_ended


def join_version_as_of(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `version` struct of `effective_from` and `columns`, as of 00:00 on `date_col`.

    A direct join would pair every row of a hot key with all of its versions and then need ranking.
    Instead, overlaps are resolved within the dimension, so each row matches at most one date
    interval. Keys with many versions are bucketed into periods, split at each month in which a
    version starts or ends, and rows join on their period. Each row is therefore compared with at
    most a few dozen intervals, regardless of how many versions its key has.
    """
    spans = _get_version_spans(dimension, key, columns)
    if (
        dimension.groupBy(key)
        .count()
        .filter(col("count") > MAX_UNBUCKETED_VERSIONS)
        .isEmpty()
    ):
        return _join_intervals(rows, spans, key, date_col)
    months = materialize(_get_change_months(spans, key))
    row_month = trunc(date_col, "month")
    last_change_month = array_max(
        F.filter("_months", lambda month: month <= col(date_col))
    )
    start = when(array_contains("_months", row_month), row_month).otherwise(
        last_change_month
    )
    bucketed_rows = (
        lookup(rows, months, key)
        .withColumn("_period", _period_join_key(key, start))
        .drop("_months")
    )
    bucketed_spans = _split_into_periods(lookup(spans, months, key), key)
    return _join_intervals(bucketed_rows, bucketed_spans, "_period", date_col).drop(
        "_period"
    )


def _join_intervals(
    rows: DataFrame, spans: DataFrame, key: str, date_col: str
) -> DataFrame:
    in_interval = (col("_from") <= col(date_col)) & (col(date_col) < col("_until"))
    intervals = _build_disjoint_intervals(_drop_superseded_spans(spans, key), key)
    return lookup(rows, intervals, key, where=in_interval).drop("_from", "_until")


def _get_version_spans(
    dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Convert versions to `[first_day, end_day)` spans, dropping those that cover no midnight."""
    end_sentinel = date_add(lit(date.max), 1)
    spans = dimension.filter(isnotnull(key)).select(
        key,
        _ceil_to_date("effective_from").alias("first_day"),
        coalesce(_ceil_to_date("effective_to"), end_sentinel).alias("end_day"),
        struct("effective_from", *columns).alias("version"),
    )
    return spans.filter("end_day > first_day")


def _get_change_months(spans: DataFrame, key: str) -> DataFrame:
    """For each key with many spans, collect month-truncated start and end dates as `_months`."""
    starts, ends = (
        collect_set(trunc(day, "month")) for day in ("first_day", "end_day")
    )
    months = sort_array(array_union(starts, ends)).alias("_months")
    key_stats = spans.groupBy(key).agg(months, count("*").alias("spans"))
    return key_stats.filter(col("spans") > MAX_UNBUCKETED_VERSIONS).drop("spans")


def _period_join_key(key: str, start: Column) -> Column:
    """Build the composite join key. An unbucketed key has a single period with a null start."""
    return struct(key, start.alias("start"))


def _split_into_periods(spans: DataFrame, key: str) -> DataFrame:
    period_starts = "filter(_months, month -> month >= trunc(first_day, 'month') AND month < end_day)"
    next_start = expr("get(_months, int(array_position(_months, start)))")
    return spans.withColumn("start", explode_outer(expr(period_starts))).select(
        _period_join_key(key, col("start")).alias("_period"),
        greatest("first_day", "start").alias("first_day"),
        least("end_day", next_start).alias("end_day"),
        "version",
    )


def _drop_superseded_spans(spans: DataFrame, key: str) -> DataFrame:
    """Drop spans that are fully covered by a later version with the same `first_day`."""
    latest = spans.groupBy(key, "first_day", "end_day").agg(
        F.max("version").alias("version")
    )
    latest_first = Window.partitionBy(key, "first_day").orderBy(
        desc("version.effective_from")
    )
    max_end_day = F.max("end_day").over(latest_first)
    return (
        latest.repartition(key)
        .withColumn("reach", max_end_day)
        .filter("end_day = reach")
    )


def _build_disjoint_intervals(spans: DataFrame, key: str) -> DataFrame:
    """Split each key's timeline at span boundaries and select the latest version per interval."""
    latest_span = (
        "array_max(filter(spans, span -> span.first_day <= cut AND cut < span.end_day))"
    )
    interval = f"struct(cut AS _from, get(cuts, place + 1) AS _until, {latest_span}.version AS version)"
    return (
        spans.groupBy(key)
        .agg(
            collect_list(struct("version", "first_day", "end_day")).alias("spans"),
            expr(
                "sort_array(array_union(collect_set(first_day), collect_set(end_day))) AS cuts"
            ),
        )
        .selectExpr(key, f"inline(transform(cuts, (cut, place) -> {interval}))")
        .filter("version IS NOT NULL")
    )


def _ceil_to_date(timestamp_col: str) -> Column:
    return date_add(
        (col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
    )
