"""Operators for Type 2 slowly changing dimensions (SCD).

A dimension has one row per version of a key, valid from `effective_from` until `effective_to`.
Open versions are flagged with `is_current`. Interrupted or concurrent runs can leave a key with
multiple current rows or none, and every operator here tolerates both cases.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from smeltery.functions.conditions import any_of
from smeltery.functions.dates import timestamp_literal
from smeltery.operators.joins import lookup
from smeltery.operators.merge import update_where
from smeltery.operators.rules import reason_text
from smeltery.operators.sequences import collapse_into_periods


@dataclass(frozen=True)
class Scd2Spec:
    """Dimension columns. Changes to `tracked` create a version; `carried` are only copied."""

    key: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()

    @property
    def values(self) -> tuple[str, ...]:
        """All non-key columns copied from the source row into a version."""
        return self.tracked + self.carried


def detect_changes(
    dimension: DataFrame, source: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Compare `source`, which has one row per key, with the dimension's current rows.

    Adds `change_kind` to the source columns: new, absent, changed (two non-null values differ),
    null_only (the only changes are to or from null) or unchanged. `changed_columns` lists the
    tracked columns that differ from any current row for the key.
    """
    joined = source.withColumn("_in_source", lit(True)).join(
        _get_current_ranges(dimension, spec), spec.key, "full"
    )
    changed = {name: _is_outside_range(name, col(name)) for name in spec.tracked}
    changed_null_safe = {
        name: changed[name]
        | expr(f"IF({name} IS NULL, _max_{name} IS NOT NULL, _null_{name})")
        for name in spec.tracked
    }
    kind = (
        when(isnull("_is_known"), "new")
        .when(isnull("_in_source"), "absent")
        .when(any_of(changed.values()), "changed")
        .when(any_of(changed_null_safe.values()), "null_only")
        .otherwise("unchanged")
    )
    changed_columns = when(col("_in_source"), reason_text(changed_null_safe, ","))
    return joined.select(
        spec.key,
        *spec.values,
        kind.alias("change_kind"),
        changed_columns.alias("changed_columns"),
    )


def build_new_versions(
    dimension: DataFrame,
    source: DataFrame,
    spec: Scd2Spec,
    effective_from: datetime,
    null_is_change: bool = False,
) -> DataFrame:
    """Build one new version for each new or changed key in `source`.

    Changes to or from null only count if `null_is_change` is set. A key with multiple current rows
    is compared with each of them, and only the few new or changed rows are then deduplicated.
    """

    def has_changed(name: str) -> Column:
        incoming = col(name)
        stored = col("_current")[name]
        return ~incoming.eqNullSafe(stored) if null_is_change else incoming != stored

    state = struct(*spec.tracked).alias("_current")
    joined = source.join(
        dimension.filter("is_current").select(spec.key, state), spec.key, "left"
    )
    is_new_version = isnull("_current") | any_of(map(has_changed, spec.tracked))
    rows = joined.filter(is_new_version).select(spec.key, *spec.values).distinct()
    return _as_versions(
        rows, spec, timestamp_literal(effective_from), lit(None).cast("timestamp_ntz")
    )


def replay_versions(
    dimension: DataFrame, loads: DataFrame, spec: Scd2Spec, timestamp_col: str
) -> DataFrame:
    """Return the new versions produced by merging `loads` in chronological order.

    `loads` must have one row per key and timestamp. Each row is compared with the version current
    at that time, not with the previous row, and null comparisons count as unchanged, so the result
    depends on all earlier merges. This fold runs over one array per key, holding only the loads in
    which its tracked values changed. Any number of loads is replayed in a single job.
    """
    state = struct(*spec.tracked)
    has_changed = ~state.eqNullSafe(
        lag(state).over(Window.partitionBy(spec.key).orderBy(timestamp_col))
    )
    timelines = (
        loads.withColumn("_moved", has_changed)
        .filter("_moved")
        .groupBy(spec.key)
        .agg(
            sort_array(collect_list(struct(timestamp_col, *spec.values))).alias(
                "_loads"
            )
        )
        .join(_get_current_ranges(dimension, spec), spec.key, "left")
    )

    def merge_load(acc: Column, load: Column) -> Column:
        latest = try_element_at(acc, lit(-1))
        differs_from_stored = any_of(
            _is_outside_range(name, load[name]) for name in spec.tracked
        )
        differs_from_latest = any_of(
            load[name] != latest[name] for name in spec.tracked
        )
        is_new_or_changed = isnull("_is_known") | differs_from_stored
        is_new_version = when(latest.isNull(), is_new_or_changed).otherwise(
            differs_from_latest
        )
        return when(is_new_version, array_append(acc, load)).otherwise(acc)

    version_array = aggregate("_loads", F.slice("_loads", 1, 0), merge_load)
    versions = timelines.select(spec.key, inline(version_array))
    effective_to = lead(timestamp_col).over(
        Window.partitionBy(spec.key).orderBy(timestamp_col)
    )
    return _as_versions(
        versions.withColumn("until", effective_to),
        spec,
        col(timestamp_col),
        col("until"),
    )


def close_superseded(
    dimension: DataFrame, new_versions: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Close each key's current rows at the start of its earliest new version."""
    starts = new_versions.groupBy(spec.key).agg(
        F.min("effective_from").alias("_closes_at")
    )
    updated = update_where(
        lookup(dimension, starts, spec.key),
        col("is_current") & isnotnull("_closes_at"),
        {"effective_to": col("_closes_at"), "is_current": lit(False)},
    )
    return updated.select(dimension.columns)


def build_contiguous_history(
    rows: DataFrame, spec: Scd2Spec, timestamp_col: str, few_per_key: bool = False
) -> DataFrame:
    """Build versions without gaps or overlaps from timestamped rows, using null-safe comparison."""
    periods = collapse_into_periods(
        rows, spec.key, timestamp_col, spec.tracked, few_per_key
    )
    return _as_versions(periods, spec, col(timestamp_col), col("until"))


def _get_current_ranges(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Aggregate each key's current rows to a min, max and has-null flag per tracked column.

    A value differs from at least one current row if and only if it differs from the min or max.
    """
    aggregations = [
        expr(sql)
        for name in spec.tracked
        for sql in (
            f"min({name}) AS _min_{name}",
            f"max({name}) AS _max_{name}",
            f"bool_or({name} IS NULL) AS _null_{name}",
        )
    ]
    current = dimension.filter("is_current").groupBy(spec.key)
    return current.agg(lit(True).alias("_is_known"), *aggregations)


def _is_outside_range(name: str, value: Column) -> Column:
    return (value != col(f"_min_{name}")) | (value != col(f"_max_{name}"))


def _as_versions(
    rows: DataFrame, spec: Scd2Spec, start: Column, end: Column
) -> DataFrame:
    return rows.select(
        spec.key,
        *spec.values,
        start.alias("effective_from"),
        end.alias("effective_to"),
        end.isNull().alias("is_current"),
    )
