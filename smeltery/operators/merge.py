"""Building blocks for MERGE and UPDATE, implemented as joins and projections."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, when

from smeltery.operators.sizes import estimate_bytes, fits_broadcast

MAX_KEYS_IN_ERROR = 5
# A target at least this many times larger than the source is scanned twice instead of shuffled.
MIN_SIZE_RATIO = 10


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, making the result nondeterministic."""


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` if `key` contains duplicate values."""
    duplicates = (
        rows.groupBy(key)
        .count()
        .filter("count > 1")
        .orderBy(key)
        .take(MAX_KEYS_IN_ERROR)
    )
    if duplicates:
        examples = ", ".join(repr(row[key]) for row in duplicates)
        raise DuplicateKeyError(
            f"the merge source repeats values of {key}, such as {examples}"
        )


def semi_join_keys(rows: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """Return the rows whose `key` is in the single-column DataFrame `keys`."""
    return rows.join(keys.toDF("_merge_key"), key == col("_merge_key"), "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """Return the rows whose `key` is not in `keys`, i.e. those unaffected by upserting `keys`."""
    return rows.join(keys.toDF("_merge_key"), key == col("_merge_key"), "left_anti")


def merge_ranked(
    target: DataFrame,
    source: DataFrame,
    key: Column,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge `source` into `target`, using `deduplicate` to keep the top-ranked rows per `key`.

    `target` must already be deduplicated. If the source is relatively small and its keys can be
    broadcast, only the matching target rows are shuffled and ranked. The rest pass through.
    """
    keys = source.select(key).distinct()
    if estimate_bytes(target) < MIN_SIZE_RATIO * estimate_bytes(
        source
    ) or not fits_broadcast(keys):
        return deduplicate(union_all([target, source]))
    keys = broadcast(keys)
    candidates = union_all([semi_join_keys(target, keys, key), source])
    return union_all([anti_join_keys(target, keys, key), deduplicate(candidates)])


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set `values` on rows matching `condition`. All expressions use the pre-update row."""
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
