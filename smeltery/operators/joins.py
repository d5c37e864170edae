"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from smeltery.operators.sizes import fits_broadcast
from smeltery.scratch import materialize

ROWS_PER_SALT_BUCKET = 50_000
MAX_SALT_BUCKETS = 65_536
MAX_SALTED_KEYS = 10_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, where each row has at most one match on `key` and `where`.

    If `lookup_df` is small enough, it is broadcast to avoid shuffling `df`. Size estimates ignore
    filters and aggregates, so a table that appears too large is materialized and measured. If it
    is still too large, the join falls back to salting the hot keys.

    `how` is left, inner, left_semi or left_anti. `keys_like` is a DataFrame in which the hot keys
    of `df` are cheaper to count, such as its raw source data.
    """
    if not fits_broadcast(lookup_df):
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), [key], how, where)
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, key)
    return salted_join(df, lookup_df, key, how, hot_keys, where)


def flag_unmatched_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str, keys_like: DataFrame
) -> DataFrame:
    """Add `flag_col`, true if `key` is null or missing from `lookup_df` (duplicates allowed).

    If the lookup keys are too large to broadcast, join on the unmatched keys instead. They are
    usually few, which avoids shuffling `df`. They are found among the distinct keys of
    `keys_like`, which must contain every key in `df`.
    """

    def flag_matches(keys: DataFrame) -> DataFrame:
        return lookup(
            df, keys.distinct().withColumn(flag_col, lit(True)), key, "left", keys_like
        )

    lookup_df = lookup_df.select(key)
    if fits_broadcast(lookup_df):
        return flag_matches(lookup_df).withColumn(flag_col, isnull(flag_col))
    unmatched = materialize(
        keys_like.select(key).distinct().join(lookup_df, key, "left_anti")
    )
    return flag_matches(unmatched).withColumn(
        flag_col, isnotnull(flag_col) | isnull(key)
    )


def find_hot_keys(
    df: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the most frequent keys, with the number of salt buckets for each in `_slices`.

    The result is capped at `MAX_SALTED_KEYS` rows, so it is safe to broadcast. A key excluded by
    the cap accounts for at most 0.01% of the rows and is joined as a single bucket.
    """
    n_buckets = least(ceil(col("count") / rows_per_slice), lit(MAX_SALT_BUCKETS))
    return (
        df.groupBy(key)
        .count()
        .filter(col("count") > rows_per_slice)
        .orderBy(desc("count"), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, n_buckets.cast("int").alias("_slices"))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot_keys: DataFrame,
    where: Column | None = None,
) -> DataFrame:
    """Shuffle-join with `hot_keys` salted, replicating their `lookup_df` rows for each bucket.

    The salt is derived from each row's source partition id. This also spreads exact duplicates,
    and a task retried after executor loss assigns each row to the same bucket as before.
    Null keys never match, so they are spread across all partitions.
    """

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = _join(side, broadcast(hot_keys), [key], "left")
        return joined.withColumn("_join_salt", salt).drop("_slices")

    n_buckets = coalesce("_slices", lit(1))
    partition = spark_partition_id()
    salted = with_salt(
        df, when(isnull(key), partition).otherwise(pmod(partition, n_buckets))
    )
    replicated = with_salt(lookup_df, explode(sequence(lit(0), n_buckets - 1)))
    return _join(salted, replicated, [key, "_join_salt"], how, where).drop("_join_salt")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys`, preserving the column order of `left`."""
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
