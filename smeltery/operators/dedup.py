"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number, substring, xxhash64
from pyspark.sql.types import StringType

from smeltery.functions.names import quote_identifier
from smeltery.operators.sizes import repartition_large_row_groups


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by the `order_by` columns descending with nulls last.

    Spark plans `row_number() = 1` as a group limit on both sides of the shuffle. Each task emits
    at most one row per key, so even a key with a third of the rows does not skew the shuffle.
    This requires each task to sort its input, so oversized row groups are repartitioned first, on
    both the keys and `order_by`: on the keys alone, a hot key would still land in one task.
    """
    ordering = [desc_nulls_last(quote_identifier(name)) for name in order_by]
    window = Window.partitionBy(_sort_prefix(df, keys), *keys).orderBy(*ordering)
    repartitioned = repartition_large_row_groups(
        df, [*keys, *map(quote_identifier, order_by)]
    )
    ranked = repartitioned.withColumn("_rank_in_key", row_number().over(window))
    return ranked.filter("_rank_in_key = 1").drop("_rank_in_key")


def _sort_prefix(df: DataFrame, keys: Sequence[Column | str]) -> Column:
    """Build a leading sort column that distinguishes most keys without changing the grouping.

    Spark sorts on the first eight bytes of the first column and compares full rows on a tie, and
    sequential ids all share the same prefix. Unlike a hash, the suffix of a string id also
    preserves row locality, which improves compression in shuffles and files.
    """
    if df.select(keys[0]).schema[0].dataType == StringType():
        return substring(keys[0], -8, 8)
    return xxhash64(*keys)
