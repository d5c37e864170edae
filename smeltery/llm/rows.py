"""Column helpers that let operators accept DataFrames with arbitrary column names and contents."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from smeltery.functions.names import quote_identifier
from smeltery.operators.joins import find_hot_keys


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return col(quote_identifier(name))


def utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(quoted_col(name).cast("string"), lit("")).cast("binary")


def word_count(name: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(quoted_col(name), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def wrap_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `temp_cols`."""
    columns = (column.alias(name) for name, column in temp_cols.items())
    return rows.select(struct(*map(quoted_col, rows.columns)).alias("row"), *columns)


def unwrap_rows(rows: DataFrame, **output_cols: Column) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and append `output_cols`.

    An output column replaces any input column of the same name.
    """
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in output_cols.items()),
    )


def alias_passthrough_columns(
    rows: DataFrame, exclude: Collection[str] = ()
) -> tuple[DataFrame, list[Column]]:
    """Give positional aliases to all columns not in `exclude`.

    Return the renamed DataFrame and the select expressions that restore the original names.
    """
    aliases = [
        name if name in exclude else f"input_{i}" for i, name in enumerate(rows.columns)
    ]
    restore_exprs = [
        quoted_col(alias).alias(name) for alias, name in zip(aliases, rows.columns)
    ]
    return rows.toDF(*aliases), restore_exprs


def salt_skewed_hashes(
    rows: DataFrame, hash_col: str, skew_threshold: int
) -> DataFrame:
    """Salt the values of `hash_col` that occur in more than `skew_threshold` rows.

    Hashing cannot separate identical rows, so the salt is the source partition id, which is stable
    across task retries. All other rows keep a hash that is independent of the input partitioning.
    """
    salted_hash = xxhash64(hash_col, spark_partition_id())
    flagged_df = rows.join(
        broadcast(find_hot_keys(rows, hash_col, skew_threshold)), hash_col, "left"
    )
    output_hash = when(isnull("_slices"), col(hash_col)).otherwise(salted_hash)
    return flagged_df.withColumn(hash_col, output_hash).drop("_slices")
