"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    sort_array,
    when,
)


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum `column` over the rows matching `where`, returning 0 if there are no non-null values."""
    values = col(column) if isinstance(column, str) else column
    return coalesce(F.sum(values if where is None else when(where, values)), lit(0))


def array_union_agg(array_col: Column | str) -> Column:
    """Collect an array column's distinct elements. For low-cardinality data, such as column names."""
    return array_distinct(flatten(collect_set(sort_array(array_col))))
