"""Exact, null-safe comparison of table snapshots across all columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from smeltery.functions.names import quote_identifier
from smeltery.operators.merge import union_all


def count_rows_per_snapshot(
    snapshots: Sequence[DataFrame], key: str | None = None
) -> DataFrame:
    """Return each distinct row with its occurrence count in the n-th snapshot as `_in_<n>`.

    Rows are shuffled once, with their original columns. If `key` is given, they are partitioned by
    that column alone, so grouping the result by it needs no second shuffle.
    """
    combined = union_all(
        df.withColumn("_state", lit(n)) for n, df in enumerate(snapshots)
    )
    if key is not None:
        combined = combined.repartition(key)
    counts = (expr(f"count_if(_state = {n}) AS _in_{n}") for n in range(len(snapshots)))
    return combined.groupBy(
        *map(quote_identifier, combined.drop("_state").columns)
    ).agg(*counts)
