"""Approximate aggregations using mergeable sketches. Only bounded-size sketches are shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from smeltery.functions.names import quote_identifier
from smeltery.operators.merge import union_all
from smeltery.plans.sales import with_category
from smeltery.tables import BRONZE_TABLES, LINEAGE

# 2**14 buckets: at most 16 KB per HyperLogLog sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
HOT_KEY_MIN_SHARE = 0.01


def distinct_sketch(column: Column | str) -> Column:
    """Build an HLL sketch of non-null values, hashed to support any type and empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def profile_bronze(
    bronze_orders: DataFrame, bronze_customers: DataFrame, bronze_products: DataFrame
) -> DataFrame:
    """Compute row, null and approximate distinct counts per bronze column and load."""

    def profile_table(table_name: str, bronze: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(".".join(path)).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
                hll_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
            )
            for path in _iter_leaf_paths(bronze.drop(*LINEAGE).schema)
            for column in [col(".".join(map(quote_identifier, path)))]
        ]
        loads = bronze.groupBy("ingestion_ts").agg(
            array(*column_stats).alias("columns")
        )
        return loads.selectExpr(
            f"'{table_name}' AS table_name", "ingestion_ts", "inline(columns)"
        )

    tables = (bronze_orders, bronze_customers, bronze_products)
    return union_all(map(profile_table, BRONZE_TABLES, tables))


def _iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *path) for path in _iter_leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def build_daily_buyer_sketches(fact_orders: DataFrame) -> DataFrame:
    """Return the order count and an HLL sketch of distinct buyers for each day."""
    return fact_orders.groupBy("date_sk").agg(
        count("*").alias("orders"), distinct_sketch("customer_id").alias("buyers")
    )


def estimate_buyers_by_period(daily_buyers: DataFrame) -> DataFrame:
    """Roll up daily sketches to order counts and buyer estimates by day, month, year and total."""
    periods = daily_buyers.selectExpr(
        """stack(4, 'day', date_sk,
                    'month', int(date_sk div 100),
                    'year', int(date_sk div 10000),
                    'all', 0) AS (grain, period_key)""",
        "orders",
        "buyers",
    )
    return periods.groupBy("grain", "period_key").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
    )


def estimate_amount_quantiles(
    fact_orders: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order amounts per category."""
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    amounts = with_category(fact_orders.filter("total_amount IS NOT NULL"), dim_product)
    return amounts.groupBy("category").agg(
        count("*").alias("orders"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )


def find_frequent_keys(
    bronze_orders: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id"),
    share: float = HOT_KEY_MIN_SHARE,
) -> DataFrame:
    """Return hot keys that occur in at least `share` of bronze order rows, with their row counts.

    A frequent-items sketch with `2 / share` counters per column has no false negatives but may
    have false positives. A second pass counts only these candidates, so the result is exact
    without grouping or shuffling the long tail of rare values.
    """
    frequent_items = bronze_orders.freqItems(list(columns), share / 2).first()
    key_structs = [
        struct(
            lit(name).alias("column_name"),
            when(col(name).isin(candidates), col(name)).alias("key_value"),
        )
        for name, candidates in zip(columns, frequent_items)
    ]
    counts = (
        bronze_orders.select(inline(array(*key_structs)))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("rows_estimate"))
        .withColumn(
            "total_rows", F.sum("rows_estimate").over(Window.partitionBy("column_name"))
        )
    )
    is_hot_key = col("rows_estimate") / col("total_rows") >= share
    return counts.filter(isnotnull("key_value") & is_hot_key)
