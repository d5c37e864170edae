"""Cross-layer reconciliation: order load outcomes and fact table completeness and integrity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    trim,
    upper,
    when,
)

from smeltery.functions.aggregates import total
from smeltery.functions.dates import date_from_key
from smeltery.operators.merge import union_all
from smeltery.operators.rules import REASON_COLUMN, reason_text
from smeltery.plans.cleaning import validate_latest, build_silver
from smeltery.plans.entities import ORDERS
from smeltery.plans.star import (
    UNKNOWN_CUSTOMER,
    UNKNOWN_PRODUCT,
    KnownKeys,
    check_foreign_keys,
    build_fact_rows,
    foreign_key_rules,
    with_date_key,
)

# Columns compared to detect fact updates. run_id is excluded because it changes on every reload.
FACT_CONTENT_COLUMNS = (
    "customer_id",
    "product_id",
    "date_sk",
    "quantity",
    "unit_price",
    "status",
)


def count_order_outcomes(
    bronze_orders: DataFrame, known_keys: KnownKeys, as_of: datetime
) -> DataFrame:
    """Count the superseded, rejected, orphaned and loaded bronze rows per source file."""
    validated = check_foreign_keys(
        validate_latest(bronze_orders, ORDERS, as_of), known_keys, bronze_orders
    )
    is_rejected = isnotnull(REASON_COLUMN)
    is_orphaned = ~is_rejected & (col("lacks_customer") | col("lacks_product"))
    is_loaded = ~is_rejected & ~is_orphaned
    outcomes = validated.groupBy("source_file").agg(
        count_if(is_rejected).alias("rejected"),
        count_if(is_orphaned).alias("orphaned"),
        count_if(is_loaded).alias("loaded"),
        total("total_amount", is_orphaned).alias("orphaned_amount"),
        total("total_amount", is_loaded).alias("loaded_amount"),
    )
    bronze_counts = bronze_orders.groupBy("source_file").agg(
        count("*").alias("bronze_rows")
    )
    return bronze_counts.join(outcomes, "source_file", "left").selectExpr(
        "source_file",
        "bronze_rows",
        "bronze_rows - coalesce(rejected + orphaned + loaded, 0) AS superseded",
        *(f"coalesce({name}, 0) AS {name}" for name in outcomes.columns[1:]),
    )


def detect_fact_changes(
    fact_orders: DataFrame,
    bronze_orders: DataFrame,
    known_keys: KnownKeys,
    as_of: datetime,
) -> DataFrame:
    """Preview the next fact upsert with old and new values, excluding no-op updates."""
    orders = build_silver(bronze_orders, ORDERS, as_of)
    source = build_fact_rows(
        check_foreign_keys(orders, known_keys, bronze_orders)
    ).alias("new")
    target = fact_orders.withColumn("stored", lit(True)).alias("old")
    unchanged_sql = " AND ".join(
        f"old.{name} <=> new.{name}" for name in FACT_CONTENT_COLUMNS
    )
    return (
        source.join(target, "order_id", "left")
        .filter(f"stored IS NULL OR NOT ({unchanged_sql})")
        .selectExpr(
            "order_id",
            "IF(stored, 'update', 'insert') AS action",
            "old.date_sk AS old_date_sk",
            "new.date_sk AS new_date_sk",
            "old.status AS old_status",
            "new.status AS new_status",
            "old.total_amount AS old_amount",
            "new.total_amount AS new_amount",
        )
    )


def find_stale_facts(
    fact_orders: DataFrame,
    bronze_orders: DataFrame,
    known_keys: KnownKeys,
    as_of: datetime,
) -> DataFrame:
    """Find facts that the merge leaves stale because the order's latest row is quarantined."""
    validated = check_foreign_keys(
        validate_latest(bronze_orders, ORDERS, as_of), known_keys, bronze_orders
    )
    quarantined = validated.filter(
        f"{REASON_COLUMN} IS NOT NULL OR lacks_customer OR lacks_product"
    ).select(
        "order_id",
        expr(f"IF({REASON_COLUMN} IS NULL, 'orphan', 'rejected') AS cause"),
        coalesce(REASON_COLUMN, reason_text(foreign_key_rules())).alias("reason"),
        col("status").alias("newest_status"),
        col("total_amount").alias("newest_amount"),
        "source_file",
    )
    return fact_orders.join(quarantined, "order_id").selectExpr(
        "order_id",
        "cause",
        "reason",
        "status AS fact_status",
        "total_amount AS fact_amount",
        "newest_status",
        "newest_amount",
        "source_file",
    )


def get_retry_outcomes(
    quarantined_before: DataFrame, quarantined_after: DataFrame
) -> DataFrame:
    """Report each quarantined fact's unresolved foreign keys before and after a retry."""
    missing_keys = expr(f"""CASE WHEN count(*) > 1 THEN 'both'
                 WHEN bool_or({REASON_COLUMN} = '{UNKNOWN_CUSTOMER}') THEN 'customer'
                 ELSE 'product' END""")
    before = (
        with_date_key(quarantined_before)
        .groupBy("order_id", "customer_id", "product_id", "date_sk", "total_amount")
        .agg(missing_keys.alias("missing_before"))
    )
    after = quarantined_after.groupBy("order_id").agg(
        missing_keys.alias("missing_after")
    )
    return (
        before.join(after, "order_id", "left")
        .withColumn("released", isnull("missing_after"))
        .fillna({"missing_after": "none"})
    )


def find_misspelt_keys(
    quarantine_fact_orders: DataFrame, known_keys: KnownKeys
) -> DataFrame:
    """List the unmatched foreign keys in the fact quarantine, with suggested corrections.

    Retrying never resolves a key with extra padding or the wrong case. `suggestion` is null
    unless exactly one known key matches after trimming and uppercasing.
    """

    def suggest_keys(key: str, reason: str, dim_keys: DataFrame) -> DataFrame:
        normalized = upper(trim(key))
        suggestion = when(F.min(key) == F.max(key), F.min(key)).alias("suggestion")
        return (
            quarantine_fact_orders.filter(col(REASON_COLUMN) == reason)
            .groupBy(key)
            .agg(count("*").alias("orders"), total("total_amount").alias("amount"))
            .withColumn("spelling", normalized)
            .join(
                dim_keys.groupBy(normalized.alias("spelling")).agg(suggestion),
                "spelling",
                "left",
            )
            .selectExpr(
                f"'{key}' AS column_name",
                f"{key} AS key_value",
                "orders",
                "amount",
                "suggestion",
            )
        )

    customers = suggest_keys("customer_id", UNKNOWN_CUSTOMER, known_keys.customers)
    return customers.union(
        suggest_keys("product_id", UNKNOWN_PRODUCT, known_keys.products)
    )


def find_unresolved_keys(
    fact_orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Find foreign keys in the fact table that resolve to zero or multiple dimension rows.

    Facts are aggregated by key before the join to avoid skew from hot keys.
    """

    def aggregate_facts(key: str) -> DataFrame:
        return fact_orders.groupBy(col(key).alias("key_value")).agg(
            count("*").alias("orders"),
            total("total_amount").alias("amount"),
            F.min("date_sk").alias("first_date_sk"),
            F.max("date_sk").alias("last_date_sk"),
        )

    current_row_counts = dim_customer.groupBy(
        col("customer_id").alias("key_value")
    ).agg(count_if("is_current").alias("current_rows"))
    customer_violation = expr("""CASE WHEN current_rows IS NULL THEN 'customer_absent'
                WHEN current_rows = 0 THEN 'customer_not_current'
                WHEN current_rows > 1 THEN 'customer_ambiguous' END""")
    customers = aggregate_facts("customer_id").join(
        current_row_counts, "key_value", "left"
    )
    product_ids = dim_product.selectExpr("product_id AS key_value")
    unmatched_products = aggregate_facts("product_id").join(
        product_ids, "key_value", "left_anti"
    )
    violations = union_all(
        [
            customers.withColumn("problem", customer_violation).filter(
                "problem IS NOT NULL"
            ),
            unmatched_products.withColumn("problem", lit("product_absent")),
        ]
    )
    return violations.select("problem", *unmatched_products.columns)


def compute_date_coverage(fact_orders: DataFrame) -> DataFrame:
    """Count daily orders and customers over the fact date range, with gap details for empty days.

    Missing dates are generated from the preceding date with facts, which avoids a calendar join.
    The window processes one row per day.
    """
    daily_counts = (
        fact_orders.groupBy("date_sk")
        .agg(
            count("*").alias("orders"), count_distinct("customer_id").alias("customers")
        )
        .withColumn("day", date_from_key("date_sk"))
        .filter("day IS NOT NULL")
    )
    next_day = lead("day").over(Window.orderBy("day"))
    gaps = daily_counts.withColumn(
        "gap", coalesce(datediff(next_day, "day") - 1, lit(0))
    )
    return gaps.withColumn("days_after", expr("explode(sequence(0, gap))")).selectExpr(
        "day + days_after AS full_date",
        "IF(days_after = 0, orders, 0) AS orders",
        "IF(days_after = 0, customers, 0) AS customers",
        "IF(days_after = 0, NULL, day + 1) AS gap_start",
        "IF(days_after = 0, 0L, gap) AS gap_days",
    )
