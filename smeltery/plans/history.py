"""Change history derived from the bronze layer, and integrity checks for the customer dimension.

Plans that read bronze first deduplicate it to one row per key and load. Window partitions by key
are therefore bounded by the number of loads, even for heavily duplicated keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from smeltery.functions.aggregates import total
from smeltery.functions.dates import date_from_key, timestamp_literal
from smeltery.operators import scd2
from smeltery.operators.dedup import deduplicate_by_key
from smeltery.operators.joins import lookup
from smeltery.operators.point_in_time import join_version_as_of
from smeltery.operators.rules import reason_text, filter_valid
from smeltery.operators.sequences import collapse_into_periods, with_previous
from smeltery.plans.cleaning import validate_per_load, get_latest_per_load
from smeltery.plans.entities import CUSTOMERS, ORDERS, PRODUCTS, Entity
from smeltery.plans.star import CUSTOMER_SCD2_SPEC, with_date_key
from smeltery.tables import FACT_ORDERS

# An SCD2 version ends shortly before the next one starts; only a longer interval counts as a gap.
EXPECTED_LOAD_INTERVAL = "INTERVAL 1 HOUR"


def detect_customer_changes(
    dim_customer: DataFrame, silver_customers: DataFrame
) -> DataFrame:
    """Preview the next SCD2 merge for each customer, including the changes it will ignore."""
    changes = scd2.detect_changes(dim_customer, silver_customers, CUSTOMER_SCD2_SPEC)
    return changes.select("customer_id", "change_kind", "changed_columns")


def detect_product_changes(
    dim_product: DataFrame, silver_products: DataFrame
) -> DataFrame:
    """Preview the inserts and overwrites of the next product merge (SCD1, no history kept).

    `goes_back` flags a silver row that will overwrite the existing row despite being older.
    """
    source = silver_products.alias("new")
    target = dim_product.alias("old")
    is_matched = isnotnull("old.product_id")
    change_flags = {
        name: expr(f"NOT old.{name} <=> new.{name}") for name in PRODUCTS.columns[1:]
    }
    changes = source.join(
        target, expr("new.product_id = old.product_id"), "left"
    ).select(
        "new.product_id",
        when(is_matched, "overwrite").otherwise("insert").alias("action"),
        when(is_matched, reason_text(change_flags, ",")).alias("changed_columns"),
        col("old.unit_cost").alias("old_unit_cost"),
        col("new.unit_cost").alias("new_unit_cost"),
        expr("(new.updated_at < old.updated_at) IS TRUE AS goes_back"),
    )
    return changes.filter("action = 'insert' OR changed_columns IS NOT NULL")


def customer_history(bronze_customers: DataFrame, as_of: datetime) -> DataFrame:
    """Build SCD2 customer history from all snapshots, including changes to and from null."""
    return build_versions_from_loads(
        validate_per_load(bronze_customers, CUSTOMERS, as_of)
    )


def build_versions_from_loads(validated_loads: DataFrame) -> DataFrame:
    """Build SCD2 versions from one validated row per customer and load, skipping rejected rows."""
    records = filter_valid(validated_loads)
    return scd2.build_contiguous_history(
        records, CUSTOMER_SCD2_SPEC, "ingestion_ts", few_per_key=True
    )


def repair_dimension(dim_customer: DataFrame) -> DataFrame:
    """Remove redundant versions, gaps and overlaps, leaving one current row per customer."""
    return scd2.build_contiguous_history(
        dim_customer, CUSTOMER_SCD2_SPEC, "effective_from"
    )


def find_dimension_defects(dim_customer: DataFrame) -> DataFrame:
    """Find customers with overlaps, gaps, redundant versions, or zero or multiple current rows."""
    versions = dim_customer.withColumn("tracked", struct(*CUSTOMER_SCD2_SPEC.tracked))
    pairs = with_previous(
        versions, "customer_id", "effective_from", ["effective_to", "tracked"]
    )
    overlap_sql = "previous IS NOT NULL AND coalesce(previous.effective_to > effective_from, true)"
    audit_counts = pairs.groupBy("customer_id").agg(
        count("*").alias("versions"),
        count_if("is_current").alias("current_rows"),
        expr(f"count_if({overlap_sql}) AS overlap_count"),
        expr(
            f"count_if(previous.effective_to < effective_from - {EXPECTED_LOAD_INTERVAL}) AS gap_count"
        ),
        expr("count_if(previous.tracked <=> tracked) AS repeat_count"),
    )
    return audit_counts.filter(
        "current_rows != 1 OR overlap_count + gap_count + repeat_count > 0"
    )


def join_customer_at_order_date(
    fact_orders: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Join each fact to its customer's country and tier as of the start of the order date."""
    columns = ["order_id", "customer_id", "date_sk", "total_amount"]
    orders = fact_orders.select(*columns, date_from_key("date_sk").alias("day"))
    enriched = join_version_as_of(
        orders, dim_customer, "customer_id", "day", ["country", "tier"]
    )
    return enriched.selectExpr(
        *columns,
        "version.effective_from AS version_from",
        "version.country",
        "version.tier",
    )


def detect_attribute_changes(bronze_customers: DataFrame) -> DataFrame:
    """Return one row per attribute that changed between a customer's consecutive records."""
    attributes = CUSTOMERS.columns[1:]
    customer_window = Window.partitionBy("customer_id").orderBy("ingestion_ts")
    records = get_latest_per_load(bronze_customers, CUSTOMERS).withColumn(
        "new", struct(*attributes)
    )
    pairs = records.withColumns(
        {
            "old": lag("new").over(customer_window),
            "previous_at": lag("ingestion_ts").over(customer_window),
        }
    )
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in attributes)
    return (
        pairs.filter("old != new")
        .selectExpr(
            "customer_id",
            "ingestion_ts AS changed_at",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, old_value, new_value)",
            "previous_at",
        )
        .filter("NOT old_value <=> new_value")
    )


def compute_snapshot_turnover(bronze_customers: DataFrame) -> DataFrame:
    """Count the new, retained, returning and churned customers in each snapshot.

    Retained customers were last seen in the previous snapshot, which is the latest possible
    `last_seen`. Each snapshot therefore needs only the count for its maximum `last_seen`, and the
    final window processes one row per snapshot.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("ingestion_ts")
    last_seen_counts = (
        bronze_customers.select("customer_id", "ingestion_ts")
        .distinct()
        .withColumn("last_seen", lag("ingestion_ts").over(customer_window))
        .groupBy("ingestion_ts", "last_seen")
        .agg(count("customer_id").alias("ids"))
    )
    snapshots = last_seen_counts.groupBy("ingestion_ts").agg(
        F.sum("ids").alias("customers"),
        total("ids", isnull("last_seen")).alias("joined"),
        F.max(struct("last_seen", "ids")).alias("latest"),
    )
    previous = lag(struct("ingestion_ts", "customers")).over(
        Window.orderBy("ingestion_ts")
    )
    retained_count = expr("IF(latest.last_seen = before.ingestion_ts, latest.ids, 0)")
    return (
        snapshots.withColumn("before", previous)
        .withColumn("stayed", retained_count)
        .selectExpr(
            "ingestion_ts",
            "customers",
            "joined",
            "stayed",
            "customers - joined - stayed AS returned",
            "coalesce(before.customers, 0) - stayed AS vanished",
        )
    )


def build_cost_history(bronze_products: DataFrame, as_of: datetime) -> DataFrame:
    """Build unit cost validity periods for each product, based on the source's `updated_at`."""
    valid_rows = bronze_products.filter(
        isnotnull("product_id")
        & (col("unit_cost") >= 0)
        & (col("updated_at") <= timestamp_literal(as_of))
    )
    updates = deduplicate_by_key(
        valid_rows, ["product_id", "updated_at"], ["ingestion_ts", "unit_cost"]
    )
    return collapse_into_periods(
        updates, "product_id", "updated_at", ["unit_cost"]
    ).selectExpr(
        "product_id",
        "updated_at AS valid_from",
        "until AS valid_to",
        "unit_cost",
        "previous.unit_cost AS previous_cost",
        "row_count AS updates",
    )


def replay_facts(
    bronze_orders: DataFrame,
    bronze_customers: DataFrame,
    bronze_products: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Rebuild the facts as if the pipeline had run once per load, adding `first_loaded_at`.

    No load is actually rerun. A valid order row becomes a fact once it has been ingested and its
    customer and product exist, unless a newer row has superseded it by then.
    """

    def get_first_valid_ts(entity: Entity, bronze: DataFrame) -> DataFrame:
        loads = filter_valid(validate_per_load(bronze, entity, as_of))
        return loads.groupBy(entity.key).agg(
            F.min("ingestion_ts").alias(f"{entity.name}_since")
        )

    order_window = Window.partitionBy("order_id").orderBy("ingestion_ts")
    loads = validate_per_load(bronze_orders, ORDERS, as_of)
    orders = filter_valid(
        loads.withColumn("replaced_at", lead("ingestion_ts").over(order_window))
    )
    for entity, bronze in ((CUSTOMERS, bronze_customers), (PRODUCTS, bronze_products)):
        orders = lookup(
            orders,
            get_first_valid_ts(entity, bronze),
            entity.key,
            "inner",
            bronze_orders,
        )
    loaded_orders = (
        with_date_key(orders)
        .withColumn(
            "loaded_at", greatest("ingestion_ts", "customers_since", "products_since")
        )
        .filter("replaced_at IS NULL OR loaded_at < replaced_at")
    )
    facts = loaded_orders.groupBy("order_id").agg(
        max_by(struct(*FACT_ORDERS.names[1:]), "ingestion_ts").alias("fact"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    return facts.select("order_id", "fact.*", "first_loaded_at")
