"""Load cleaned rows into the star schema. Every step is idempotent.

Steps read from the silver tables unless a DataFrame of cleaned rows is passed in.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from smeltery.concurrency import run_concurrently
from smeltery.jobs.run import RowCounts, Run
from smeltery.operators import scd2
from smeltery.operators.rules import REASON_COLUMN
from smeltery.plans.entities import CUSTOMERS, ORDERS, PRODUCTS
from smeltery.plans.star import (
    CUSTOMER_SCD2_SPEC,
    ORDER_CHECK_COLUMNS,
    UNKNOWN_CUSTOMER,
    UNKNOWN_PRODUCT,
    KnownKeys,
    build_date_dimension,
    check_foreign_keys,
    classify_facts_and_orphans,
)
from smeltery.sources.staging import Route, StagedData
from smeltery.sources.warehouse import PartitionSelection, Warehouse
from smeltery.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS

logger = logging.getLogger(__name__)

FACT_QUARANTINE = "quarantine_fact_orders"

# If both foreign keys are unmatched, route the second row separately to count the order only once.
_ORDER_ROUTING_EXPR = f"""CASE WHEN {REASON_COLUMN} IS NULL THEN 'facts'
                        WHEN {REASON_COLUMN} = '{UNKNOWN_CUSTOMER}' THEN 'no_customer'
                        WHEN {REASON_COLUMN} != '{UNKNOWN_PRODUCT}' THEN 'rejected'
                        WHEN lacks_customer THEN 'no_product_either'
                        ELSE 'no_product' END"""


class StagedOrders(NamedTuple):
    """Staged orders, split into facts, orphans (one row per reason) and rejected rows."""

    order_count: int
    facts: StagedData
    orphans: StagedData
    rejected: StagedData


def build_dim_date(run: Run, orders: DataFrame | None = None) -> RowCounts:
    """Rebuild the date dimension to span the dates of all cleaned orders."""
    if orders is None:
        orders = run.warehouse.read(ORDERS.silver)
    date_count = run.warehouse.replace(
        "dim_date", build_date_dimension(orders, "order_date")
    )
    return RowCounts(date_count, date_count)


def extend_dim_date(run: Run, orders: DataFrame) -> RowCounts:
    """Extend the date dimension to cover `orders`, without reading any other orders."""
    dates = orders.select("order_date")
    if run.warehouse.exists("dim_date"):
        dates = dates.union(run.warehouse.read("dim_date").select("full_date"))
    return build_dim_date(run, dates)


def merge_dim_customer(run: Run, customers: DataFrame | None = None) -> RowCounts:
    """Close superseded SCD2 versions and insert versions for new and changed customers.

    The first run uses the same logic on an empty table. New versions are counted as output rows.
    """
    warehouse = run.warehouse
    warehouse.create("dim_customer", DIM_CUSTOMER)
    if customers is None:
        customers = warehouse.read(CUSTOMERS.silver)
    dimension = warehouse.select("dim_customer")
    new_versions = scd2.build_new_versions(
        dimension.rows,
        customers,
        CUSTOMER_SCD2_SPEC,
        run.as_of,
        run.policy.null_is_change,
    )
    merge = partial(add_customer_versions, warehouse, dimension, new_versions)
    return RowCounts(*run_concurrently(warehouse.spark, [customers.count, merge]))


def add_customer_versions(
    warehouse: Warehouse, basis: PartitionSelection, versions: DataFrame
) -> int:
    """Atomically insert new versions and close those they supersede. Returns the number inserted.

    Only the buckets of those customers' current versions are rewritten, never closed versions.
    `basis` is the dimension snapshot from which the versions were derived.
    """
    new_versions = warehouse.stage("dim_customer", versions)
    if not new_versions.count:
        return 0
    changed_keys = new_versions.read().select(CUSTOMERS.key)
    key_if_current = when(col("is_current"), col(CUSTOMERS.key))
    affected = warehouse.holding("dim_customer", changed_keys, key_if_current)
    replacement = new_versions
    if affected.rows.inputFiles():
        closed = scd2.close_superseded(
            affected.rows, new_versions.read(), CUSTOMER_SCD2_SPEC
        )
        replacement = warehouse.stage("dim_customer", closed) + new_versions
    warehouse.rewrite(affected._replace(revision=basis.revision), replacement)
    return new_versions.count


def merge_dim_product(run: Run, products: DataFrame | None = None) -> RowCounts:
    """Upsert cleaned products into the product dimension. Products are never deleted."""
    warehouse = run.warehouse
    if products is None:
        products = warehouse.read(PRODUCTS.silver)
    merged = warehouse.upsert(
        "dim_product", products.select(DIM_PRODUCT.names), PRODUCTS.key
    )
    return RowCounts(merged, warehouse.count("dim_product"))


def merge_fact_orders(run: Run, orders: DataFrame | None = None) -> RowCounts:
    """Upsert cleaned orders with a matching customer and product; quarantine the rest.

    Facts are merged before the quarantine is replaced, so a crash in between loses no orders.
    Silver and the facts are both partitioned by month, so only passed-in `orders` are repartitioned.
    """
    warehouse = run.warehouse
    needs_repartition = orders is not None
    if orders is None:
        orders = warehouse.read(ORDERS.silver)
    staged = upsert_matched_orders(warehouse, orders, needs_repartition)
    count_facts = partial(warehouse.count, "fact_orders")
    quarantine_orphans = partial(warehouse.replace, FACT_QUARANTINE, staged.orphans)
    return RowCounts(
        staged.order_count,
        *run_concurrently(warehouse.spark, [count_facts, quarantine_orphans]),
    )


def retry_orphans(run: Run) -> RowCounts:
    """Retry quarantined orders against late-arriving dimensions, without reading silver."""
    return merge_fact_orders(run, read_quarantined_orders(run.warehouse))


def read_quarantined_orders(warehouse: Warehouse) -> DataFrame:
    """Read the fact quarantine, deduplicating rows that have multiple rejection reasons."""
    return warehouse.read(FACT_QUARANTINE).drop(REASON_COLUMN).distinct()


def known_keys(warehouse: Warehouse) -> KnownKeys:
    """Return the customer and product keys in the dimension tables."""
    return KnownKeys.in_dimensions(
        warehouse.read("dim_customer"), warehouse.read("dim_product")
    )


def upsert_matched_orders(
    warehouse: Warehouse, orders: DataFrame, gather: bool = True
) -> StagedOrders:
    """Upsert valid orders into the fact table. Orphans are staged for the caller to handle."""
    validated = classify_facts_and_orphans(
        check_foreign_keys(orders, known_keys(warehouse))
    )
    staged = stage_validated_orders(warehouse, validated, gather=gather)
    warehouse.upsert("fact_orders", staged.facts, ORDERS.key)
    return staged


def stage_validated_orders(
    warehouse: Warehouse,
    validated: DataFrame,
    fact_route: Route | None = None,
    gather: bool | None = None,
) -> StagedOrders:
    """Stage and count the output of `classify_facts_and_orphans` by category, in a single pass.

    If `fact_route` has no target table, nothing is partitioned or shuffled, and the caller is
    responsible for repartitioning the few non-fact rows.
    """
    quarantine_columns = validated.drop(*ORDER_CHECK_COLUMNS).columns
    fact_route = fact_route or warehouse.route("fact_orders", FACT_ORDERS.names)

    def build_quarantine_route(table: str) -> Route:
        return warehouse.route(table if fact_route.layout else None, quarantine_columns)

    routes = {
        "facts": fact_route,
        **dict.fromkeys(
            ("no_customer", "no_product", "no_product_either"),
            build_quarantine_route(FACT_QUARANTINE),
        ),
        "rejected": build_quarantine_route(ORDERS.quarantine),
    }
    staged = warehouse.stage_routed(
        validated, expr(_ORDER_ROUTING_EXPR), routes, gather
    )
    no_customer = staged["no_customer"]
    no_product = staged["no_product"] + staged.pop("no_product_either")
    for reason, orphans in (
        (UNKNOWN_CUSTOMER, no_customer),
        (UNKNOWN_PRODUCT, no_product),
    ):
        level = logging.WARNING if orphans.count else logging.INFO
        logger.log(level, "%d orders are quarantined: %s", orphans.count, reason)
    order_count = sum(rows.count for rows in staged.values())
    return StagedOrders(
        order_count, staged["facts"], no_customer + no_product, staged["rejected"]
    )
