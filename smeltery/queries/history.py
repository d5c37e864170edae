"""Queries that derive history from bronze and replay, audit and repair the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs import recovery
from smeltery.plans import history
from smeltery.plans.accounts import find_linked_accounts
from smeltery.plans.entities import CUSTOMERS, PRODUCTS
from smeltery.queries.export import AS_OF, Export
from smeltery.tables import BRONZE_TABLES


def dim_customer_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the customer merge, showing new, changed, unchanged and absent customers."""
    export = Export(spark, data_dir)
    return history.detect_customer_changes(
        export.read("dim_customer"), export.silver(CUSTOMERS)
    )


def dim_product_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the product merge's inserts and SCD Type 1 overwrites."""
    export = Export(spark, data_dir)
    return history.detect_product_changes(
        export.read("dim_product"), export.silver(PRODUCTS)
    )


def dim_customer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported customer dimension after merging every bronze load in order."""
    run = Export(spark, data_dir).run(CUSTOMERS.bronze, "dim_customer")
    recovery.replay_dim_customer(run, all_loads=True)
    return run.warehouse.read("dim_customer")


def fact_orders_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from scratch as if the pipeline had run once per bronze load."""
    run = Export(spark, data_dir).run(*BRONZE_TABLES)
    recovery.replay_fact_orders(run)
    return run.warehouse.read("fact_orders")


def customer_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full customer history from the bronze snapshots."""
    run = Export(spark, data_dir).run(CUSTOMERS.bronze)
    recovery.rebuild_customer_history(run)
    return run.warehouse.read(recovery.CUSTOMER_HISTORY)


def dim_customer_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose SCD Type 2 versions fail integrity checks."""
    return history.find_dimension_defects(Export(spark, data_dir).read("dim_customer"))


def dim_customer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with its version history repaired to be contiguous."""
    run = Export(spark, data_dir).run("dim_customer")
    recovery.repair_dim_customer(run)
    return run.warehouse.read("dim_customer")


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A field-level change log of the customer snapshots."""
    return history.detect_attribute_changes(
        Export(spark, data_dir).read(CUSTOMERS.bronze)
    )


def customer_snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and dropped customers per snapshot."""
    return history.compute_snapshot_turnover(
        Export(spark, data_dir).read(CUSTOMERS.bronze)
    )


def fact_customer_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's country and tier as of the order date."""
    facts, dimension = Export(spark, data_dir).tables("fact_orders", "dim_customer")
    return history.join_customer_at_order_date(facts, dimension)


def product_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit cost history, which the SCD Type 1 product dimension does not retain."""
    return history.build_cost_history(
        Export(spark, data_dir).read(PRODUCTS.bronze), AS_OF
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared email addresses."""
    return find_linked_accounts(Export(spark, data_dir).read(CUSTOMERS.bronze))
