"""Queries that build and merge the star schema and reconcile it with bronze orders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from smeltery.concurrency import run_concurrently
from smeltery.functions.aggregates import total
from smeltery.jobs import gold
from smeltery.jobs.backfill import backfill_orders
from smeltery.jobs.full_run import run_steps
from smeltery.jobs.logs import run_logged_step
from smeltery.jobs.run import RowCounts, RunPolicy, Run, new_run_id
from smeltery.operators.merge import union_all
from smeltery.plans import reconciliation
from smeltery.plans.entities import CUSTOMERS, ORDERS, PRODUCTS, Entity
from smeltery.plans.star import check_foreign_keys, classify_facts_and_orphans
from smeltery.queries.export import AS_OF, Export
from smeltery.scratch import materialize
from smeltery.sources.warehouse import Warehouse

BACKFILL_DATE_RANGE = (date(2024, 10, 1), date(2024, 10, 31))

_DIMENSIONS = ("dim_customer", "dim_product")


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension over the full date range of the silver orders."""
    export = Export(spark, data_dir)
    run = export.run()
    run_logged_step(
        run, "gold_dim_date", partial(gold.build_dim_date, orders=export.silver(ORDERS))
    )
    return run.warehouse.read("dim_date")


def gold_dim_customer_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after the initial load."""
    run = Export(spark, data_dir).run(CUSTOMERS.bronze)
    run_steps(run, ["silver_customers", "gold_dim_customer"])
    return run.warehouse.read("dim_customer")


def gold_dim_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported customer dimension after an SCD Type 2 merge of the silver customers."""
    run = Export(spark, data_dir).run(CUSTOMERS.bronze, "dim_customer")
    run_steps(run, ["silver_customers", "gold_dim_customer"])
    return run.warehouse.read("dim_customer")


def gold_dim_customer_merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a null-safe customer merge, where a change to or from null also creates a version."""
    run = Export(spark, data_dir).run(CUSTOMERS.bronze, "dim_customer")
    run = replace(run, policy=RunPolicy(null_is_change=True))
    run_steps(run, ["silver_customers", "gold_dim_customer"])
    return run.warehouse.read("dim_customer")


def gold_dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported product dimension after upserting the silver products."""
    run = Export(spark, data_dir).run(PRODUCTS.bronze, "dim_product")
    run_steps(run, ["silver_products", "gold_dim_product"])
    return run.warehouse.read("dim_product")


def gold_fact_orders_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after the initial load."""
    return _build_merged_warehouse(Export(spark, data_dir)).read("fact_orders")


def gold_fact_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported fact table after merging both dimensions and then the silver orders."""
    return _build_merged_warehouse(
        Export(spark, data_dir), *_DIMENSIONS, "fact_orders"
    ).read("fact_orders")


def quarantine_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders with keys missing from the merged dimensions, one row per reason."""
    return _build_merged_warehouse(Export(spark, data_dir), *_DIMENSIONS).read(
        gold.FACT_QUARANTINE
    )


def fact_orphan_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retry outcomes for orders quarantined when facts are merged before the dimensions."""
    export = Export(spark, data_dir)
    run = export.run(*_DIMENSIONS)
    orders = materialize(export.silver(ORDERS))
    run_logged_step(
        run, "gold_fact_orders", partial(gold.merge_fact_orders, orders=orders)
    )
    orphans_before = materialize(run.warehouse.read(gold.FACT_QUARANTINE))
    run_concurrently(spark, _build_dimension_merge_steps(export, run))
    run_logged_step(run, "retry_orphans", gold.retry_orphans)
    return reconciliation.get_retry_outcomes(
        orphans_before, run.warehouse.read(gold.FACT_QUARANTINE)
    )


def orphan_key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched foreign keys of orphaned orders, with suggested corrections."""
    export = Export(spark, data_dir)
    known_keys = export.known_keys()
    checked_orders = check_foreign_keys(
        export.silver(ORDERS), known_keys, export.read(ORDERS.bronze)
    )
    return reconciliation.find_misspelt_keys(
        classify_facts_and_orphans(checked_orders), known_keys
    )


def orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily fact counts before and after backfilling one month of re-sent order files."""
    export = Export(spark, data_dir)
    run = replace(
        export.run(*_DIMENSIONS, "fact_orders", delivering=ORDERS), run_id=new_run_id()
    )
    facts_before = export.read("fact_orders").selectExpr("date_sk", "true AS is_before")
    run_logged_step(
        run, "backfill_orders", lambda run: backfill_orders(run, *BACKFILL_DATE_RANGE)
    )
    facts_after = run.warehouse.read("fact_orders").withColumn("is_before", lit(False))
    return (
        union_all([facts_before, facts_after])
        .groupBy("date_sk")
        .agg(
            count_if("is_before").alias("orders_before"),
            count_if(~col("is_before")).alias("orders_after"),
            count_if(col("run_id") == run.run_id).alias("orders_loaded"),
            total("total_amount").alias("amount_after"),
        )
    )


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates the next fact merge would apply, excluding no-op updates."""
    export = Export(spark, data_dir)
    facts, bronze = export.tables("fact_orders", ORDERS.bronze)
    return reconciliation.detect_fact_changes(facts, bronze, export.known_keys(), AS_OF)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows of each order file by processing outcome."""
    export = Export(spark, data_dir)
    return reconciliation.count_order_outcomes(
        export.read(ORDERS.bronze), export.known_keys(), AS_OF
    )


def stale_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing facts whose latest order record is now rejected or orphaned."""
    export = Export(spark, data_dir)
    facts, bronze = export.tables("fact_orders", ORDERS.bronze)
    return reconciliation.find_stale_facts(facts, bronze, export.known_keys(), AS_OF)


def fact_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product keys in the fact table that the dimensions do not resolve."""
    tables = Export(spark, data_dir).tables("fact_orders", *_DIMENSIONS)
    return reconciliation.find_unresolved_keys(*tables)


def fact_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per calendar day and identify gaps that need a backfill."""
    return reconciliation.compute_date_coverage(
        Export(spark, data_dir).read("fact_orders")
    )


def _build_dimension_merge_steps(
    export: Export, run: Run
) -> list[Callable[[], object]]:
    """Build the two logged steps that merge the export's silver rows into the dimensions."""

    def merge_dimension(
        step_name: str, step: Callable[[Run, DataFrame], RowCounts], entity: Entity
    ) -> None:
        run_logged_step(
            run, step_name, lambda run: step(run, materialize(export.silver(entity)))
        )

    return [
        partial(
            merge_dimension, "gold_dim_customer", gold.merge_dim_customer, CUSTOMERS
        ),
        partial(merge_dimension, "gold_dim_product", gold.merge_dim_product, PRODUCTS),
    ]


def _build_merged_warehouse(export: Export, *seed_tables: str) -> Warehouse:
    """Create a warehouse from `seed_tables`, then merge both dimensions and the facts."""
    run = export.run(*seed_tables)
    materialize_orders = partial(materialize, export.silver(ORDERS))
    orders, *_ = run_concurrently(
        export.spark, [materialize_orders, *_build_dimension_merge_steps(export, run)]
    )
    run_logged_step(
        run, "gold_fact_orders", partial(gold.merge_fact_orders, orders=orders)
    )
    return run.warehouse
