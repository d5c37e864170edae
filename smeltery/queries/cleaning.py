"""Queries for the silver and quarantine tables, and data quality reports on their bronze input."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs.full_run import run_steps
from smeltery.jobs.maintenance import deduplicate_bronze
from smeltery.jobs.silver import update_silver
from smeltery.operators.merge import union_all
from smeltery.plans import quality
from smeltery.plans.cleaning import is_in_latest_load
from smeltery.plans.entities import CUSTOMERS, ORDERS, PRODUCTS, Entity
from smeltery.queries.export import AS_OF, Export
from smeltery.scratch import materialize
from smeltery.sources.warehouse import Warehouse
from smeltery.tables import BRONZE_TABLES


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order, if valid, with its total amount."""
    return _run_cleaning(spark, data_dir, ORDERS).read(ORDERS.silver)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected orders with all their quarantine reasons."""
    return _run_cleaning(spark, data_dir, ORDERS).read(ORDERS.quarantine)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, if valid, with the address flattened."""
    return _run_cleaning(spark, data_dir, CUSTOMERS).read(CUSTOMERS.silver)


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected customer records with all their quarantine reasons."""
    return _run_cleaning(spark, data_dir, CUSTOMERS).read(CUSTOMERS.quarantine)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product, if valid."""
    return _run_cleaning(spark, data_dir, PRODUCTS).read(PRODUCTS.silver)


def quarantine_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected product records with all their quarantine reasons."""
    return _run_cleaning(spark, data_dir, PRODUCTS).read(PRODUCTS.quarantine)


def silver_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the state of each order in the latest load before and after applying that load."""
    export = Export(spark, data_dir)
    run = export.run()
    bronze = export.read(ORDERS.bronze)
    is_latest = is_in_latest_load(bronze)

    def read_order_states(suffix: str) -> DataFrame:
        return union_all(
            run.warehouse.read(table).selectExpr(
                "order_id",
                f"'{state}' AS state_{suffix}",
                f"status AS status_{suffix}",
                f"total_amount AS amount_{suffix}",
                "source_file",
            )
            for table, state in (
                (ORDERS.silver, "valid"),
                (ORDERS.quarantine, "rejected"),
            )
        )

    update_silver(run, ORDERS, bronze.filter(~is_latest))
    before = materialize(read_order_states("before").drop("source_file"))
    update_silver(run, ORDERS, bronze.filter(is_latest))
    loaded_ids = bronze.filter(is_latest).select("order_id").distinct()
    after = read_order_states("after").join(loaded_ids, "order_id", "left_semi")
    comparison_columns = map(
        "_".join, product(("state", "status", "amount"), ("before", "after"))
    )
    comparison = after.join(before, "order_id", "left").fillna(
        {"state_before": "absent"}
    )
    return comparison.select("order_id", *comparison_columns, "source_file")


def silver_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows each cleaning step keeps, quarantines and drops as duplicates."""
    return quality.count_cleaning_outcomes(
        *Export(spark, data_dir).tables(*BRONZE_TABLES), AS_OF
    )


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by source and validation rule."""
    return quality.count_rejection_reasons(
        *Export(spark, data_dir).tables(*BRONZE_TABLES), AS_OF
    )


def quarantine_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders that were ever rejected and whether a later load corrected them."""
    return quality.build_rejection_history(
        Export(spark, data_dir).read(ORDERS.bronze), AS_OF
    )


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated bronze orders, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_orders(
        Export(spark, data_dir).read(ORDERS.bronze), AS_OF
    )


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delay of the orders first seen in each load."""
    return quality.summarize_late_arrivals(Export(spark, data_dir).read(ORDERS.bronze))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forward and backward order status transitions between loads."""
    return quality.count_status_transitions(Export(spark, data_dir).read(ORDERS.bronze))


def order_file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each re-ingested order file changed since its previous load."""
    return quality.detect_file_revisions(Export(spark, data_dir).read(ORDERS.bronze))


def bronze_orders_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze orders after deduplicating re-ingested rows."""
    run = Export(spark, data_dir).run(ORDERS.bronze)
    deduplicate_bronze(run, ORDERS)
    return run.warehouse.read(ORDERS.bronze)


def _run_cleaning(spark: SparkSession, data_dir: str, entity: Entity) -> Warehouse:
    run = Export(spark, data_dir).run(entity.bronze)
    run_steps(run, [entity.silver])
    return run.warehouse
