"""Queries that validate landing files and ingest them into bronze."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from smeltery.functions.dates import timestamp_literal
from smeltery.functions.names import quote_identifier
from smeltery.jobs.bronze import PRODUCT_CHANGES, read_product_catalogue
from smeltery.jobs.full_run import run_steps
from smeltery.jobs.logs import get_watermark
from smeltery.jobs.maintenance import BAD_ORDER_LINES, store_bad_order_lines
from smeltery.jobs.run import Run, new_run_id
from smeltery.operators.merge import union_all
from smeltery.operators.rules import reason_text
from smeltery.plans import landing_checks
from smeltery.plans.entities import CUSTOMERS, ORDERS, PRODUCTS, update_time_rules
from smeltery.queries.export import Export
from smeltery.scratch import materialize
from smeltery.tables import LINEAGE


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files and return the bronze rows with source file and run lineage."""
    run = Export(spark, data_dir).run(delivering=ORDERS)
    run_steps(run, ["bronze_orders"])
    return run.warehouse.read(ORDERS.bronze).select(*ORDERS.columns, *LINEAGE)


def ingest_orders_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order files to bronze and count non-nulls per column in existing and new rows."""
    run = Export(spark, data_dir).run(ORDERS.bronze, delivering=ORDERS)
    run, existing_columns = (
        replace(run, run_id=new_run_id()),
        run.warehouse.schema(ORDERS.bronze).names,
    )
    run_steps(run, ["bronze_orders"])
    appended_df = run.warehouse.read(ORDERS.bronze, run.run_id)
    existing_df = run.warehouse.read(ORDERS.bronze).filter(col("run_id") != run.run_id)

    def count_non_nulls(df: DataFrame, count_column: str) -> DataFrame:
        counts = [
            struct(
                lit(name).alias("column_name"),
                count(quote_identifier(name)).alias(count_column),
            )
            for name in df.columns
        ]
        return df.agg(array(*counts).alias("counts")).select(inline("counts"))

    existing_counts = count_non_nulls(existing_df, "old_filled")
    is_new = ~col("column_name").isin(existing_columns)
    return existing_counts.join(
        count_non_nulls(appended_df, "new_filled"), "column_name"
    ).select("column_name", is_new.alias("is_new"), "old_filled", "new_filled")


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows that the customer snapshot gives, shown with the address flattened."""
    run = Export(spark, data_dir).run(delivering=CUSTOMERS)
    run_steps(run, ["bronze_customers"])
    return CUSTOMERS.flatten(run.warehouse.read(CUSTOMERS.bronze))


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest catalogue rows updated after the watermark and return them with the new watermark."""
    run = Export(spark, data_dir).run("watermark_log", delivering=PRODUCTS)
    run_steps(run, ["bronze_products"])
    bronze_df = run.warehouse.read(PRODUCTS.bronze)
    return bronze_df.select(
        *PRODUCTS.columns, *LINEAGE, _get_product_watermark(run).alias("new_watermark")
    )


def ingest_products_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same catalogue twice, an hour apart, with `guard_update_times` enabled.

    Return the rows appended by each load, with the resulting watermark.
    """
    first_run = Export(spark, data_dir).run("watermark_log", delivering=PRODUCTS)
    first_run = replace(
        first_run, policy=replace(first_run.policy, guard_update_times=True)
    )

    def load_products(run: Run) -> DataFrame:
        run_steps(run, ["bronze_products"])
        return run.warehouse.read(PRODUCTS.bronze, run.run_id).select(
            *PRODUCTS.columns,
            "run_id",
            reason_text(update_time_rules(timestamp_literal(run.as_of))).alias(
                "time_fault"
            ),
            _get_product_watermark(run).alias("watermark"),
        )

    return union_all([load_products(run) for run in _build_hourly_runs(first_run, 2)])


def ingest_products_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored state after each of three loads; the first never commits its watermark."""
    first_run = Export(spark, data_dir).run(
        PRODUCTS.bronze, "watermark_log", delivering=PRODUCTS
    )
    warehouse = first_run.warehouse

    def summarize_state(run: Run) -> DataFrame:
        watermarks = warehouse.read("watermark_log").filter(
            col("source_name") == PRODUCTS.name
        )
        bronze_counts = warehouse.read(PRODUCTS.bronze).agg(
            count("*").alias("bronze_rows"),
            count_distinct("product_id").alias("products"),
        )
        return bronze_counts.select(
            lit(run.run_id).alias("run_id"),
            lit(warehouse.count(PRODUCTS.bronze, run.run_id))
            .cast("long")
            .alias("rows_appended"),
            *bronze_counts.columns,
            watermarks.agg(count("*")).scalar().alias("mark_rows"),
            _get_product_watermark(run).alias("watermark"),
        )

    watermark = get_watermark(warehouse, PRODUCTS.name)
    catalogue = read_product_catalogue(first_run)
    PRODUCT_CHANGES.append_changes(
        first_run, catalogue.records, watermark, catalogue.admit
    )
    states = [materialize(summarize_state(first_run))]
    for run in _build_hourly_runs(first_run, 3)[1:]:
        run_steps(run, ["bronze_products"])
        states.append(materialize(summarize_state(run)))
    return union_all(states)


def order_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order landing files for a matching file name and for missing or extra columns."""
    return landing_checks.validate_order_files(
        Export(spark, data_dir).read("landing_orders")
    )


def product_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check product landing files for missing or extra columns."""
    return landing_checks.validate_product_files(
        Export(spark, data_dir).read("landing_products")
    )


def customer_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check customer landing files for malformed content and for missing or extra fields."""
    return landing_checks.validate_customer_files(
        Export(spark, data_dir).read("landing_customers")
    )


def order_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each order landing file and flag type drift across files."""
    return landing_checks.infer_order_column_types(
        Export(spark, data_dir).read("landing_orders")
    )


def order_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the order lines that cannot be fully parsed."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    store_bad_order_lines(warehouse, export.read("landing_orders"))
    return warehouse.read(BAD_ORDER_LINES)


def watermark_skipped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue rows that the watermark skips although the warehouse lacks their values."""
    tables = ("landing_products", "watermark_log", PRODUCTS.bronze, "dim_product")
    return landing_checks.find_skipped_products(
        *Export(spark, data_dir).tables(*tables)
    )


def _get_product_watermark(run: Run) -> Column:
    return timestamp_literal(get_watermark(run.warehouse, PRODUCTS.name).value)


def _build_hourly_runs(first_run: Run, num_runs: int) -> list[Run]:
    return [
        replace(
            first_run,
            run_id=f"run-{hours + 1}",
            as_of=first_run.as_of + timedelta(hours=hours),
        )
        for hours in range(num_runs)
    ]
