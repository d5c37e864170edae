"""Queries for warehouse setup, reset and log-based monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.jobs import logs, maintenance
from smeltery.plans import operations
from smeltery.plans.watermarks import get_watermark_status
from smeltery.queries.export import AS_OF, Export
from smeltery.tables import BRONZE_TABLES, LOG_TABLES


def metadata_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log tables' schemas and row counts after running setup twice.

    Only two of the three log tables exist beforehand.
    """
    warehouse = Export(spark, data_dir).warehouse("run_log", "watermark_log")
    logs.create_logs(warehouse)
    logs.create_logs(warehouse)
    return maintenance.describe_tables(warehouse, warehouse.tables())


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row counts before and after a reset, and its final column count."""
    gold_tables = ("dim_customer", "dim_product", "fact_orders")
    warehouse = Export(spark, data_dir).warehouse(
        *BRONZE_TABLES, *gold_tables, *LOG_TABLES
    )
    counts_before = maintenance.count_table_rows(warehouse, warehouse.tables())
    maintenance.reset(warehouse)
    counts_after = (
        maintenance.describe_tables(warehouse, warehouse.tables())
        .groupBy("table_name", col("row_count").alias("rows_after"))
        .agg(F.max("position").alias("column_count"))
    )
    return counts_before.withColumnRenamed("row_count", "rows_before").join(
        counts_after, "table_name"
    )


def close_stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark stale RUNNING runs as FAILED and return the updated run log."""
    run = Export(spark, data_dir).run("run_log", "step_log")
    maintenance.close_stale_runs(run)
    return run.warehouse.read("run_log")


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, duration, row counts and error message of each run."""
    return operations.summarize_runs(
        *Export(spark, data_dir).tables("run_log", "step_log")
    )


def run_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unfinished run's resume step and whether a later run supersedes it."""
    return operations.find_resume_points(
        *Export(spark, data_dir).tables("run_log", "step_log")
    )


def step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's failure count, duration, throughput and quarantine rate across runs."""
    return operations.compute_step_statistics(Export(spark, data_dir).read("step_log"))


def step_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps whose input row count dropped or spiked relative to recent runs."""
    return operations.detect_volume_anomalies(Export(spark, data_dir).read("step_log"))


def latest_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's current watermark, its lag and how many times it moved backwards."""
    return get_watermark_status(Export(spark, data_dir).read("watermark_log"), AS_OF)
