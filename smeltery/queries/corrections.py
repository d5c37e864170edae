"""Dry runs of the corrections that span all layers, each returning the resulting changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from smeltery.concurrency import run_concurrently
from smeltery.jobs import corrections
from smeltery.jobs.full_run import run_steps
from smeltery.jobs.gold import FACT_QUARANTINE
from smeltery.jobs.run import Run
from smeltery.operators.compare import count_rows_per_snapshot
from smeltery.operators.joins import lookup
from smeltery.operators.merge import union_all
from smeltery.plans.entities import CUSTOMERS, ORDERS, Entity
from smeltery.queries.export import AS_OF, Export
from smeltery.scratch import materialize
from smeltery.sources.warehouse import Warehouse
from smeltery.tables import (
    BRONZE_TABLES,
    DIM_CUSTOMER,
    GOLD_STEPS,
    ID_COLUMNS,
    MERGED_TABLES,
    SILVER_STEPS,
    SILVER_TABLES,
)


def run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver and gold records that change when the latest load is rolled back."""
    export = Export(spark, data_dir)
    run = _load_silver_and_gold(export)
    tables = SILVER_TABLES + MERGED_TABLES
    snapshot_tasks = [
        partial(materialize, run.warehouse.read(table)) for table in tables
    ]
    before = run_concurrently(spark, snapshot_tasks)
    loads = export.read(ORDERS.bronze).select("ingestion_ts", "run_id")
    if latest_load := loads.orderBy(desc("ingestion_ts"), desc("run_id")).first():
        backup = export.warehouse(*MERGED_TABLES)
        corrections.roll_back_load(
            replace(run, run_id="run-2"), backup, latest_load.run_id
        )
    return union_all(
        map(_find_changed_records, tables, before, map(run.warehouse.read, tables))
    )


def quarantine_resubmit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of normalizing and resubmitting each quarantined order and customer."""
    initial_run = _load_silver_and_gold(Export(spark, data_dir))
    run = replace(initial_run, run_id="run-2", as_of=AS_OF + timedelta(hours=1))
    warehouse = run.warehouse
    join_keys = ["entity", "record_id"]
    before = materialize(_get_quarantined_records(warehouse, "state_before"))
    corrections.resubmit_quarantined(run, judged_at=AS_OF)

    resubmitted = union_all(
        _select_distinct_records(
            warehouse.read(entity.bronze, run.run_id), entity, "true AS resubmitted"
        )
        for entity in (ORDERS, CUSTOMERS)
    )
    amounts = _select_distinct_records(
        warehouse.read("fact_orders"), ORDERS, "total_amount AS fact_amount"
    )
    return (
        before.join(resubmitted, join_keys, "left")
        .join(_get_quarantined_records(warehouse, "state_after"), join_keys, "left")
        .join(amounts, join_keys, "left")
        .fillna({"resubmitted": False, "state_after": "loaded"})
        .select(*join_keys, "resubmitted", "state_before", "state_after", "fact_amount")
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer versions and remaining bronze row counts after erasing deleted accounts."""
    run = Export(spark, data_dir).run(CUSTOMERS.bronze, "dim_customer")
    run_steps(run, [CUSTOMERS.silver])
    erased = corrections.erase_customers(run).withColumn("is_erased", lit(True))
    bronze_counts = run.warehouse.read(CUSTOMERS.bronze).groupBy(CUSTOMERS.key).count()
    versions = lookup(run.warehouse.read("dim_customer"), erased, CUSTOMERS.key)
    return lookup(versions, bronze_counts, CUSTOMERS.key).selectExpr(
        *DIM_CUSTOMER.names,
        "is_erased IS NOT NULL AS is_erased",
        "coalesce(count, 0) AS raw_rows",
    )


def _load_silver_and_gold(export: Export) -> Run:
    """Load the exported bronze rows into silver and gold, and return the run."""
    run = export.run(*BRONZE_TABLES, *MERGED_TABLES)
    run_steps(run, SILVER_STEPS + GOLD_STEPS)
    return run


def _find_changed_records(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key = ID_COLUMNS[table]
    run_id_expr = "run_id" if "run_id" in after.columns else "NULL"
    records = (
        count_rows_per_snapshot([before, after], key)
        .groupBy(key)
        .agg(
            expr("bool_or(_in_0 != _in_1) AS differs"),
            expr("""CASE WHEN sum(_in_1) = 0 THEN 'removed'
                           WHEN sum(_in_0) = 0 THEN 'added'
                           ELSE 'changed' END AS action"""),
            expr(f"string(max(IF(_in_1 > 0, {run_id_expr}, NULL))) AS run_id_after"),
        )
    )
    return records.filter("differs").selectExpr(
        f"'{table}' AS table_name",
        f"string({key}) AS record_id",
        "action",
        "run_id_after",
    )


def _select_distinct_records(
    df: DataFrame, entity: Entity, value_expr: str
) -> DataFrame:
    records = df.selectExpr(
        f"'{entity.name}' AS entity", f"{entity.key} AS record_id", value_expr
    )
    return records.dropna(subset="record_id").distinct()


def _get_quarantined_records(warehouse: Warehouse, state_column: str) -> DataFrame:
    quarantine_tables = [
        (ORDERS.quarantine, ORDERS, "rejected"),
        (CUSTOMERS.quarantine, CUSTOMERS, "rejected"),
        (FACT_QUARANTINE, ORDERS, "orphan"),
    ]
    return union_all(
        _select_distinct_records(
            warehouse.read(table), entity, f"'{state}' AS {state_column}"
        )
        for table, entity, state in quarantine_tables
    )
