"""End-to-end pipeline scenarios: initial load, incremental load and failure modes."""

from __future__ import annotations

import uuid
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from smeltery.concurrency import run_concurrently
from smeltery.functions.aggregates import total
from smeltery.jobs.bronze import REJECTED_FILES
from smeltery.jobs.full_run import ProgressCallback, run_steps, run_warehouse
from smeltery.jobs.gold import FACT_QUARANTINE
from smeltery.jobs.maintenance import count_table_rows, read_tables_as_json
from smeltery.jobs.run import Run
from smeltery.operators.compare import count_rows_per_snapshot
from smeltery.operators.joins import lookup
from smeltery.operators.merge import union_all
from smeltery.operators.schemas import SchemaDriftError
from smeltery.plans.audit import audit_tables
from smeltery.plans.entities import CUSTOMERS, ENTITIES, ORDERS
from smeltery.plans.sales import with_category
from smeltery.queries.export import AS_OF, RUN_ID, WITHHOLD_INCOMPLETE_POLICY, Export
from smeltery.scratch import materialize
from smeltery.tables import (
    BRONZE_TABLES,
    DATA_TABLES,
    FACT_ORDERS,
    GOLD_STEPS,
    GOLD_TABLES,
    ID_COLUMNS,
    LINEAGE,
    MERGED_TABLES,
    SILVER_STEPS,
    SUCCESS,
)

_TABLES_IN_USE = (*BRONZE_TABLES, *MERGED_TABLES, "watermark_log")
_STEPS_AFTER_BRONZE = SILVER_STEPS + GOLD_STEPS


class SimulatedCrash(BaseException):
    """Simulates a killed process by aborting a run without logging the failure."""


def make_crash_callback(step_name: str, event: str) -> ProgressCallback:
    """Return a progress callback that aborts the run once a step is "written" or "logged"."""

    def on_progress(*progress: str) -> None:
        if progress == (step_name, event):
            raise SimulatedCrash

    return on_progress


def full_run_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into an empty warehouse and return the step log."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    run_warehouse(
        spark,
        export.landing(*ENTITIES),
        warehouse.root,
        RUN_ID,
        AS_OF,
        WITHHOLD_INCOMPLETE_POLICY,
    )
    return warehouse.read("step_log").select(
        "step_name",
        "run_id",
        "row_count_in",
        "row_count_out",
        "quarantined_count",
        "status",
    )


def full_run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the exported warehouse and return facts enriched from the dimensions."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse(*_TABLES_IN_USE)
    run_warehouse(
        spark,
        export.landing(*ENTITIES),
        warehouse.root,
        RUN_ID,
        AS_OF,
        WITHHOLD_INCOMPLETE_POLICY,
    )
    facts = warehouse.read("fact_orders")
    version_counts = warehouse.read("dim_customer").groupBy("customer_id").count()
    categorized = with_category(facts, warehouse.read("dim_product"))
    return lookup(
        categorized, version_counts, "customer_id", keys_like=facts
    ).selectExpr(
        *FACT_ORDERS.names, "category", "coalesce(count, 0) AS customer_versions"
    )


def full_run_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after a run that cleans and merges only rows from the landing files.

    A setup run, dated one hour earlier, loads the exported bronze rows into silver and gold.
    """
    export = Export(spark, data_dir)
    policy = replace(WITHHOLD_INCOMPLETE_POLICY, changes_only=True)
    warehouse = export.warehouse(*_TABLES_IN_USE)
    setup_run = Run(warehouse, "run-0", AS_OF - timedelta(hours=1), policy=policy)
    run_steps(setup_run, _STEPS_AFTER_BRONZE)
    run_warehouse(
        spark, export.landing(*ENTITIES), warehouse.root, RUN_ID, AS_OF, policy
    )
    return warehouse.read("fact_orders")


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit checks after loading the exported bronze rows into silver and gold."""
    run = Export(spark, data_dir).run(*_TABLES_IN_USE)
    run_steps(run, _STEPS_AFTER_BRONZE)
    return audit_tables(run.warehouse.read)


def full_run_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same files twice and return each table's row counts and number of changed rows."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    run_pipeline = partial(
        run_warehouse, spark, export.landing(*ENTITIES), warehouse.root
    )
    run_pipeline(RUN_ID, AS_OF, WITHHOLD_INCOMPLETE_POLICY)
    read_contents = partial(
        read_tables_as_json, warehouse, DATA_TABLES, without=LINEAGE
    )
    first_snapshot = materialize(read_contents().withColumn("is_first", lit(True)))
    run_pipeline("run-2", AS_OF + timedelta(hours=1), WITHHOLD_INCOMPLETE_POLICY)
    second_snapshot = read_contents().withColumn("is_first", lit(False))
    row_counts = (
        first_snapshot.union(second_snapshot)
        .groupBy("table_name", "content")
        .agg(
            expr("count_if(is_first) AS first"),
            expr("count_if(NOT is_first) AS second"),
        )
    )
    table_names = spark.range(1).select(
        explode(lit(list(DATA_TABLES))).alias("table_name")
    )
    return (
        union_all([row_counts, table_names])
        .groupBy("table_name")
        .agg(
            expr("coalesce(sum(first), 0) AS rows_first"),
            expr("coalesce(sum(second), 0) AS rows_second"),
            expr("count_if(first = 0 OR second = 0) AS rows_changed"),
        )
    )


def gold_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four gold steps twice on the same silver data and count the changes per table."""
    export = Export(spark, data_dir)
    tables = [*GOLD_TABLES, FACT_QUARANTINE]
    first_run = export.run(*BRONZE_TABLES, *MERGED_TABLES)
    second_run = replace(first_run, run_id="run-2", as_of=AS_OF + timedelta(hours=1))
    run_steps(replace(first_run, run_id="run-0"), SILVER_STEPS)

    def snapshot_table(table: str) -> DataFrame:
        if not first_run.warehouse.exists(table):
            return spark.range(0).select()
        return materialize(first_run.warehouse.read(table))

    def summarize_changes(table: str, *prior_snapshots: DataFrame) -> DataFrame:
        def build_stats(run: Run, before_col: str, after_col: str) -> Column:
            current_rows = total(expr(f"IF(is_current, {after_col}, 0)"))
            return struct(
                lit(run.run_id).alias("run_id"),
                lit(table).alias("table_name"),
                total(after_col).alias("row_count"),
                lit(current_rows if table == "dim_customer" else None).alias(
                    "current_rows"
                ),
                expr(f"count_if({before_col} = 0 AND {after_col} > 0)").alias(
                    "rows_added"
                ),
                expr(f"count_if({before_col} > 0 AND {after_col} = 0)").alias(
                    "rows_removed"
                ),
            )

        row_counts = count_rows_per_snapshot(
            [*prior_snapshots, first_run.warehouse.read(table)]
        )
        run_stats = array(
            build_stats(first_run, "_in_0", "_in_1"),
            build_stats(second_run, "_in_1", "_in_2"),
        )
        return row_counts.agg(run_stats.alias("runs")).select(inline("runs"))

    snapshots = []
    for run in (first_run, second_run):
        snapshots.append(
            run_concurrently(
                spark, [partial(snapshot_table, table) for table in tables]
            )
        )
        run_steps(run, GOLD_STEPS)
    return union_all(map(summarize_changes, tables, *snapshots))


def warehouse_open_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-table counts after a run, read with plain Spark by catalog name and by path."""
    export = Export(spark, data_dir)
    database = f"smeltery_{uuid.uuid4().hex}"
    warehouse = export.warehouse(*_TABLES_IN_USE)
    run_warehouse(
        spark,
        export.landing(*ENTITIES),
        warehouse.root,
        RUN_ID,
        AS_OF,
        WITHHOLD_INCOMPLETE_POLICY,
    )
    warehouse.register(database)

    def read_table_stats(table: str) -> DataFrame:
        by_name = spark.sql(f"SELECT * FROM {database}.{table}")
        by_location = spark.read.parquet(warehouse.location(table))
        run_rows = (
            f"count_if(run_id = '{RUN_ID}')" if "run_id" in by_name.columns else "NULL"
        )
        return by_name.select(
            lit(table).alias("table_name"),
            count("*").alias("rows_by_name"),
            lit(by_location.count()).cast("bigint").alias("rows_by_location"),
            expr(run_rows).cast("bigint").alias("run_rows"),
            count_distinct(ID_COLUMNS[table]).alias("ids"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(read_table_stats, table) for table in ID_COLUMNS]
        )
    )


def full_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count after an initial load that crashes and restarts twice."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    landing = export.landing(*ENTITIES)
    run_pipeline = partial(
        run_warehouse,
        spark,
        landing,
        warehouse.root,
        RUN_ID,
        AS_OF,
        WITHHOLD_INCOMPLETE_POLICY,
    )
    with suppress(SimulatedCrash):
        run_pipeline(make_crash_callback("bronze_orders", "written"))
    with suppress(SimulatedCrash):
        run_pipeline(make_crash_callback("gold_dim_customer", "logged"))
    run_pipeline()

    completed_steps = warehouse.read("step_log").filter(col("status") == SUCCESS)
    return count_table_rows(warehouse, DATA_TABLES).withColumns(
        {
            "run_status": warehouse.read("run_log").select("status").scalar(),
            "steps_done": completed_steps.agg(count_distinct("step_name")).scalar(),
        }
    )


def full_run_stopped_by_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order files and missing columns that fail a strict run, with bronze row counts."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    with suppress(SchemaDriftError):
        run_warehouse(spark, export.landing(*ENTITIES), warehouse.root, RUN_ID, AS_OF)

    def count_rows(table: str) -> int:
        return warehouse.count(table) if warehouse.exists(table) else 0

    succeeded = warehouse.read("run_log").select(col("status") == SUCCESS)
    return (
        warehouse.read(REJECTED_FILES)
        .filter(col("source_name") == ORDERS.name)
        .select(
            "file_name",
            "missing_column",
            lit(count_rows(CUSTOMERS.bronze)).cast("bigint").alias("customer_rows"),
            lit(count_rows(ORDERS.bronze)).cast("bigint").alias("order_rows"),
            succeeded.scalar().alias("run_succeeded"),
        )
    )
