"""Maintenance jobs that inspect, compact and reset warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, to_json
from pyspark.sql.types import (
    DataType,
    IntegerType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from smeltery.jobs.run import Run
from smeltery.models import refund_risk
from smeltery.operators.merge import union_all
from smeltery.plans.cleaning import compact_bronze
from smeltery.plans.entities import ORDERS, Entity
from smeltery.plans.estimates import build_daily_buyer_sketches
from smeltery.plans.landing_checks import find_malformed_order_lines
from smeltery.plans.operations import with_stale_runs_closed
from smeltery.sources.literals import rows_to_dataframe
from smeltery.sources.warehouse import Warehouse
from smeltery.tables import ID_COLUMNS, TEXT, build_schema

BAD_ORDER_LINES = "bad_order_lines"
DAILY_BUYERS = "daily_buyers"
STALE_AFTER = timedelta(hours=24)

_TABLE_NAME_SCHEMA = build_schema(table_name=TEXT)
_DESCRIPTION_SCHEMA = build_schema(
    table_name=TEXT, column_name=TEXT, position=IntegerType(), kind=TEXT
)


def reset(warehouse: Warehouse) -> None:
    """Truncate all tables, including logs and watermarks, preserving their schemas."""
    for table in warehouse.tables():
        warehouse.clear(table)


def close_stale_runs(run: Run, stale_after: timedelta = STALE_AFTER) -> None:
    """Mark runs stuck in RUNNING for longer than `stale_after` (one day by default) as failed."""
    steps = run.warehouse.read("step_log")
    cutoff = run.as_of - stale_after
    run.warehouse.update(
        "run_log", lambda runs: with_stale_runs_closed(runs, steps, cutoff)
    )


def deduplicate_bronze(run: Run, entity: Entity = ORDERS) -> None:
    """Rewrite a bronze table to remove duplicate rows caused by reloads."""
    run.warehouse.update(entity.bronze, compact_bronze)


def compact_small_files(run: Run) -> None:
    """Compact the small files left by streaming writes, preserving rows and load history."""
    for table in run.warehouse.tables():
        run.warehouse.compact(table)


def summarize_buyers(run: Run) -> None:
    """Write `daily_buyers` sketches to estimate buyers for any period without scanning facts."""
    run.warehouse.replace(
        DAILY_BUYERS, build_daily_buyer_sketches(run.warehouse.read("fact_orders"))
    )


def train_refund_model(run: Run) -> None:
    """Train a model on all stored facts and write it to `refund_model` to score later orders."""
    model = refund_risk.train(*map(run.warehouse.read, ("fact_orders", "dim_product")))
    run.warehouse.replace(refund_risk.REFUND_MODEL, model)


def store_bad_order_lines(warehouse: Warehouse, landing_orders: DataFrame) -> None:
    """Write malformed lines from archived order files to `bad_order_lines` for the data provider."""
    warehouse.replace(BAD_ORDER_LINES, find_malformed_order_lines(landing_orders))


def count_table_rows(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, counted from its files in one job."""
    table_names = rows_to_dataframe(
        warehouse.spark,
        _TABLE_NAME_SCHEMA,
        *({"table_name": table} for table in tables),
    )
    table_rows = [
        warehouse.read(table).select(
            lit(table).alias("table_name"), lit(1).alias("row")
        )
        for table in tables
    ]
    return (
        union_all([table_names, *table_rows])
        .groupBy("table_name")
        .agg(count("row").alias("row_count"))
    )


def read_tables_as_json(
    warehouse: Warehouse, tables: Sequence[str], without: Sequence[str] = ()
) -> DataFrame:
    """Serialize the rows of `tables` as JSON `content`, so they can be compared in one shuffle."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

    def serialize_table(table: str) -> DataFrame:
        df = warehouse.read(table).drop(*without)
        return df.select(
            lit(table).alias("table_name"),
            col(ID_COLUMNS[table]).cast("string").alias("record_id"),
            *{"run_id", "is_current"}.intersection(df.columns),
            to_json(struct("*"), json_options).alias("content"),
        )

    return union_all(map(serialize_table, tables))


def describe_tables(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return one row per table column: its 1-based position, type category and table row count."""
    columns = (
        dict(
            table_name=table,
            column_name=field.name,
            position=position,
            kind=_type_category(field.dataType),
        )
        for table in tables
        for position, field in enumerate(warehouse.schema(table), start=1)
    )
    column_metadata = rows_to_dataframe(warehouse.spark, _DESCRIPTION_SCHEMA, *columns)
    return column_metadata.join(count_table_rows(warehouse, tables), "table_name")


def _type_category(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return data_type.typeName()
