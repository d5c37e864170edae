"""Incremental pipeline steps, whose cost scales with new data rather than total table size.

Bronze reads only new or modified files. Silver reads only unprocessed loads, including backfills
and loads from crashed runs; on its first run, it processes everything. It writes the rows that it
changed to `pending_<source>`, and gold merges those.
Silver and the fact table match the result of a full rebuild from the same raw rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.jobs import bronze, gold
from smeltery.jobs.run import RowCounts, Run
from smeltery.jobs.silver import stage_silver_update
from smeltery.operators.merge import union_all, anti_join_keys
from smeltery.plans.entities import CUSTOMERS, ORDERS, PRODUCTS, Entity
from smeltery.sources.landing import (
    ALL_FILES_GLOB,
    ORDER_FILES_GLOB,
    list_file_metadata,
    escape_glob_paths,
)

LOADED_FILES = "loaded_files"

# Sentinel load id for all rows that were in bronze before silver's first recorded load.
_INITIAL_LOAD = "first rows"


def ingest_new_orders(run: Run) -> RowCounts:
    """Append order files that are new, or whose size or modification time changed since loading."""
    return _ingest_new_files(
        run,
        ORDERS,
        ORDER_FILES_GLOB,
        lambda paths: bronze.ingest_orders(run, paths=paths),
    )


def ingest_new_customers(run: Run) -> RowCounts:
    """Append the whole customer snapshot, unless none of its files is new or changed."""
    return _ingest_new_files(
        run, CUSTOMERS, ALL_FILES_GLOB, lambda paths: bronze.ingest_customers(run)
    )


def clean_new_rows(run: Run, entity: Entity) -> RowCounts:
    """Apply new bronze rows to silver. Returns their count and the silver and quarantine totals."""
    warehouse = run.warehouse
    new_loads = {_INITIAL_LOAD, *warehouse.loads(entity.bronze)} - warehouse.loads(
        entity.quarantine
    )
    new_rows = warehouse.read(
        entity.bronze, *([] if _INITIAL_LOAD in new_loads else new_loads)
    )
    if not new_loads:
        new_rows = new_rows.limit(0)
    update = stage_silver_update(run, entity, new_rows)
    # Write pending rows before updating silver, so a crash in between cannot make gold miss a row.
    warehouse.replace_keys(
        entity.pending, update.ids, entity.key, update.changed_valid_rows()
    )
    update.apply(new_loads)
    return RowCounts(
        new_rows.count(), *map(warehouse.count, (entity.silver, entity.quarantine))
    )


def extend_calendar(run: Run) -> RowCounts:
    """Extend the date dimension to cover the dates of the pending orders."""
    return gold.extend_dim_date(run, _read_pending_rows(run, ORDERS))


def merge_new_customers(run: Run) -> RowCounts:
    """Merge the pending customers into their dimension."""
    return _merge_pending(run, CUSTOMERS, gold.merge_dim_customer)


def merge_new_products(run: Run) -> RowCounts:
    """Merge the pending products into their dimension."""
    return _merge_pending(run, PRODUCTS, gold.merge_dim_product)


def merge_new_facts(run: Run) -> RowCounts:
    """Merge the pending orders, and retry the quarantined orphans that are still valid."""

    def merge(run: Run, orders: DataFrame) -> RowCounts:
        warehouse, key = run.warehouse, col(ORDERS.key)
        if warehouse.exists(gold.FACT_QUARANTINE):
            superseded = orders.select(key).union(
                warehouse.read(ORDERS.quarantine).select(key)
            )
            orphans = anti_join_keys(
                gold.read_quarantined_orders(warehouse), superseded, key
            )
            orders = union_all([orders, orphans])
        return gold.merge_fact_orders(run, orders)

    return _merge_pending(run, ORDERS, merge)


def _ingest_new_files(
    run: Run, entity: Entity, pattern: str, ingest: Callable[[list[str]], RowCounts]
) -> RowCounts:
    """Record new files, then ingest them. They count as loaded only once their load commits."""
    warehouse = run.warehouse
    run.await_turn()
    if warehouse.has_load(entity.bronze, run.run_id):
        appended = warehouse.count(entity.bronze, run.run_id)
        return RowCounts(appended, appended)
    files = list_file_metadata(
        warehouse.spark, run.landing_folder(entity.name), pattern
    )
    if warehouse.exists(LOADED_FILES):
        recorded_files = warehouse.read(LOADED_FILES).filter(
            col("source_name") == entity.name
        )
        run_ids = (
            row.run_id for row in recorded_files.select("run_id").distinct().collect()
        )
        committed_run_ids = list(
            filter(partial(warehouse.has_load, entity.bronze), run_ids)
        )
        loaded_files = recorded_files.filter(col("run_id").isin(committed_run_ids))
        files = files.join(loaded_files, files.columns, "left_anti")
    recorded_files = bronze.record_files(run, entity, LOADED_FILES, files)
    paths = escape_glob_paths(
        [row.path for row in recorded_files.select("path").collect()]
    )
    return (
        ingest(paths) if paths or not warehouse.exists(entity.bronze) else RowCounts()
    )


def _read_pending_rows(run: Run, entity: Entity) -> DataFrame:
    """Read the rows not yet merged into gold, or all of silver if there is no pending table."""
    warehouse = run.warehouse
    return warehouse.read(
        entity.pending if warehouse.exists(entity.pending) else entity.silver
    )


def _merge_pending(
    run: Run, entity: Entity, merge: Callable[[Run, DataFrame], RowCounts]
) -> RowCounts:
    counts = merge(run, _read_pending_rows(run, entity))
    if run.warehouse.exists(entity.pending):
        run.warehouse.clear(entity.pending)
    return counts
