"""Operations that span all layers: row corrections, load rollback, and customer PII erasure."""

from __future__ import annotations

import logging
import string
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, lit, translate, trim

from smeltery.concurrency import run_concurrently
from smeltery.functions.dates import timestamp_literal
from smeltery.jobs import logs
from smeltery.jobs.full_run import run_steps
from smeltery.jobs.recovery import CUSTOMER_HISTORY, CUSTOMER_RECORDS
from smeltery.jobs.run import RowCounts, Run
from smeltery.operators.joins import lookup
from smeltery.operators.merge import union_all, update_where
from smeltery.operators.rules import filter_valid
from smeltery.plans.cleaning import validate_records, drop_validation_columns
from smeltery.plans.entities import CUSTOMERS, ENTITIES, Entity
from smeltery.scratch import materialize, scratch_scope
from smeltery.sources.warehouse import Warehouse
from smeltery.tables import GOLD_STEPS, MERGED_TABLES, SILVER_STEPS

logger = logging.getLogger(__name__)

# Source name -> column name -> expression for the corrected value.
Corrections = Mapping[str, Mapping[str, Column]]

PII_COLUMNS = ("first_name", "last_name", "email", "city")
ERASED = "erased"
SNAPSHOTS_UNTIL_DELETED = 3


def spelling_corrections() -> Corrections:
    """Return corrections that trim statuses, tiers and emails, and lowercase statuses and tiers."""

    def trim_and_lower(name: str) -> Column:
        return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)

    return {
        "orders": {"status": trim_and_lower("status")},
        "customers": {"tier": trim_and_lower("tier"), "email": trim("email")},
    }


def resubmit_quarantined(
    run: Run, corrections: Corrections | None = None, judged_at: datetime | None = None
) -> None:
    """Correct quarantined rows (spelling fixes by default) and reprocess them through all layers.

    Corrected rows that pass validation are appended to bronze under this run's id; the original
    raw rows are kept. Rows are validated as of `judged_at`, which defaults to `run.as_of`.
    """
    corrections = corrections or spelling_corrections()
    validation_run = replace(run, as_of=judged_at or run.as_of)

    def append_corrected(entity: Entity, run: Run) -> RowCounts:
        rejected = drop_validation_columns(
            run.warehouse.read(entity.quarantine), entity
        )
        corrected = rejected.withColumns(dict(corrections[entity.name]))
        valid = drop_validation_columns(
            filter_valid(validate_records(corrected, entity, validation_run.as_of)),
            entity,
        )
        bronze_rows = run.with_lineage(entity.nest(valid))
        return RowCounts(
            rejected.count(),
            run.warehouse.append(entity.bronze, bronze_rows, run.run_id),
        )

    with logs.logged_run(run.warehouse, run.run_id):
        for entity in ENTITIES:
            if entity.name in corrections:
                logs.run_logged_step(
                    run, f"resubmit_{entity.name}", partial(append_corrected, entity)
                )
        run_steps(validation_run, SILVER_STEPS)
        run_steps(run, GOLD_STEPS)


def roll_back_load(run: Run, backup: Warehouse, run_id: str) -> None:
    """Remove the rows loaded by `run_id` from bronze, and rebuild silver and gold without them.

    The rows are archived in `withdrawn_<source>`. Merges are not reversible, so gold is restored
    from `backup`, which must predate that load and is not modified. An interrupted rollback
    can be completed by rerunning it.
    """
    warehouse = run.warehouse
    in_load = col("run_id").eqNullSafe(run_id)
    backup_tables = {table: backup.read(table) for table in MERGED_TABLES}

    def roll_back_entity(entity: Entity) -> None:
        run_ids = warehouse.spark.range(1).select(lit(run_id))
        affected = warehouse.holding(entity.bronze, run_ids, "run_id")
        warehouse.append(entity.withdrawn, affected.rows.filter(in_load), run_id)
        retained = warehouse.stage(
            entity.bronze, affected.rows.filter(~in_load), gather=False
        )
        warehouse.rewrite(affected, retained)
        if warehouse.exists(entity.pending):
            warehouse.clear(entity.pending)

    with logs.logged_run(warehouse, run.run_id):
        jobs = [partial(roll_back_entity, entity) for entity in ENTITIES]
        jobs += [
            partial(warehouse.replace, table, df) for table, df in backup_tables.items()
        ]
        run_concurrently(warehouse.spark, jobs)
        rebuild_run = replace(run, policy=replace(run.policy, changes_only=False))
        run_steps(rebuild_run, SILVER_STEPS + GOLD_STEPS)


def find_deleted_accounts(
    warehouse: Warehouse, snapshot_count: int = SNAPSHOTS_UNTIL_DELETED
) -> DataFrame:
    """Return each stored `customer_id` absent from all of the latest `snapshot_count` loads.

    The result is empty if there are fewer loads than that.
    """
    bronze = warehouse.read(CUSTOMERS.bronze)
    key = CUSTOMERS.key
    loads = bronze.select("ingestion_ts").distinct()
    latest_loads = loads.orderBy(desc("ingestion_ts")).take(snapshot_count)
    if len(latest_loads) < snapshot_count:
        return bronze.select(key).limit(0)
    is_recent = col("ingestion_ts") >= timestamp_literal(latest_loads[-1].ingestion_ts)
    downstream_tables = filter(
        warehouse.exists, (CUSTOMERS.silver, CUSTOMERS.quarantine, "dim_customer")
    )
    ids = [bronze.select(key, is_recent.alias("is_recent"))]
    ids += [warehouse.read(table).select(key) for table in downstream_tables]
    recent_counts = (
        union_all(ids).groupBy(key).agg(count_if("is_recent").alias("recent_rows"))
    )
    return recent_counts.filter("recent_rows = 0").select(key).dropna()


def erase_customers(run: Run, ids: DataFrame | None = None) -> DataFrame:
    """Erase customer PII from all layers and return the ids, which default to deleted accounts.

    Customer records are deleted. Their SCD2 versions are kept with PII redacted, so their orders
    still join. Files written by earlier processes are moved rather than deleted, so a warning
    lists the folders that still need to be purged.
    """
    warehouse, key = run.warehouse, CUSTOMERS.key
    ids = materialize(
        find_deleted_accounts(warehouse) if ids is None else ids.select(key).distinct()
    )
    hard_delete_tables = (
        CUSTOMERS.bronze,
        CUSTOMERS.silver,
        CUSTOMERS.quarantine,
        CUSTOMERS.pending,
    )
    hard_delete_tables += (CUSTOMERS.withdrawn, CUSTOMER_RECORDS)

    def erase_from_table(table: str) -> None:
        affected = warehouse.holding(table, ids, key)
        if table in hard_delete_tables:
            warehouse.rewrite(affected, lookup(affected.rows, ids, key, "left_anti"))
        else:
            flagged = lookup(affected.rows, ids.withColumn("_erase", lit(True)), key)
            redactions = dict.fromkeys(PII_COLUMNS, lit(ERASED))
            warehouse.rewrite(
                affected,
                update_where(flagged, col("_erase"), redactions).drop("_erase"),
            )
        if replaced_files := warehouse.replaced_files(table):
            logger.warning(
                "erased details may remain in %s", replaced_files[0].rpartition("/")[0]
            )

    tables = filter(
        warehouse.exists, (*hard_delete_tables, "dim_customer", CUSTOMER_HISTORY)
    )
    with scratch_scope():
        run_concurrently(
            warehouse.spark, [partial(erase_from_table, table) for table in tables]
        )
    return ids
