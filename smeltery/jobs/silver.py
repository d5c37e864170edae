"""Jobs that load bronze data into silver tables and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from smeltery.concurrency import run_concurrently
from smeltery.jobs.run import RowCounts, Run
from smeltery.operators.merge import merge_ranked, union_all, semi_join_keys
from smeltery.operators.rules import REASON_COLUMN
from smeltery.plans.cleaning import (
    flatten_bronze,
    validate_records,
    validate_latest,
    get_latest_records,
    find_stale_rejections,
    drop_validation_columns,
)
from smeltery.plans.entities import Entity
from smeltery.sources.staging import Route, StagedData
from smeltery.sources.warehouse import PartitionSelection, Warehouse


class ValidationResult(NamedTuple):
    """Staged validation output: valid rows, and rejected rows with their rejection reasons."""

    valid: StagedData
    rejected: StagedData


@dataclass(frozen=True)
class SilverUpdate:
    """A staged upsert: the silver and quarantine partitions for `ids`, and their new rows."""

    warehouse: Warehouse
    ids: DataFrame
    old_valid: PartitionSelection
    old_rejected: PartitionSelection
    new: ValidationResult

    def changed_valid_rows(self) -> DataFrame:
        """Return the staged valid rows for `ids`, readable only until the update is applied."""
        # With no existing rows, every staged row is incoming, so skip the join to avoid a shuffle.
        if not (
            self.old_valid.rows.inputFiles() or self.old_rejected.rows.inputFiles()
        ):
            return self.new.valid.read()
        return semi_join_keys(self.new.valid.read(), self.ids, col(self.ids.columns[0]))

    def apply(self, loads: Iterable[str] = ()) -> None:
        """Update silver, then the quarantine table. The last write records `loads` as processed."""
        self.warehouse.rewrite(self.old_valid, self.new.valid)
        self.warehouse.rewrite(self.old_rejected, self.new.rejected, loads)


def stage_validation_result(
    warehouse: Warehouse, entity: Entity, judged: DataFrame, valid: Route | None = None
) -> ValidationResult:
    """Stage valid and rejected rows in one pass, routed to silver and quarantine by default."""
    routes = {
        "valid": valid
        or warehouse.route(entity.silver, judged.drop(REASON_COLUMN).columns),
        "rejected": warehouse.route(entity.quarantine, judged.columns),
    }
    route_col = expr(f"IF({REASON_COLUMN} IS NULL, 'valid', 'rejected')")
    return ValidationResult(**warehouse.stage_routed(judged, route_col, routes))


def rebuild_silver(run: Run, entity: Entity) -> RowCounts:
    """Fully refresh the silver and quarantine tables from a single scan of bronze."""
    warehouse = run.warehouse
    bronze_df = warehouse.read(entity.bronze)
    stage_task = partial(
        stage_validation_result,
        warehouse,
        entity,
        validate_latest(bronze_df, entity, run.as_of),
    )
    staged, input_count = run_concurrently(
        warehouse.spark, [stage_task, bronze_df.count]
    )
    writes = zip((entity.silver, entity.quarantine), staged)
    output_counts = run_concurrently(
        warehouse.spark, [partial(warehouse.replace, *args) for args in writes]
    )
    return RowCounts(input_count, *output_counts)


def update_silver(run: Run, entity: Entity, new_bronze_df: DataFrame) -> None:
    """Upsert new bronze rows into silver and quarantine, with the same result as a full refresh.

    Only partitions containing an incoming ID are rewritten. Rows quarantined for a date that is no
    longer in the future are reprocessed and released. Late-arriving and duplicate rows are handled
    safely, and an update interrupted between the two table writes is recovered by rerunning it.
    """
    stage_silver_update(run, entity, new_bronze_df).apply()


def stage_silver_update(
    run: Run, entity: Entity, new_bronze_df: DataFrame
) -> SilverUpdate:
    """Stage the upsert for `update_silver` without applying it."""
    warehouse = run.warehouse
    merge_key = entity.match_key()
    incoming_df = flatten_bronze(new_bronze_df, entity)
    if not warehouse.exists(entity.quarantine):
        validated_df = validate_records(incoming_df, entity, run.as_of)
        warehouse.create(entity.silver, validated_df.drop(REASON_COLUMN).schema)
        warehouse.create(entity.quarantine, validated_df.schema)

    reprocess_df = find_stale_rejections(
        warehouse.read(entity.quarantine), entity, run.as_of
    )
    incoming_df = union_all(
        [incoming_df, drop_validation_columns(reprocess_df, entity)]
    )
    ids_df = incoming_df.select(entity.key).distinct()
    partition_lookups = [
        partial(warehouse.holding, entity.silver, ids_df, entity.key),
        partial(
            warehouse.holding,
            entity.quarantine,
            incoming_df.select(merge_key).distinct(),
            merge_key,
        ),
    ]
    old_valid, old_rejected = run_concurrently(warehouse.spark, partition_lookups)
    existing_df = drop_validation_columns(
        union_all([old_valid.rows, old_rejected.rows]), entity
    )
    latest_df = merge_ranked(
        existing_df, incoming_df, merge_key, partial(get_latest_records, entity=entity)
    )
    staged = stage_validation_result(
        warehouse, entity, validate_records(latest_df, entity, run.as_of)
    )
    return SilverUpdate(warehouse, ids_df, old_valid, old_rejected, staged)
