"""Ingest landing files into bronze. Rows get types and lineage, but are not cleaned or dropped.

Each load validates all files first, so that it can fail before writing any rows.
Files that are not loaded are recorded in `rejected_files`: one row per missing column for a CSV
file, and one row with no column for an unreadable JSON file or line.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from smeltery.functions.aggregates import total, array_union_agg
from smeltery.functions.dates import timestamp_literal
from smeltery.functions.names import resolve_name_collisions
from smeltery.jobs.incremental import IncrementalSource
from smeltery.jobs.run import RowCounts, Run
from smeltery.operators.merge import union_all
from smeltery.operators.rules import REASON_COLUMN, filter_rejected, apply_rules
from smeltery.operators.schemas import (
    SchemaDriftError,
    detect_new_columns,
    require_columns,
)
from smeltery.plans.cleaning import COMPACTION_LINEAGE
from smeltery.plans.entities import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    Entity,
    update_time_rules,
)
from smeltery.plans.star import ORDER_CHECK_COLUMNS
from smeltery.scratch import materialize
from smeltery.sources import json_files
from smeltery.sources.csv_files import CsvScan, extra_columns, missing_columns
from smeltery.sources.landing import ALL_FILES_GLOB, ORDER_FILES_GLOB
from smeltery.sources.layouts import PARTITION_COLUMNS
from smeltery.sources.warehouse import CheckCallback
from smeltery.tables import (
    ADDRESS_FIELDS,
    BRONZE_PRODUCTS,
    CUSTOMER_FIELDS,
    LINEAGE,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    REJECTED_FILE,
)

logger = logging.getLogger(__name__)

REJECTED_FILES = "rejected_files"
PRODUCT_TIME_QUARANTINE = "quarantine_product_times"
PRODUCT_CHANGES = IncrementalSource(PRODUCTS.name, PRODUCTS.bronze, "updated_at")
MAX_FILES_IN_ERROR = 50


class ValidatedBatch(NamedTuple):
    """Rows from valid files. `admit` records rejected files and must run before rows are stored."""

    records: DataFrame
    admit: CheckCallback


def ingest_orders(
    run: Run, pattern: str = ORDER_FILES_GLOB, paths: Sequence[str] | None = None
) -> RowCounts:
    """Append the order files that match `pattern`, from the landing folder or the given `paths`."""
    paths = paths or [run.landing_folder(ORDERS.name)]
    scan = CsvScan(run.warehouse.spark, paths, pattern, ORDER_FIELDS.names)
    orders, record_rejections = _validate_csv_batch(
        run,
        ORDERS,
        scan,
        ORDER_FIELDS,
        ["discount_code"],
        keep=["file_name AS source_file"],
    )
    appended = run.warehouse.append(
        ORDERS.bronze, run.with_lineage(orders), run.run_id, record_rejections
    )
    return RowCounts(appended, appended)


def ingest_products(run: Run) -> RowCounts:
    """Append the catalogue rows that changed since the watermark, then advance the watermark.

    With `guard_update_times`, rows with a null or future timestamp are also quarantined.
    """
    source = replace(PRODUCT_CHANGES, guarded=run.policy.guard_update_times)
    catalogue = read_product_catalogue(run)

    def before_commit() -> None:
        catalogue.admit()
        run.warehouse.create(PRODUCTS.bronze, BRONZE_PRODUCTS)

    appended = source.load(run, catalogue.records, before_commit)
    quarantined = 0
    if source.guarded:
        loaded = run.warehouse.read(PRODUCTS.bronze, run.run_id)
        validated = apply_rules(loaded, update_time_rules(timestamp_literal(run.as_of)))
        quarantined = run.warehouse.append(
            PRODUCT_TIME_QUARANTINE, filter_rejected(validated), run.run_id
        )
    return RowCounts(appended, appended, quarantined)


def read_product_catalogue(run: Run) -> ValidatedBatch:
    """Validate the headers of the product landing files and return their rows."""
    folder = run.landing_folder(PRODUCTS.name)
    scan = CsvScan(run.warehouse.spark, [folder], ALL_FILES_GLOB, PRODUCT_FIELDS.names)
    return _validate_csv_batch(run, PRODUCTS, scan, PRODUCT_FIELDS)


def ingest_customers(run: Run) -> RowCounts:
    """Append the customer snapshot, with the address still nested.

    A record may omit any field. The load stops only if no record of the snapshot has it.
    """
    spark = run.warehouse.spark
    folder = run.landing_folder(CUSTOMERS.name)
    documents = json_files.read_documents(spark, folder)
    fields, address_fields = _validate_customer_fields(run, documents)
    customers = json_files.records(documents, fields, "address", address_fields)
    appended = run.warehouse.append(
        CUSTOMERS.bronze, run.with_lineage(customers), run.run_id
    )
    return RowCounts(appended, appended)


def record_files(
    run: Run, entity: Entity, table: str, files: DataFrame | None
) -> DataFrame:
    """Record a source's `files` in `table` and return the entries for this run and source.

    Entries from an earlier attempt are replaced, as those files may have been fixed since.
    """
    warehouse = run.warehouse
    load_id = f"{run.run_id}/{entity.name}"
    is_current_load = (col("run_id") == run.run_id) & (
        col("source_name") == entity.name
    )
    entries = []
    if files is not None:
        entries.append(
            run.with_lineage(files.withColumn("source_name", lit(entity.name)))
        )
    if warehouse.has_load(table, load_id):
        warehouse.update(
            table,
            lambda existing: union_all([existing.filter(~is_current_load), *entries]),
        )
    elif entries:
        warehouse.append(table, entries[0], load_id)
    return warehouse.read(table).filter(is_current_load)


def _validate_customer_fields(
    run: Run, documents: DataFrame
) -> tuple[dict[str, str], dict[str, str]]:
    """The columns for the fields of a customer snapshot, and for the fields of its addresses."""
    observation = Observation()
    files = json_files.describe_documents(documents, "address").observe(
        observation,
        total("record_count").alias("records"),
        count_if(isnull("record_count")).alias("unreadable"),
        array_union_agg("fields").alias("fields"),
        array_union_agg("nested_fields").alias("address_fields"),
    )
    _record_rejected_files(
        run, CUSTOMERS, files.filter("record_count IS NULL").select("file_name")
    )
    metrics = observation.get
    if metrics["unreadable"]:
        logger.warning("unreadable customer files are left out; see %s", REJECTED_FILES)
    if metrics["records"]:
        require_columns(
            "the customer snapshot", metrics["fields"], CUSTOMER_FIELDS.names
        )
    return (
        _resolve_column_names(
            CUSTOMERS.name, metrics["fields"], CUSTOMER_FIELDS.names, LINEAGE
        ),
        _resolve_column_names(
            "the address", metrics["address_fields"], ADDRESS_FIELDS.names
        ),
    )


def _validate_csv_batch(
    run: Run,
    entity: Entity,
    scan: CsvScan,
    required: StructType,
    optional: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> ValidatedBatch:
    """Validate CSV headers and return typed rows, with `optional` and extra columns as strings.

    Raises `SchemaDriftError` if a file lacks a required column, unless the policy skips such files.
    """
    observation = Observation()
    missing = missing_columns(required.names)
    is_complete = size(missing) == 0
    extra = when(is_complete & col("has_data"), extra_columns(required.names))
    metrics = (
        array_union_agg(extra).alias("extra"),
        count_if(~is_complete).alias("incomplete"),
    )
    headers = materialize(scan.headers().observe(observation, *metrics))
    rejections = headers.select(
        "file_name", explode(missing).alias("missing_column")
    ).distinct()
    incomplete_count = observation.get["incomplete"]
    if incomplete_count and not run.policy.withhold_incomplete_files:
        raise _build_schema_drift_error(
            entity, _record_rejected_files(run, entity, rejections)
        )

    def record_rejections() -> None:
        _record_rejected_files(run, entity, rejections if incomplete_count else None)
        if incomplete_count:
            logger.warning(
                "incomplete %s files are withheld; see %s", entity.name, REJECTED_FILES
            )

    reserved = (
        *LINEAGE,
        *entity.columns,
        *entity.derived,
        *ORDER_CHECK_COLUMNS,
        REASON_COLUMN,
    )
    column_mapping = _resolve_column_names(
        entity.name, observation.get["extra"], optional, reserved
    )
    return ValidatedBatch(
        scan.files(headers.filter(is_complete)).records(required, column_mapping, keep),
        record_rejections,
    )


def _resolve_column_names(
    source: str,
    actual: Iterable[str],
    expected: Sequence[str],
    reserved: Sequence[str] = (),
) -> dict[str, str]:
    """Map expected and extra source names to target column names. Extra names are logged."""
    extra = detect_new_columns(source, actual, expected)
    used_names = (*expected, *reserved, *COMPACTION_LINEAGE, *PARTITION_COLUMNS)
    return {
        **{name: name for name in expected},
        **resolve_name_collisions(extra, used_names),
    }


def _record_rejected_files(
    run: Run, entity: Entity, rejections: DataFrame | None
) -> DataFrame:
    run.await_turn()
    run.warehouse.create(REJECTED_FILES, REJECTED_FILE)
    return record_files(run, entity, REJECTED_FILES, rejections)


def _build_schema_drift_error(
    entity: Entity, rejections: DataFrame
) -> SchemaDriftError:
    """Build an error listing the first files with their missing columns, plus overall counts."""
    by_file = rejections.groupBy("file_name").agg(
        collect_set("missing_column").alias("columns")
    )
    file_count, column_count = by_file.agg(count("*"), F.sum(size("columns"))).first()
    first_files = by_file.orderBy("file_name").take(MAX_FILES_IN_ERROR)
    details = "; ".join(
        f"{row.file_name} lacks {', '.join(sorted(row.columns))}" for row in first_files
    )
    return SchemaDriftError(
        f"{entity.name} files cannot be loaded: {details} "
        f"({column_count} missing columns in {file_count} files, all listed in {REJECTED_FILES})"
    )
