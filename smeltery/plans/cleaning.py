"""Bronze-to-silver cleaning: deduplicate to the latest row per key, then validate it.

Deduplication runs first, so an older valid row is never used in place of a rejected latest row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from smeltery.functions.dates import timestamp_literal
from smeltery.functions.names import quote_identifier
from smeltery.operators.dedup import deduplicate_by_key
from smeltery.operators.rules import (
    REASON_COLUMN,
    reason_text,
    filter_valid,
    apply_rules,
)
from smeltery.plans.entities import Entity
from smeltery.tables import LINEAGE

# Lineage columns added to bronze rows by `compact_bronze`.
COMPACTION_LINEAGE = ("first_ingestion_ts", "copies")


def flatten_bronze(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Flatten bronze rows to the schema used for deduplication and validation."""
    return entity.flatten(bronze.drop(*COMPACTION_LINEAGE))


def get_latest_records(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest flattened row for each ID, using a single shuffle.

    Rows with a null ID are deduplicated by content instead. Each is then quarantined only once,
    however often it was loaded, and null keys do not skew a single task.
    """
    fallback_key = when(isnull(entity.key), struct(*_content_columns(rows)))
    return deduplicate_by_key(
        rows, [entity.key, fallback_key], entity.ranking(rows.columns)
    )


def validate_records(rows: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Validate each flattened row independently, adding derived columns and `quarantine_reason`."""
    derived = rows.withColumns(
        {name: expr(sql) for name, sql in entity.derived.items()}
    )
    return apply_rules(derived, entity.rules(timestamp_literal(as_of)))


def drop_validation_columns(validated: DataFrame, entity: Entity) -> DataFrame:
    """Restore silver or quarantined rows to their flattened, pre-validation schema."""
    return validated.drop(REASON_COLUMN, *entity.derived)


def validate_bronze(bronze: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Validate every bronze row without deduplicating."""
    return validate_records(flatten_bronze(bronze, entity), entity, as_of)


def validate_latest(bronze: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Validate the latest records, returning both silver and quarantine rows."""
    return validate_records(
        get_latest_records(flatten_bronze(bronze, entity), entity), entity, as_of
    )


def build_silver(bronze: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Build the silver table from the latest row for each ID, keeping it only if valid."""
    return filter_valid(
        validate_latest(bronze.filter(isnotnull(entity.key)), entity, as_of)
    )


def find_stale_rejections(
    quarantine: DataFrame, entity: Entity, as_of: datetime
) -> DataFrame:
    """Return quarantined rows whose reasons have changed now that a future date has passed."""
    current_reasons = reason_text(entity.rules(timestamp_literal(as_of)))
    return quarantine.filter(~current_reasons.eqNullSafe(col(REASON_COLUMN)))


def is_in_latest_load(bronze: DataFrame) -> Column:
    """Return a predicate matching bronze rows with the table's latest `ingestion_ts`.

    It also filters on the load's run IDs, because Spark can prune Parquet row groups on string
    columns but not on `timestamp_ntz` columns.
    """
    runs = bronze.select(*LINEAGE).distinct()
    loads = runs.groupBy("ingestion_ts").agg(F.min("run_id"), F.max("run_id"))
    latest_load = loads.orderBy(desc("ingestion_ts")).first()
    if latest_load is None:
        return lit(False)
    load_ts, *run_ids = latest_load
    return (col("ingestion_ts") == timestamp_literal(load_ts)) & col("run_id").between(
        *run_ids
    )


def get_latest_per_load(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return one flattened row per ID and load: the row selected for silver after that load."""
    rows = flatten_bronze(bronze, entity).filter(isnotnull(entity.key))
    return deduplicate_by_key(
        rows, [entity.key, "ingestion_ts"], entity.ranking(rows.columns)
    )


def validate_per_load(bronze: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Validate the output of `get_latest_per_load`, which has at most one row per ID and load."""
    return validate_records(get_latest_per_load(bronze, entity), entity, as_of)


def compact_bronze(bronze: DataFrame) -> DataFrame:
    """Deduplicate identical bronze rows that were re-ingested by later loads.

    Each row keeps the lineage of its latest duplicate, so silver is unaffected, and gains
    `first_ingestion_ts` and `copies`. Compacted rows can be compacted again with new ones.
    """
    first_seen = col("ingestion_ts")
    copies = lit(1)
    if "copies" in bronze.columns:
        first_seen = coalesce("first_ingestion_ts", first_seen)
        copies = coalesce("copies", copies)
    content_cols = _content_columns(bronze)
    compacted = bronze.groupBy(xxhash64(*content_cols), *content_cols).agg(
        F.max(struct("ingestion_ts", "run_id")).alias("_newest"),
        F.min(first_seen).alias("first_ingestion_ts"),
        F.sum(copies).alias("copies"),
    )
    return compacted.select(
        *content_cols, "_newest.run_id", "_newest.ingestion_ts", *COMPACTION_LINEAGE
    )


def _content_columns(rows: DataFrame) -> list[str]:
    return [
        quote_identifier(name)
        for name in rows.columns
        if name not in LINEAGE + COMPACTION_LINEAGE
    ]
