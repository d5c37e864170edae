"""Maintain customer history and the product dimension from bronze streams."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from smeltery.concurrency import run_concurrently
from smeltery.functions.dates import timestamp_literal
from smeltery.jobs.recovery import CUSTOMER_HISTORY, CUSTOMER_RECORDS
from smeltery.jobs.run import Run
from smeltery.jobs.silver import stage_validation_result
from smeltery.operators.dedup import deduplicate_by_key
from smeltery.operators.joins import lookup
from smeltery.operators.merge import union_all, anti_join_keys
from smeltery.operators.rules import filter_rejected
from smeltery.plans.cleaning import validate_bronze
from smeltery.plans.entities import CUSTOMERS, PRODUCTS, Entity
from smeltery.plans.history import build_versions_from_loads
from smeltery.scratch import materialize
from smeltery.streaming.newest import merge_newest
from smeltery.streaming.runner import Stream
from smeltery.tables import DIM_CUSTOMER, LINEAGE


def validate_and_quarantine(
    run: Run, entity: Entity, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Validate bronze rows independently, quarantine rejected rows, and return the valid ones."""
    warehouse = run.warehouse
    validated_df = validate_bronze(batch, entity, run.as_of)
    validation_result = stage_validation_result(
        warehouse, entity, validated_df, warehouse.route(None, columns)
    )
    warehouse.append(entity.quarantine, validation_result.rejected, run.run_id)
    return validation_result.valid.read()


def maintain_dim_product(stream: Stream, bronze_products: DataFrame) -> StreamingQuery:
    """Start a query that upserts only the latest valid row per product into `dim_product`."""
    return stream.start(bronze_products, update_dim_product)


def update_dim_product(run: Run, batch: DataFrame) -> None:
    """Merge one micro-batch of bronze product rows into `dim_product`."""
    valid_df = validate_and_quarantine(
        run, PRODUCTS, batch, [*PRODUCTS.columns, *LINEAGE]
    )
    merge_newest(run.warehouse, "dim_product", PRODUCTS, valid_df)


def maintain_customer_history(
    stream: Stream, bronze_customers: DataFrame
) -> StreamingQuery:
    """Start a query that keeps `customer_history` equal to a rebuild from all snapshots so far."""
    return stream.start(bronze_customers, update_customer_history)


def update_customer_history(run: Run, batch: DataFrame) -> None:
    """Recompute SCD Type 2 versions for a micro-batch's customers, from its earliest load onward.

    A late-arriving record can split a version or supersede the record that started one. The result
    cannot be derived from the versions alone, so all records, valid or rejected, are retained in
    `customer_records`, partitioned by load date. Partitions before the date of the micro-batch's
    earliest record are pruned.
    """
    warehouse = run.warehouse
    key = CUSTOMERS.key
    observation = Observation()
    validated_df = validate_bronze(batch, CUSTOMERS, run.as_of)
    incoming_df = materialize(
        validated_df.observe(observation, F.min("ingestion_ts").alias("load"))
    )
    appends = [
        (CUSTOMERS.quarantine, filter_rejected(incoming_df)),
        (CUSTOMER_RECORDS, incoming_df),
    ]
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.append, *args, run.run_id) for args in appends],
    )
    warehouse.create(CUSTOMER_HISTORY, DIM_CUSTOMER)
    if (min_ingestion_ts := observation.get["load"]) is None:
        return

    affected_keys_df = incoming_df.select(key).dropna().distinct()
    selection = warehouse.holding(CUSTOMER_HISTORY, affected_keys_df, key)
    first_day = int(f"{min_ingestion_ts:%Y%m%d}")
    partitions = [
        day for day in warehouse.partitions(CUSTOMER_RECORDS) if day >= first_day
    ]
    records_df = warehouse.select(CUSTOMER_RECORDS, partitions).rows
    is_before_batch = col("ingestion_ts") < timestamp_literal(min_ingestion_ts)
    version_starts_df = selection.rows.withColumnRenamed(
        "effective_from", "ingestion_ts"
    )
    combined_df = union_all(
        [records_df.filter(~is_before_batch), version_starts_df.filter(is_before_batch)]
    )
    candidates_df = lookup(combined_df, affected_keys_df, key, "left_semi")
    loads_df = deduplicate_by_key(
        candidates_df, [key, "ingestion_ts"], CUSTOMERS.ranking(records_df.columns)
    )
    unaffected_df = anti_join_keys(selection.rows, affected_keys_df, col(key))
    warehouse.rewrite(
        selection, union_all([unaffected_df, build_versions_from_loads(loads_df)])
    )
