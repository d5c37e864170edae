"""Jobs that rebuild gold tables from bronze and repair them after interrupted runs."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from smeltery.jobs.gold import add_customer_versions
from smeltery.jobs.run import Run
from smeltery.operators import scd2
from smeltery.operators.rules import filter_valid
from smeltery.plans import history
from smeltery.plans.cleaning import validate_per_load
from smeltery.plans.entities import CUSTOMERS
from smeltery.plans.star import CUSTOMER_SCD2_SPEC
from smeltery.tables import BRONZE_TABLES, DIM_CUSTOMER

CUSTOMER_HISTORY = "customer_history"
CUSTOMER_RECORDS = "customer_records"


def replay_dim_customer(run: Run, all_loads: bool = False) -> None:
    """Backfill a restored `dim_customer` by replaying the SCD2 merge of each bronze load.

    Loads up to the latest `effective_from` are treated as already merged unless `all_loads` is set.
    """
    warehouse = run.warehouse
    warehouse.create("dim_customer", DIM_CUSTOMER)
    bronze_df = warehouse.read(CUSTOMERS.bronze)
    dimension = warehouse.select("dim_customer")
    if not all_loads:
        watermark = dimension.rows.agg(F.max("effective_from")).scalar()
        bronze_df = bronze_df.filter(
            coalesce(col("ingestion_ts") > watermark, lit(True))
        )
    valid_df = filter_valid(validate_per_load(bronze_df, CUSTOMERS, run.as_of))
    versions_df = scd2.replay_versions(
        dimension.rows, valid_df, CUSTOMER_SCD2_SPEC, "ingestion_ts"
    )
    add_customer_versions(warehouse, dimension, versions_df)


def replay_fact_orders(run: Run) -> None:
    """Rebuild `fact_orders` as if each bronze load had been processed in a separate run."""
    facts_df = history.replay_facts(*map(run.warehouse.read, BRONZE_TABLES), run.as_of)
    run.warehouse.replace("fact_orders", facts_df)


def rebuild_customer_history(run: Run) -> None:
    """Rebuild `customer_history` from bronze snapshots, including changes to and from null."""
    history_df = history.customer_history(
        run.warehouse.read(CUSTOMERS.bronze), run.as_of
    )
    run.warehouse.replace(CUSTOMER_HISTORY, history_df)


def repair_dim_customer(run: Run) -> None:
    """Repair `dim_customer` so each customer has contiguous history and one current row."""
    run.warehouse.update("dim_customer", history.repair_dimension)
