"""Backfill selected order files through bronze, silver and gold without a full pipeline run."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql.functions import col

from smeltery.jobs import gold
from smeltery.jobs.bronze import ingest_orders
from smeltery.jobs.run import RowCounts, Run
from smeltery.jobs.silver import stage_silver_update
from smeltery.plans.entities import ORDERS
from smeltery.scratch import materialize
from smeltery.sources.landing import CSV_SUFFIX, ORDER_FILE_PREFIX


def backfill_orders(run: Run, start_date: date, end_date: date) -> RowCounts:
    """Load the order files dated `start_date` to `end_date`, inclusive. No other files are read."""
    ingest_orders(run, build_order_files_glob(start_date, end_date))
    return promote_orders(run)


def promote_orders(run: Run) -> RowCounts:
    """Promote the bronze orders appended by this run to silver and the fact table.

    Dimensions are unchanged, except that the date dimension is extended to cover the loaded dates.
    Returns the counts of bronze rows, loaded facts, and rejected plus orphan rows.
    """
    warehouse = run.warehouse
    bronze_df = warehouse.read(ORDERS.bronze, run.run_id)
    silver_update = stage_silver_update(run, ORDERS, bronze_df)
    is_current_run = col("run_id") == run.run_id
    orders_df, rejected_df = (
        materialize(staged.read().filter(is_current_run))
        for staged in silver_update.new
    )
    silver_update.apply()

    gold.extend_dim_date(run, orders_df)
    upsert_result = gold.upsert_matched_orders(warehouse, orders_df)
    superseded_keys_df = orders_df.select(ORDERS.key).union(
        rejected_df.select(ORDERS.key)
    )
    warehouse.replace_keys(
        gold.FACT_QUARANTINE, superseded_keys_df, ORDERS.key, upsert_result.orphans
    )
    return RowCounts(
        bronze_df.count(),
        upsert_result.facts.count,
        rejected_df.count() + upsert_result.orphans.count,
    )


def build_order_files_glob(start_date: date, end_date: date) -> str:
    """Build a glob for the order files in a date range, using a single prefix per full month."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    prefixes, day = [], start_date
    while day <= end_date:
        month_end = day.replace(day=calendar.monthrange(day.year, day.month)[1])
        if day.day == 1 and month_end <= end_date:
            prefixes.append(f"{day:%Y-%m-}")
            day = month_end
        else:
            prefixes.append(day.isoformat())
        day += timedelta(days=1)
    return f"{ORDER_FILE_PREFIX}{{{','.join(prefixes)}}}*{CSV_SUFFIX}"
