"""Tests for streaming with late-arriving rows and with failed and redelivered micro-batches."""

from __future__ import annotations

import os
from contextlib import suppress
from datetime import date
from itertools import count

import pytest
from pyspark.sql.functions import col

from smeltery.functions.dates import timestamp_literal
from smeltery.jobs.run import Run
from smeltery.jobs.silver import update_silver
from smeltery.plans.entities import ORDERS
from smeltery.plans.history import customer_history
from smeltery.queries.runs import SimulatedCrash
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming import dimensions, monitors
from tests.comparison import collect_sorted_rows
from tests.odd_export import LOAD_TIMESTAMPS, write_edge_case_export
from tests.shop import (
    NOW,
    make_customer,
    load_time,
    make_order,
    make_product,
    make_bronze_df,
)


class FailingWarehouse(Warehouse):
    """A warehouse that simulates a crash after a given number of table commits."""

    def __init__(self, warehouse: Warehouse, max_commits: int) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self.changes_left = max_commits

    def _switch(self, *args, **kwargs):
        if self.changes_left <= 0:
            raise SimulatedCrash
        self.changes_left -= 1
        super()._switch(*args, **kwargs)


def write_batches_with_retries(warehouse: Warehouse, write_batch, *batches) -> None:
    """Write the batches. Crash the last one commit later per retry until it succeeds, then replay it."""
    *earlier_batches, last_batch_df = batches
    for batch_id, batch_df in enumerate(earlier_batches):
        write_batch(Run(warehouse, f"batch-{batch_id}", NOW), batch_df)
    for max_commits in count(1):
        with suppress(SimulatedCrash):
            write_batch(
                Run(FailingWarehouse(warehouse, max_commits), "last", NOW),
                last_batch_df,
            )
            break
    write_batch(Run(warehouse, "last", NOW), last_batch_df)


@pytest.fixture
def with_dimensions(spark, warehouse) -> Warehouse:
    warehouse.replace(
        "dim_customer", spark.sql("SELECT 'C1' AS customer_id, true AS is_current")
    )
    warehouse.replace("dim_product", spark.sql("SELECT 'P1' AS product_id"))
    return warehouse


def test_orders_move_between_silver_and_quarantine_ignoring_late_rows(spark, warehouse):
    write_batches_with_retries(
        warehouse,
        lambda run, batch_df: update_silver(run, ORDERS, batch_df),
        make_bronze_df(
            spark,
            "orders",
            make_order("O1", 2),
            make_order("O2", 2, quantity=0),
            make_order("O3", 2),
        ),
        make_bronze_df(
            spark,
            "orders",
            make_order("O1", 3, quantity=0),
            make_order("O2", 3),
            make_order("O3", quantity=0),
        ),
    )
    assert collect_sorted_rows(warehouse.read("silver_orders"), "order_id") == [
        ("O2",),
        ("O3",),
    ]
    assert collect_sorted_rows(warehouse.read("quarantine_orders"), "order_id") == [
        ("O1",)
    ]


def test_late_records_split_or_remove_history_versions(spark, warehouse):
    write_batches_with_retries(
        warehouse,
        dimensions.update_customer_history,
        make_bronze_df(
            spark,
            "customers",
            make_customer("C1", 1),
            make_customer("C1", 3),
            make_customer("C2", 1),
        ),
        make_bronze_df(
            spark,
            "customers",
            make_customer("C1", 2, tier=None),
            make_customer("C2", 1, tier="vip"),
        ),
    )
    history_df = warehouse.read("customer_history")
    assert collect_sorted_rows(
        history_df, "customer_id", "effective_from", "effective_to", "tier"
    ) == [
        ("C1", load_time(1), load_time(2), "gold"),
        ("C1", load_time(2), load_time(3), None),
        ("C1", load_time(3), None, "gold"),
    ]
    assert collect_sorted_rows(
        warehouse.read("quarantine_customers"), "customer_id"
    ) == [("C2",)]


@pytest.mark.parametrize(
    "arrival", [(0, 1, 2, 3, 4), (3, 0, 4, 2, 1)], ids=["in order", "late"]
)
def test_incremental_history_matches_full_rebuild(spark, warehouse, tmp_path, arrival):
    bronze_df = spark.read.parquet(
        f"{write_edge_case_export(tmp_path, seed=4)}/bronze_customers.parquet"
    )
    for load_index in arrival:
        batch_df = bronze_df.filter(
            col("ingestion_ts") == timestamp_literal(LOAD_TIMESTAMPS[load_index])
        )
        dimensions.update_customer_history(
            Run(warehouse, f"batch-{load_index}", NOW), batch_df
        )
    assert collect_sorted_rows(
        warehouse.read("customer_history")
    ) == collect_sorted_rows(customer_history(bronze_df, NOW))


def test_dim_product_ignores_late_and_rejected_rows(spark, warehouse):
    write_batches_with_retries(
        warehouse,
        dimensions.update_dim_product,
        make_bronze_df(spark, "products", make_product("P1", 2, unit_cost=None)),
        make_bronze_df(
            spark,
            "products",
            make_product("P1", 1),
            make_product("P1", 3, name=None),
            make_product("P2"),
        ),
    )
    costs = collect_sorted_rows(
        warehouse.read("dim_product"), "product_id", "unit_cost"
    )
    assert (costs, warehouse.count("quarantine_products")) == (
        [("P1", None), ("P2", 2.0)],
        1,
    )


def test_daily_revenue_retracts_redated_and_rejected_orders_without_precision_loss(
    spark, warehouse
):
    infinity = float("inf")
    new_date = date(2024, 12, 6)
    infinite_price_fields = dict(unit_price=infinity, status=None)
    write_batches_with_retries(
        warehouse,
        monitors.update_daily_revenue,
        make_bronze_df(
            spark,
            "orders",
            make_order("O1", unit_price=1e15),
            make_order("O2", unit_price=infinity),
        ),
        make_bronze_df(
            spark,
            "orders",
            make_order("O3", unit_price=0.05),
            make_order("O4", **infinite_price_fields),
        ),
        make_bronze_df(
            spark,
            "orders",
            make_order("O1", 2, order_date=new_date),
            make_order("O2", 2, status="lost"),
        ),
    )
    assert collect_sorted_rows(
        monitors.get_revenue_totals(warehouse.read(monitors.DAILY_REVENUE))
    ) == [
        (date(2024, 12, 5), None, 1, 2, infinity),
        (date(2024, 12, 5), "pending", 1, 2, 0.1),
        (new_date, "pending", 1, 2, 10.0),
    ]
