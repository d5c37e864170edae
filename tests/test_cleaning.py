"""Tests for bronze deduplication, validation rules, and silver and quarantine updates."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from smeltery.jobs.run import Run
from smeltery.jobs.silver import rebuild_silver, update_silver
from smeltery.operators.rules import REASON_COLUMN, filter_rejected, filter_valid
from smeltery.plans.cleaning import compact_bronze, validate_latest, validate_bronze
from smeltery.plans.entities import CUSTOMERS, ORDERS, PRODUCTS
from tests.comparison import collect_sorted_rows
from tests.odd_export import write_edge_case_export
from tests.shop import NOW, make_customer, make_order, make_product, make_bronze_df

# Each case pairs synthetic overrides for a valid row with the expected rejection reasons.
ORDER_CASES = [
    ({"quantity": None, "unit_price": None, "status": None, "customer_id": ""}, None),
    ({"order_date": NOW.date(), "unit_price": 0.0}, None),
    ({"order_id": None}, "missing_order_id"),
    (
        {"customer_id": None, "product_id": None},
        "missing_customer_id; missing_product_id",
    ),
    ({"order_date": None}, "missing_order_date"),
    ({"order_date": date(2025, 3, 2)}, "future_order_date"),
    ({"quantity": 0, "unit_price": -0.01}, "invalid_quantity; negative_unit_price"),
    ({"status": "Shipped"}, "invalid_status"),
]
CUSTOMER_CASES = [
    (
        {"tier": None, "email": None, "first_name": "", "signup_date": "2025-03-01"},
        None,
    ),
    ({"customer_id": None}, "missing_customer_id"),
    ({"first_name": None, "last_name": None}, "missing_first_name; missing_last_name"),
    ({"address": None}, "missing_city; missing_country"),
    ({"tier": "gold ", "signup_date": None}, "invalid_tier; missing_signup_date"),
    ({"signup_date": "2024-02-30"}, "malformed_signup_date"),
    ({"signup_date": "2025-03-02"}, "future_signup_date"),
    ({"email": "zoë@shop.test"}, "invalid_email"),
    ({"email": "ada@shop.test\n"}, "invalid_email"),
]
PRODUCT_CASES = [
    ({"unit_cost": None, "updated_at": NOW}, None),
    ({"product_id": None, "name": None}, "missing_product_id; missing_name"),
    ({"category": None, "supplier_id": None}, "missing_category; missing_supplier_id"),
    ({"unit_cost": -1.0, "updated_at": None}, "negative_unit_cost; missing_updated_at"),
    ({"updated_at": NOW + timedelta(microseconds=1)}, "future_updated_at"),
]


@pytest.fixture
def odd_orders(spark, tmp_path):
    return spark.read.parquet(
        f"{write_edge_case_export(tmp_path, seed=3)}/bronze_orders.parquet"
    )


@pytest.mark.parametrize(
    ("entity", "valid_row", "cases"),
    [
        (ORDERS, make_order("O1"), ORDER_CASES),
        (CUSTOMERS, make_customer("C1"), CUSTOMER_CASES),
        (PRODUCTS, make_product("P1"), PRODUCT_CASES),
    ],
    ids=["orders", "customers", "products"],
)
def test_each_rule_reports_its_rejection_reason(spark, entity, valid_row, cases):
    bronze_df = make_bronze_df(
        spark, entity.name, *(valid_row | overrides for overrides, _ in cases)
    )
    reasons = [
        row[REASON_COLUMN] for row in validate_bronze(bronze_df, entity, NOW).collect()
    ]
    assert reasons == [reason for _, reason in cases]
    assert set("; ".join(filter(None, reasons)).split("; ")) == set(
        entity.rules(lit(NOW))
    )


def test_rejected_latest_row_supersedes_older_valid_rows(spark):
    bronze_df = make_bronze_df(
        spark,
        "orders",
        make_order("O1", load=1, source_file="orders_z.csv"),
        make_order("O1", load=2, source_file="orders_a.csv", quantity=9),
        make_order("O1", load=2, source_file="orders_b.csv", quantity=0),
    )
    validated_df = validate_latest(bronze_df, ORDERS, NOW)
    assert collect_sorted_rows(validated_df, "source_file", REASON_COLUMN) == [
        ("orders_b.csv", "invalid_quantity")
    ]


def test_each_distinct_null_key_row_is_quarantined_once(spark):
    bronze_df = make_bronze_df(
        spark,
        "orders",
        make_order(None, 1),
        make_order(None, 2),
        make_order(None, 1, quantity=3),
    )
    validated_df = validate_latest(bronze_df, ORDERS, NOW)
    assert collect_sorted_rows(validated_df, "quantity", "run_id") == [
        (2, "load-2"),
        (3, "load-1"),
    ]


def test_total_amount_rounds_half_away_from_zero(spark):
    cases = {(1, 0.125): 0.13, (1, -0.125): -0.13, (1, 1.005): 1.01, (1, None): None}
    cases |= {
        (3, 1.005): 3.02,
        (10, 1.0005): 10.01,
        (-3, 1.005): -3.02,
        (None, 1.0): None,
    }
    cases |= {
        (2**31 - 1, 1e10): 2.147483647e19,
        (2, 1e300): 2e300,
        (2, math.inf): math.inf,
    }
    orders = (
        make_order("O1", quantity=q, unit_price=price)
        for q, price in [*cases, (2, math.nan)]
    )
    validated_df = validate_bronze(
        make_bronze_df(spark, "orders", *orders), ORDERS, NOW
    )
    *amounts, nan_amount = (row.total_amount for row in validated_df.collect())
    assert amounts == list(cases.values()) and math.isnan(nan_amount)


def test_rebuild_clears_corrected_rows_from_quarantine(spark, run):
    run.warehouse.append(
        ORDERS.bronze, make_bronze_df(spark, "orders", make_order("O1", quantity=0))
    )
    assert rebuild_silver(run, ORDERS) == (1, 0, 1)
    run.warehouse.append(
        ORDERS.bronze, make_bronze_df(spark, "orders", make_order("O1", load=2))
    )
    assert rebuild_silver(run, ORDERS) == (2, 1, 0)
    assert run.warehouse.read(ORDERS.quarantine).isEmpty()


def test_out_of_order_and_replayed_updates_match_full_rebuild(warehouse, odd_orders):
    run = Run(warehouse, "update", NOW)
    for bucket in (1, 0, 1):
        update_silver(run, ORDERS, odd_orders.filter(f"pmod(hash(*), 2) = {bucket}"))
    rebuilt_df = validate_latest(odd_orders, ORDERS, NOW)
    assert collect_sorted_rows(warehouse.read(ORDERS.silver)) == collect_sorted_rows(
        filter_valid(rebuilt_df)
    )
    assert collect_sorted_rows(
        warehouse.read(ORDERS.quarantine)
    ) == collect_sorted_rows(filter_rejected(rebuilt_df))


def test_future_dated_order_leaves_quarantine_on_its_order_date(spark, run):
    update_silver(
        run,
        ORDERS,
        make_bronze_df(spark, "orders", make_order("O1", order_date=date(2025, 3, 2))),
    )
    assert run.warehouse.count(ORDERS.silver) == 0
    update_silver(
        replace(run, as_of=datetime(2025, 3, 2)),
        ORDERS,
        make_bronze_df(spark, "orders"),
    )
    assert collect_sorted_rows(run.warehouse.read(ORDERS.silver), "order_id") == [
        ("O1",)
    ]
    assert run.warehouse.count(ORDERS.quarantine) == 0


def test_compaction_preserves_validation_results_and_is_repeatable(odd_orders):
    compacted_df = compact_bronze(odd_orders)
    results = [
        collect_sorted_rows(validate_latest(df, ORDERS, NOW))
        for df in (odd_orders, compacted_df)
    ]
    assert results[0] == results[1]
    recompacted_df = compact_bronze(
        compacted_df.unionByName(odd_orders, allowMissingColumns=True)
    )
    assert collect_sorted_rows(recompacted_df) == collect_sorted_rows(
        compacted_df.withColumn("copies", col("copies") * 2)
    )
