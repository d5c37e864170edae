"""End-to-end pipeline tests on a small retail dataset."""

from __future__ import annotations

import shutil
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import lit

from smeltery.jobs import gold, maintenance
from smeltery.jobs.backfill import backfill_orders, build_order_files_glob
from smeltery.jobs.corrections import (
    erase_customers,
    resubmit_quarantined,
    roll_back_load,
)
from smeltery.jobs.full_run import run_steps, run_warehouse
from smeltery.jobs.run import RunPolicy, Run
from smeltery.operators.rules import REASON_COLUMN
from smeltery.operators.schemas import SchemaDriftError
from smeltery.plans.audit import audit_tables
from smeltery.queries.runs import SimulatedCrash, make_crash_callback
from smeltery.sources.warehouse import Warehouse
from smeltery.tables import (
    BRONZE_STEPS,
    DATA_TABLES,
    GOLD_STEPS,
    GOLD_TABLES,
    LINEAGE,
    LOG_TABLES,
    STEP_NAMES,
)
from tests.comparison import collect_sorted_rows
from tests.shop import NOW, ORDER_HEADER, LandingFolder, make_customer_record

NEXT_DAY = NOW + timedelta(days=1)


@pytest.fixture(scope="module")
def first_week(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("first_week")
    landing_folder = LandingFolder(base_dir / "landing")
    landing_folder.deliver_first_week()
    run_warehouse(spark, landing_folder.path, str(base_dir / "warehouse"), "first", NOW)
    return base_dir / "warehouse"


@pytest.fixture
def loaded(spark, first_week, landing, tmp_path) -> Warehouse:
    """Return a warehouse with the first week loaded and its source files still in `landing`."""
    landing.deliver_first_week()
    return Warehouse(spark, str(shutil.copytree(first_week, tmp_path / "loaded")))


def read_rows_without_lineage(warehouse: Warehouse, tables) -> dict:
    return {
        table: collect_sorted_rows(warehouse.read(table).drop(*LINEAGE))
        for table in tables
    }


def test_initial_run_creates_all_tables_and_logs_all_steps(loaded):
    assert set(loaded.tables()) >= {*DATA_TABLES, *LOG_TABLES}
    count_columns = ("row_count_in", "row_count_out", "quarantined_count")
    assert collect_sorted_rows(
        loaded.read("step_log").filter("status = 'SUCCESS'"),
        "step_name",
        *count_columns,
    ) == [
        ("bronze_customers", 3, 3, 0),
        ("bronze_orders", 7, 7, 0),
        ("bronze_products", 2, 2, 0),
        ("gold_dim_customer", 2, 2, 0),
        ("gold_dim_date", 4, 4, 0),
        ("gold_dim_product", 2, 2, 0),
        ("gold_fact_orders", 5, 3, 3),
        ("silver_customers", 3, 2, 1),
        ("silver_orders", 7, 5, 1),
        ("silver_products", 2, 2, 0),
    ]
    completed_runs_df = loaded.read("run_log").filter("completed_at > started_at")
    assert collect_sorted_rows(
        completed_runs_df, "run_id", "status", "error_message"
    ) == [("first", "SUCCESS", None)]


def test_duplicate_order_is_kept_in_bronze_and_deduplicated_downstream(loaded):
    tables = ("bronze_orders", "silver_orders", "fact_orders")
    assert [
        loaded.read(table).filter("order_id = 'O1'").count() for table in tables
    ] == [2, 1, 1]


def test_invalid_and_orphan_rows_are_quarantined_with_reasons(loaded):
    orders_df = loaded.read("quarantine_orders")
    customers_df = loaded.read("quarantine_customers")
    assert collect_sorted_rows(orders_df, "order_id", REASON_COLUMN) == [
        ("O2", "invalid_quantity")
    ]
    assert collect_sorted_rows(customers_df, "customer_id", REASON_COLUMN) == [
        ("C3", "invalid_email")
    ]
    assert collect_sorted_rows(
        loaded.read("quarantine_fact_orders"),
        "customer_id",
        "product_id",
        REASON_COLUMN,
    ) == [
        ("C3", "P1", "customer_not_found_in_dimension"),
        ("C9", "P9", "customer_not_found_in_dimension"),
        ("C9", "P9", "product_not_found_in_dimension"),
    ]


def test_new_source_column_propagates_to_silver(loaded):
    coupon_orders_df = loaded.read("silver_orders").filter("coupon IS NOT NULL")
    assert collect_sorted_rows(coupon_orders_df, "order_id", "coupon") == [
        ("O1", "WINTER")
    ]


def test_date_dimension_covers_all_fact_dates(loaded):
    joined_df = loaded.read("dim_date").join(
        loaded.read("fact_orders"), "date_sk", "left"
    )
    assert collect_sorted_rows(
        joined_df, "full_date", "year", "week", "day_of_week", "total_amount"
    ) == [
        (date(2024, 12, 28), 2024, 52, 7, 9.98),
        (date(2024, 12, 29), 2024, 52, 1, 24.0),
        (date(2024, 12, 30), 2024, 1, 2, None),
        (date(2024, 12, 31), 2024, 1, 3, 8.0),
    ]


def test_audit_passes_valid_warehouse_and_detects_duplicate_fact(loaded):
    def get_failed_checks() -> list[tuple]:
        return collect_sorted_rows(audit_tables(loaded.read).filter("violations > 0"))

    assert get_failed_checks() == []
    loaded.append("fact_orders", loaded.read("fact_orders").filter("order_id = 'O4'"))
    assert get_failed_checks() == [("fact_is_unique", 3, 1, "O4")]


def test_rerun_on_same_files_leaves_business_data_unchanged(spark, loaded, landing):
    tables = set(DATA_TABLES) - {"bronze_orders", "bronze_customers"}
    rows_before = read_rows_without_lineage(loaded, tables)
    second_run = run_warehouse(spark, landing.path, loaded.root)
    assert read_rows_without_lineage(loaded, tables) == rows_before
    assert loaded.count("bronze_orders", second_run.run_id) == 7


def test_subsequent_run_versions_customers_and_upserts_products_and_facts(
    spark, loaded, landing
):
    landing.customers(
        make_customer_record("C1", tier="silver"), make_customer_record("C3")
    )
    landing.products("P1,Tray,Garden,,S1,2025-02-01T00:00:00")
    landing.orders(
        "2025-01-02",
        "O1,C1,P1,2025-01-02,2,4.99,delivered",
        "O4,C2,P2,2024-12-29,-3,8,delivered",
    )
    run_warehouse(spark, landing.path, loaded.root, "second", NEXT_DAY)

    assert collect_sorted_rows(
        loaded.read("dim_customer"), "customer_id", "tier", "effective_to"
    ) == [
        ("C1", "gold", NEXT_DAY),
        ("C1", "silver", None),
        ("C2", "gold", None),
        ("C3", "gold", None),
    ]
    products = collect_sorted_rows(
        loaded.read("dim_product"), "product_id", "category", "unit_cost"
    )
    assert products == [("P1", "Garden", None), ("P2", "Kitchen", 3.5)]
    assert collect_sorted_rows(
        loaded.read("fact_orders"), "order_id", "date_sk", "quantity", "run_id"
    ) == [
        ("O1", 20250102, 2, "second"),
        ("O3", 20241229, 1, "second"),
        ("O4", 20241229, 3, "first"),
        ("O5", 20241231, 1, "second"),
    ]


@pytest.mark.parametrize("succeeding", range(3))
def test_run_stops_at_first_failed_load_in_step_order(run, landing, succeeding):
    landing.deliver_first_week()
    invalid_file_writers = [
        partial(landing.customers, {"customer_id": "C1"}),
        partial(landing.orders, "2025-01-02", "O7", header="order_id"),
        partial(landing.products, "P1", header="product_id"),
    ]
    for write_invalid_file in invalid_file_writers[succeeding:]:
        write_invalid_file()
    with pytest.raises(SchemaDriftError):
        run_steps(run, STEP_NAMES)

    successful_steps = BRONZE_STEPS[:succeeding]
    failed_step = BRONZE_STEPS[succeeding]
    step_statuses = collect_sorted_rows(
        run.warehouse.read("step_log"), "step_name", "status"
    )
    assert step_statuses == [
        *((name, "SUCCESS") for name in successful_steps),
        (failed_step, "FAILED"),
    ]
    assert tuple(filter(run.warehouse.exists, BRONZE_STEPS)) == successful_steps
    rejected_sources = set(
        collect_sorted_rows(run.warehouse.read("rejected_files"), "source_name")
    )
    assert rejected_sources <= {(failed_step.removeprefix("bronze_"),)}


def test_valid_files_are_not_ingested_after_earlier_load_fails(run, landing):
    landing.deliver_first_week()
    landing.customers({"customer_id": "C1"})
    with pytest.raises(SchemaDriftError, match="customer snapshot"):
        run_steps(run, STEP_NAMES)
    assert set(run.warehouse.tables()) == {*LOG_TABLES, "rejected_files"}
    assert (run.warehouse.count("step_log"), run.warehouse.count("watermark_log")) == (
        1,
        0,
    )


def test_run_fails_on_missing_column_and_resumes_after_fix(spark, warehouse, landing):
    landing.deliver_first_week()
    header = ORDER_HEADER.replace("unit_price,", "")
    landing.orders("2025-01-02", "O7,C1,P1,2025-01-02,1,shipped", header=header)
    run_pipeline = partial(run_warehouse, spark, landing.path, warehouse.root, "first")
    with pytest.raises(
        SchemaDriftError, match="orders_2025-01-02.csv lacks unit_price"
    ):
        run_pipeline()
    assert not warehouse.exists("bronze_orders") and not warehouse.exists(
        "bronze_products"
    )
    failure_filter = "status = 'FAILED' AND error_message LIKE '%lacks unit_price%'"
    assert collect_sorted_rows(
        warehouse.read("run_log").filter(failure_filter), "run_id"
    ) == [("first",)]
    assert collect_sorted_rows(
        warehouse.read("step_log").filter(failure_filter), "step_name"
    ) == [("bronze_orders",)]

    landing.orders("2025-01-02", "O7,C1,P1,2025-01-02,1,4.99,shipped")
    resumed_run = run_pipeline()
    assert (warehouse.count("fact_orders"), warehouse.count("rejected_files")) == (4, 0)
    assert (
        collect_sorted_rows(warehouse.read("bronze_customers"), "ingestion_ts")
        == [(resumed_run.as_of,)] * 3
    )
    assert collect_sorted_rows(
        warehouse.read("run_log"), "status", "error_message"
    ) == [("SUCCESS", None)]


def test_run_resumed_after_repeated_crashes_matches_uninterrupted_run(
    spark, warehouse, loaded, landing
):
    run_pipeline = partial(
        run_warehouse, spark, landing.path, warehouse.root, "first", NOW
    )
    for step in (
        *STEP_NAMES[:3],
        "silver_customers",
        "gold_dim_customer",
        "gold_fact_orders",
    ):
        with pytest.raises(SimulatedCrash):
            run_pipeline(on_progress=make_crash_callback(step, "written"))
    run_pipeline()
    tables = (*DATA_TABLES, "watermark_log")
    assert read_rows_without_lineage(warehouse, tables) == read_rows_without_lineage(
        loaded, tables
    )
    assert (warehouse.count("run_log"), warehouse.count("step_log")) == (
        1,
        len(STEP_NAMES),
    )


def test_incremental_runs_match_full_runs(spark, first_week, loaded, tmp_path):
    copy_path = str(shutil.copytree(first_week, tmp_path / "copy"))
    incremental_warehouse = Warehouse(spark, copy_path)
    daily_batches = [
        ("O3,C3,P1,2024-12-29,0,4.99,pending", "O7,C1,P1,2025-03-03,1,2,pending"),
        ("O2,C2,P2,2024-12-28,1,8.00,pending", "O1,C1,P1,2025-02-01,2,4.99,refunded"),
    ]
    steps = ["bronze_orders", "silver_orders", "gold_dim_date", "gold_fact_orders"]
    for day, lines in enumerate(daily_batches, start=1):
        landing_folder = LandingFolder(tmp_path / f"day-{day}")
        landing_folder.orders(f"2025-03-0{day}", *lines)
        make_run = partial(
            Run,
            run_id=f"day-{day}",
            as_of=NOW + timedelta(day),
            landing=landing_folder.path,
        )
        run_steps(make_run(loaded), steps)
        run_steps(
            make_run(incremental_warehouse, policy=RunPolicy(changes_only=True)), steps
        )
    tables = [table for table in DATA_TABLES if table.endswith(("orders", "date"))]
    assert read_rows_without_lineage(
        incremental_warehouse, tables
    ) == read_rows_without_lineage(loaded, tables)
    assert incremental_warehouse.count("fact_orders") == 5
    silver_log_df = incremental_warehouse.read("step_log").filter(
        "step_name = 'silver_orders'"
    )
    assert collect_sorted_rows(silver_log_df, "run_id", "row_count_in") == [
        ("day-1", 9),
        ("day-2", 2),
        ("first", 7),
    ]


def test_incremental_rerun_skips_unchanged_files_and_retries_only_orphan_orders(
    spark, warehouse, loaded, landing
):
    def run_and_get_input_counts(run_id: str, days: int) -> dict[str, int]:
        as_of = NOW + timedelta(days)
        policy = RunPolicy(changes_only=True)
        run_warehouse(spark, landing.path, warehouse.root, run_id, as_of, policy)
        step_log_df = warehouse.read("step_log", run_id).filter("row_count_in > 0")
        return dict(collect_sorted_rows(step_log_df, "step_name", "row_count_in"))

    run_and_get_input_counts("first", 0)
    assert run_and_get_input_counts("second", 1) == {
        "gold_dim_date": 4,
        "gold_fact_orders": 2,
    }
    assert read_rows_without_lineage(
        warehouse, DATA_TABLES
    ) == read_rows_without_lineage(loaded, DATA_TABLES)

    landing.orders("2024-12-29", "O4,C2,P2,2025-01-01,3,8,refunded")
    expected_counts = {
        "bronze_orders": 1,
        "silver_orders": 1,
        "gold_dim_date": 5,
        "gold_fact_orders": 3,
    }
    assert run_and_get_input_counts("third", 2) == expected_counts
    assert collect_sorted_rows(warehouse.read("fact_orders", "third"), "date_sk") == [
        (20250101,)
    ]
    assert warehouse.count("fact_orders") == 3


def test_gold_steps_are_idempotent(loaded):
    tables = (*GOLD_TABLES, gold.FACT_QUARANTINE)
    rows_before = [collect_sorted_rows(loaded.read(table)) for table in tables]
    run_steps(Run(loaded, "again", NEXT_DAY), GOLD_STEPS)
    assert [collect_sorted_rows(loaded.read(table)) for table in tables] == rows_before


def test_resubmitting_corrected_customer_resolves_orphan_order(loaded):
    fixes = {
        "customers": {"email": lit("new@shop.test")},
        "orders": {"status": lit("lost")},
    }
    resubmit_quarantined(Run(loaded, "fix", NEXT_DAY), fixes)
    assert collect_sorted_rows(
        loaded.read("bronze_customers").filter("customer_id = 'C3'"), "email"
    ) == [
        ("new@shop.test",),
        ("none",),
    ]
    assert (
        loaded.count("quarantine_customers"),
        loaded.count("bronze_orders", "fix"),
    ) == (0, 0)
    assert collect_sorted_rows(loaded.read("fact_orders"), "order_id") == [
        ("O1",),
        ("O3",),
        ("O4",),
        ("O5",),
    ]
    assert collect_sorted_rows(loaded.read("run_log", "fix"), "status") == [
        ("SUCCESS",)
    ]


def test_rollback_restores_tables_and_archives_withdrawn_rows_once(
    spark, first_week, loaded, landing
):
    rows_before = {
        table: collect_sorted_rows(loaded.read(table)) for table in DATA_TABLES
    }
    landing.customers(make_customer_record("C1", tier="silver"))
    landing.orders("2025-01-02", "O7,C1,P1,2025-01-02,2,4.99,delivered")
    run_warehouse(spark, landing.path, loaded.root, "bad", NEXT_DAY)
    for _ in range(2):
        roll_back_load(
            Run(loaded, "undo", NEXT_DAY), Warehouse(spark, str(first_week)), "bad"
        )
    assert {
        table: collect_sorted_rows(loaded.read(table)) for table in DATA_TABLES
    } == rows_before
    assert (loaded.count("withdrawn_orders"), loaded.count("withdrawn_customers")) == (
        8,
        1,
    )


def test_customer_erasure_persists_after_rerun_and_preserves_foreign_keys(
    spark, loaded, caplog
):
    run = Run(loaded, "erase", NEXT_DAY)
    for _ in range(2):
        erase_customers(
            run, spark.sql("SELECT explode(array('C1', 'C3')) AS customer_id")
        )
    run_steps(run, ["silver_customers", "gold_dim_customer", "gold_fact_orders"])
    dim_customer_df = loaded.read("dim_customer")
    assert collect_sorted_rows(
        dim_customer_df, "customer_id", "email", "country", "is_current"
    ) == [
        ("C1", "erased", "XA", True),
        ("C2", "ada@shop.test", "XA", True),
    ]
    assert collect_sorted_rows(loaded.read("bronze_customers"), "customer_id") == [
        ("C2",)
    ]
    assert (loaded.count("fact_orders"), loaded.count(gold.FACT_QUARANTINE)) == (3, 3)
    assert "_replaced/bronze_customers" in caplog.text


def test_backfill_reads_only_files_in_date_range_and_is_idempotent(loaded, landing):
    landing.orders(
        "2024-11-30",
        "O1,C1,P1,2024-11-30,5,1.0,shipped",
        "O8,C7,P1,2024-11-30,1,1.0,shipped",
    )
    landing.orders(
        "2024-12-01_b", "O3,C1,P1,2024-12-01,1,1.0,shipped", "O9,C1,P1,,1,1.0,shipped"
    )
    landing.orders("2024-12-02", "would stop the load", header="if,it,were,opened")
    date_range = (date(2024, 11, 1), date(2024, 12, 1))

    assert backfill_orders(
        Run(loaded, "fill", NEXT_DAY, landing.path), *date_range
    ) == (4, 2, 2)
    facts = collect_sorted_rows(loaded.read("fact_orders"), "order_id", "date_sk")
    assert facts == [
        ("O1", 20241130),
        ("O3", 20241201),
        ("O4", 20241229),
        ("O5", 20241231),
    ]
    assert collect_sorted_rows(loaded.read(gold.FACT_QUARANTINE), "order_id") == [
        ("O6",),
        ("O6",),
        ("O8",),
    ]
    assert loaded.count("dim_date") == 32

    backfilled_rows = read_rows_without_lineage(loaded, GOLD_TABLES)
    backfill_orders(
        Run(loaded, "again", NEXT_DAY + timedelta(hours=1), landing.path), *date_range
    )
    assert read_rows_without_lineage(loaded, GOLD_TABLES) == backfilled_rows


def test_backfill_glob_uses_month_prefix_for_full_months():
    pattern = build_order_files_glob(date(2024, 1, 31), date(2024, 3, 1))
    assert pattern == "orders_{2024-01-31,2024-02-,2024-03-01}*.csv"
    with pytest.raises(ValueError, match="before it starts"):
        build_order_files_glob(date(2024, 2, 1), date(2024, 1, 1))


def test_retry_resolves_orphan_orders_with_late_arriving_customers(loaded, landing):
    landing.customers(make_customer_record("C3"), make_customer_record("C9"))
    run = Run(loaded, "late", NEXT_DAY, landing.path)
    run_steps(run, ["bronze_customers", "silver_customers", "gold_dim_customer"])
    assert gold.retry_orphans(run) == (2, 4, 1)
    remaining_orphans = collect_sorted_rows(
        loaded.read(gold.FACT_QUARANTINE), "order_id", REASON_COLUMN
    )
    assert remaining_orphans == [("O6", "product_not_found_in_dimension")]


def test_reset_truncates_tables_and_next_run_reloads_them(spark, loaded, landing):
    rows_before = read_rows_without_lineage(loaded, DATA_TABLES)
    schemas = {table: loaded.schema(table) for table in loaded.tables()}
    maintenance.reset(loaded)
    assert {table: loaded.schema(table) for table in loaded.tables()} == schemas
    assert not any(map(loaded.count, loaded.tables()))
    run_warehouse(spark, landing.path, loaded.root, "first", NOW)
    assert read_rows_without_lineage(loaded, DATA_TABLES) == rows_before


def test_unknown_step_raises_value_error(run):
    with pytest.raises(ValueError, match="no step gold_facts"):
        run_steps(run, ["gold_facts"])
