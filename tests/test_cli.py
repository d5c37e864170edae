"""End-to-end CLI tests against a warehouse populated through the CLI."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from smeltery import catalog
from smeltery.cli import main
from smeltery.jobs.run import Run
from smeltery.sources.warehouse import Warehouse
from smeltery.tables import DIM_CUSTOMER, FACT_ORDERS
from tests.comparison import collect_sorted_rows
from tests.shop import NOW, LandingFolder, make_order, make_bronze_df


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    """Return a folder containing a warehouse populated with the inputs for every report."""
    folder = tmp_path_factory.mktemp("cli")
    LandingFolder(folder / "landing").deliver_first_week()
    make_bronze_df(spark, "orders", make_order("O1")).write.parquet(
        f"{folder}/inbox/bronze_orders"
    )
    path_args = ["--warehouse", f"{folder}/warehouse", "--landing", f"{folder}/landing"]
    for command in (
        ["run", "--run-id", "first", "--as-of", NOW.isoformat()],
        ["job", "summarize_buyers"],
        ["job", "train_refund_model"],
        [
            "stream",
            "daily_revenue",
            f"--inbox={folder}/inbox",
            f"--checkpoint={folder}/progress",
        ],
    ):
        main([*command, *path_args], spark)
    return folder


@pytest.fixture
def loaded(spark, prepared, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(shutil.copytree(prepared / "warehouse", tmp_path / "loaded"))
    )


@pytest.fixture
def smeltery(spark, loaded, landing):
    path_args = ["--warehouse", loaded.root, "--landing", landing.path]
    return lambda *args: main([*args, *path_args], spark)


def test_every_report_runs_on_a_live_warehouse(loaded, prepared):
    run = Run(loaded, as_of=NOW, landing=f"{prepared}/landing")
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda name: catalog.build_report(run, name).collect(), catalog.REPORTS
        )
    empty_reports = {name for name, rows in zip(catalog.REPORTS, results) if not rows}
    assert empty_reports == {
        "order_line_defects",
        "watermark_skipped_products",
        "order_status_transitions",
        "fact_change_feed",
        "stale_fact_rows",
        "fact_reference_check",
        "dim_product_pending_changes",
        "dim_customer_integrity",
        "customer_attribute_changes",
        "run_resume_points",
        "step_volume_alerts",
        "monthly_tier_migration",
    }


@pytest.mark.parametrize("name", catalog.JOBS)
def test_job_leaves_consistent_star_schema_unchanged(smeltery, loaded, name):
    def snapshot_star_schema() -> list[list[tuple]]:
        schemas = {"dim_customer": DIM_CUSTOMER, "fact_orders": FACT_ORDERS}
        return [
            collect_sorted_rows(loaded.read(table), *schema.names)
            for table, schema in schemas.items()
        ]

    before = snapshot_star_schema()
    smeltery("job", name)
    assert snapshot_star_schema() == before


def test_sql_prints_results_and_report_writes_parquet(
    spark, smeltery, tmp_path, capsys
):
    smeltery(
        "sql",
        "SELECT sum(quantity) * 1000 FROM fact_orders JOIN dim_date USING (date_sk)",
    )
    assert "6000" in capsys.readouterr().out
    smeltery("report", "run_report", "--output", str(tmp_path / "out"))
    report_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(report_df, "run_id", "status", "steps_done") == [
        ("first", "SUCCESS", 10)
    ]


def test_steps_of_one_run_can_execute_as_separate_tasks(smeltery, loaded, landing):
    landing.orders("2025-01-02", "O7,C1,P1,2025-01-02,1,4.99,shipped")
    smeltery("step", "bronze_orders", "--run-id", "nightly")
    smeltery(
        "step",
        "silver_orders",
        "gold_fact_orders",
        "--run-id",
        "nightly",
        "--changes-only",
    )
    smeltery("end", "--run-id", "nightly", "--error", "stopped by hand")
    assert loaded.count("fact_orders") == 4
    statuses = collect_sorted_rows(loaded.read("run_log"), "run_id", "status")
    assert statuses == [("first", "SUCCESS"), ("nightly", "FAILED")]


def test_backfill_and_watch_load_order_files(smeltery, loaded, landing, tmp_path):
    landing.orders("2024-10-02", "O7,C1,P1,2024-10-02,1,4.99,shipped")
    smeltery("backfill", "2024-10-01", "2024-10-31")
    smeltery("watch", "--checkpoint", str(tmp_path / "progress"))
    assert (loaded.count("bronze_orders"), loaded.count("fact_orders")) == (9, 4)


def test_rewinding_watermark_reloads_products(smeltery, loaded, landing):
    landing.deliver_first_week()
    smeltery("mark", "products", "2025-01-05T08:00")
    smeltery("step", "bronze_products", "--run-id", "again")
    assert collect_sorted_rows(
        loaded.read("bronze_products", "again"), "product_id"
    ) == [("P2",)]


def test_destructive_commands_require_confirmation_and_retain_files(smeltery, loaded):
    with pytest.raises(SystemExit):
        smeltery("reset")
    with pytest.raises(SystemExit, match="has rows already"):
        smeltery("attach", "dim_product", loaded.location("fact_orders"))
    smeltery("reset", "--yes")
    assert loaded.count("fact_orders") == 0
    smeltery("attach", "fact_orders", *loaded.replaced_files("fact_orders"))
    assert loaded.count("fact_orders") == 3


def test_withdraw_removes_load_from_registered_tables(
    spark, smeltery, prepared, landing
):
    smeltery("register", "shop")
    landing.orders("2025-01-02", "O7,C1,P1,2025-01-02,1,4.99,shipped")
    smeltery("backfill", "2025-01-02", "2025-01-02", "--run-id", "bad")
    assert spark.table("shop.fact_orders").count() == 4
    smeltery("withdraw", "bad", "--backup", f"{prepared}/warehouse")
    assert spark.table("shop.fact_orders").count() == 3


def test_invalid_input_file_exits_with_message_instead_of_traceback(smeltery, landing):
    landing.orders("2025-01-02", "O7", header="order_id")
    with pytest.raises(SystemExit, match="orders_2025-01-02.csv lacks customer_id"):
        smeltery("step", "bronze_orders")
