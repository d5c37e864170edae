"""Tests for the data that jobs shuffle, write and collect to the driver."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from smeltery.jobs.gold import merge_fact_orders
from smeltery.jobs.silver import rebuild_silver, stage_silver_update
from smeltery.operators.dedup import deduplicate_by_key
from smeltery.plans.entities import ORDERS
from smeltery.queries.corrections import run_rollback
from smeltery.queries.export import Export
from smeltery.queries.runs import gold_rerun
from tests.comparison import list_data_files, get_physical_plan, collect_sorted_rows
from tests.odd_export import write_edge_case_export
from tests.sessions import override_broadcast_threshold
from tests.shop import make_order, make_bronze_df


@pytest.fixture
def export(spark, tmp_path) -> Export:
    return Export(spark, write_edge_case_export(tmp_path))


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written as Parquet during a test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_rollback_avoids_bronze_shuffle_and_shuffles_each_compared_table_once(
    spark, export, written
):
    comparison_plan = get_physical_plan(run_rollback(spark, export.folder))
    bronze_write_plans = [
        plan
        for plan in map(get_physical_plan, written)
        if "year(cast(ingestion_ts" in plan
    ]
    assert list(map(count_shuffles, bronze_write_plans)) == [0, 0, 0]
    assert count_shuffles(comparison_plan) == 6
    assert not re.search("to_?json", comparison_plan, re.IGNORECASE)


def test_gold_rerun_compares_rows_without_json_serialization(spark, export, written):
    dfs = [gold_rerun(spark, export.folder), *written]
    assert not any(
        re.search("to_?json", get_physical_plan(df), re.IGNORECASE) for df in dfs
    )


def test_deduplication_preserves_locality_of_sequential_keys(spark):
    df = spark.range(0, 600, 1, 1).selectExpr(
        "format_string('SO%010d', id % 300) AS key", "id"
    )
    latest_df = deduplicate_by_key(df, ["key"], ["id"])
    assert [row.id for row in latest_df.collect()] == list(range(300, 600))


def test_keys_with_same_suffix_are_deduplicated_separately(spark):
    keys = ["a-same-ending", "b-same-ending", "", "x", None]
    df = spark.createDataFrame(
        [(key, n) for key in keys for n in (1, 2)], "key string, n int"
    )
    latest_rows = deduplicate_by_key(df, ["key"], ["n"]).collect()
    assert len(latest_rows) == len(keys) and dict(latest_rows) == dict.fromkeys(keys, 2)


def test_initial_silver_update_finds_changed_rows_without_join(spark, run):
    incoming_df = make_bronze_df(
        spark,
        "orders",
        make_order("O1"),
        make_order("O2"),
        make_order("O3", quantity=0),
        make_order(None),
    )
    first_update = stage_silver_update(run, ORDERS, incoming_df)
    assert "Join" not in get_physical_plan(first_update.changed_valid_rows())
    assert collect_sorted_rows(first_update.changed_valid_rows(), "order_id") == [
        ("O1",),
        ("O2",),
    ]
    first_update.apply()
    second_update = stage_silver_update(
        run, ORDERS, make_bronze_df(spark, "orders", make_order("O2", load=2))
    )
    assert collect_sorted_rows(second_update.changed_valid_rows(), "order_id") == [
        ("O2",)
    ]


def test_partition_lookup_does_not_broadcast_keys_over_threshold(
    spark, warehouse, monkeypatch
):
    warehouse.replace(
        "silver_orders",
        make_bronze_df(spark, "orders", make_order("O1"), make_order("O2")),
    )
    keys_df = (
        make_bronze_df(spark, "orders", make_order("O1")).select("order_id").distinct()
    )
    collected_dfs = []
    original_collect = type(keys_df).collect
    monkeypatch.setattr(
        type(keys_df),
        "collect",
        lambda df: collected_dfs.append(df) or original_collect(df),
    )
    aqe_threshold_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    spark.conf.set(aqe_threshold_key, "10m")
    try:
        with override_broadcast_threshold(spark, -1):
            assert (
                warehouse.holding("silver_orders", keys_df, "order_id").rows.count()
                == 2
            )
    finally:
        spark.conf.unset(aqe_threshold_key)
    assert ["Broadcast" in get_physical_plan(df) for df in collected_dfs] == [False]


def test_merging_stored_silver_into_attached_facts_skips_rebalance(export, written):
    run = export.run("bronze_orders", "dim_customer", "dim_product", "fact_orders")
    rebuild_silver(run, ORDERS)
    written.clear()
    merge_fact_orders(run)
    assert written and not any("REBALANCE" in get_physical_plan(df) for df in written)


def test_tables_are_stored_as_standard_zstd_parquet(spark, warehouse):
    warehouse.append("bronze_orders", make_bronze_df(spark, "orders", make_order("O1")))
    (file,) = list_data_files(warehouse.read("bronze_orders"))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.location("bronze_orders")), "order_id"
    ) == [("O1",)]
