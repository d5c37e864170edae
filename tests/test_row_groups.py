"""Ranking tasks stay small even when an external writer has produced large Parquet row groups."""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from smeltery.operators.dedup import deduplicate_by_key
from smeltery.queries import cleaning, cleaning_sql, star, star_sql
from tests.comparison import assert_same_rows, run_duckdb_query, get_physical_plan
from tests.odd_export import write_edge_case_export
from tests.sessions import override_conf
from tests.shop import make_order

ROW_COUNT = 4_000
IDS = [f"SO{i:040d}" for i in range(ROW_COUNT)]
# Allow for skew: duplicates in the export share a task, and one edge-case order has nearly 300 rows.
SMALL_TASK_BYTES = ROW_COUNT / 8 + 300


@pytest.fixture(autouse=True)
def small_scans(spark) -> Iterator[None]:
    """Limit the scan size per task to less than a tenth of the byte size of `IDS`."""
    spark.conf.set("spark.smeltery.scanBytes", "16384")
    with (
        override_conf(spark, "spark.sql.files.maxPartitionBytes", 16384),
        override_conf(spark, "spark.sql.shuffle.partitions", 3),
    ):
        yield
    spark.conf.unset("spark.smeltery.scanBytes")


@pytest.fixture
def rows_per_task(spark, monkeypatch) -> list[int]:
    """Record the input row count per task for every ranking in a test."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_with_column = dataframe_cls.withColumn

    def spy_with_column(df, name, column):
        if name == "_rank_in_key":
            row_counts.extend(
                n for _, n in df.groupBy(spark_partition_id()).count().collect()
            )
        return original_with_column(df, name, column)

    monkeypatch.setattr(dataframe_cls, "withColumn", spy_with_column)
    return row_counts


@pytest.fixture
def export(tmp_path) -> str:
    """An edge-case export with many additional bronze orders, all in a single row group."""
    bronze_path = f"{write_edge_case_export(tmp_path)}/bronze_orders.parquet"
    edge_case_orders = pq.read_table(bronze_path)
    extra_orders = pa.Table.from_pylist(
        list(map(make_order, IDS)), edge_case_orders.schema
    )
    pq.write_table(
        pa.concat_tables([edge_case_orders, extra_orders]),
        bronze_path,
        compression=None,
    )
    return str(tmp_path)


@pytest.fixture
def export_without_suffix(export, tmp_path_factory) -> str:
    """A copy of `export` with its bronze orders in a Hive-style file that has no extension."""
    export_dir = tmp_path_factory.mktemp("bare")
    table = "bronze_orders.parquet"
    shutil.copytree(
        export, export_dir, ignore=shutil.ignore_patterns(table), dirs_exist_ok=True
    )
    (export_dir / table).mkdir()
    shutil.copy(f"{export}/{table}", export_dir / table / "000000_0")
    return str(export_dir)


@pytest.fixture
def export_with_frequent_id(export) -> str:
    """`export` with a skewed key: half of the rows in its row group share a placeholder order ID."""
    bronze_path = f"{export}/bronze_orders.parquet"
    existing_orders = pq.read_table(bronze_path)
    placeholders = [make_order("unknown", quantity=i) for i in range(ROW_COUNT)]
    extra_orders = pa.Table.from_pylist(placeholders, existing_orders.schema)
    pq.write_table(
        pa.concat_tables([existing_orders, extra_orders]), bronze_path, compression=None
    )
    return export


def write_keys(
    path: Path, keys: list[str | None], row_group_size: int | None = None
) -> str:
    table = pa.table({"key": keys, "n": range(len(keys))})
    pq.write_table(table, path, row_group_size, use_dictionary=False, compression=None)
    return str(path)


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_dedup_shuffles_once_for_large_file_with_small_row_groups(spark, tmp_path):
    df = spark.read.parquet(
        write_keys(tmp_path / "keys.parquet", IDS, row_group_size=100)
    )
    assert count_shuffles(deduplicate_by_key(df, ["key"], ["n"])) == 1


def test_dedup_shuffles_once_for_large_non_parquet_file(spark, tmp_path):
    (tmp_path / "keys.csv").write_text("".join(f"{key},1\n" for key in IDS))
    deduped_df = deduplicate_by_key(
        spark.read.csv(str(tmp_path), "key string, n int"), ["key"], ["n"]
    )
    assert (count_shuffles(deduped_df), deduped_df.count()) == (1, ROW_COUNT)


def test_dedup_detects_large_row_group_with_special_characters_in_filename(
    spark, tmp_path, rows_per_task
):
    write_keys(tmp_path / "keys [1] {a,b} 100%+ü.parquet", IDS)
    deduped_df = deduplicate_by_key(spark.read.parquet(str(tmp_path)), ["key"], ["n"])
    assert deduped_df.count() == ROW_COUNT
    assert max(rows_per_task) <= ROW_COUNT / 8


def test_dedup_spreads_skewed_key_in_large_row_groups_across_tasks(
    spark, tmp_path, rows_per_task
):
    keys = [None, *IDS[:99], *[IDS[-1]] * 900]
    for i in range(8):
        write_keys(tmp_path / f"{i}.parquet", keys)
    deduped_rows = deduplicate_by_key(
        spark.read.parquet(str(tmp_path)), ["key"], ["n"]
    ).collect()
    assert len(deduped_rows) == 101 and dict(deduped_rows) == {
        key: n for n, key in enumerate(keys)
    }
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_gold_dim_date_limits_task_size(spark, export, rows_per_task):
    dim_date_df = star.gold_dim_date(spark, export)
    assert_same_rows(
        dim_date_df.toArrow(), run_duckdb_query(star_sql.GOLD_DIM_DATE, export)
    )
    assert max(rows_per_task) <= SMALL_TASK_BYTES


def test_gold_fact_orders_create_limits_task_size(spark, export, rows_per_task):
    facts_df = star.gold_fact_orders_create(spark, export)
    assert_same_rows(
        facts_df.toArrow(), run_duckdb_query(star_sql.GOLD_FACT_ORDERS_CREATE, export)
    )
    assert max(rows_per_task) <= SMALL_TASK_BYTES


def test_quarantine_fact_orders_limits_task_size(spark, export, rows_per_task):
    orphans_df = star.quarantine_fact_orders(spark, export)
    assert_same_rows(
        orphans_df.toArrow(), run_duckdb_query(star_sql.QUARANTINE_FACT_ORDERS, export)
    )
    assert max(rows_per_task) <= SMALL_TASK_BYTES


def test_quarantine_orders_limits_task_size(spark, export, rows_per_task):
    rejected_df = cleaning.quarantine_orders(spark, export)
    assert_same_rows(
        rejected_df.toArrow(), run_duckdb_query(cleaning_sql.QUARANTINE_ORDERS, export)
    )
    assert max(rows_per_task) <= SMALL_TASK_BYTES


def test_silver_orders_limits_task_size(spark, export, rows_per_task):
    silver_df = cleaning.silver_orders(spark, export)
    assert_same_rows(
        silver_df.toArrow(), run_duckdb_query(cleaning_sql.SILVER_ORDERS, export)
    )
    assert max(rows_per_task) <= SMALL_TASK_BYTES


def test_order_status_transitions_prunes_columns_and_limits_task_size(
    spark, export, rows_per_task
):
    transitions_df = cleaning.order_status_transitions(spark, export)
    assert not re.search("discount_code|run_id", get_physical_plan(transitions_df))
    assert_same_rows(
        transitions_df.toArrow(),
        run_duckdb_query(cleaning_sql.ORDER_STATUS_TRANSITIONS, export),
    )
    assert max(rows_per_task) <= SMALL_TASK_BYTES


def test_gold_fact_orders_create_limits_task_size_without_file_extension(
    spark, export, export_without_suffix, rows_per_task
):
    facts_df = star.gold_fact_orders_create(spark, export_without_suffix)
    assert_same_rows(
        facts_df.toArrow(), run_duckdb_query(star_sql.GOLD_FACT_ORDERS_CREATE, export)
    )
    assert max(rows_per_task) <= SMALL_TASK_BYTES


def test_dedup_distinguishes_parquet_from_csv_without_file_extensions(spark, tmp_path):
    (tmp_path / "text").write_text("".join(f"{key}x,1\n" for key in IDS))
    csv_df = spark.read.csv(str(tmp_path / "text"), "key string, n long")
    parquet_df = spark.read.parquet(write_keys(tmp_path / "columns", IDS))
    deduped_df = deduplicate_by_key(csv_df.union(parquet_df), ["key"], ["n"])
    assert (count_shuffles(deduped_df), deduped_df.count()) == (2, 2 * ROW_COUNT)
    assert count_shuffles(deduplicate_by_key(csv_df, ["key"], ["n"])) == 1


def test_quarantine_fact_orders_limits_task_size_with_skewed_key(
    spark, export_with_frequent_id, rows_per_task
):
    orphans_df = star.quarantine_fact_orders(spark, export_with_frequent_id)
    expected = run_duckdb_query(
        star_sql.QUARANTINE_FACT_ORDERS, export_with_frequent_id
    )
    assert_same_rows(orphans_df.toArrow(), expected)
    assert max(rows_per_task) <= SMALL_TASK_BYTES


def test_quarantine_orders_limits_task_size_without_file_extension(
    spark, export, export_without_suffix, rows_per_task
):
    rejected_df = cleaning.quarantine_orders(spark, export_without_suffix)
    assert_same_rows(
        rejected_df.toArrow(), run_duckdb_query(cleaning_sql.QUARANTINE_ORDERS, export)
    )
    assert max(rows_per_task) <= SMALL_TASK_BYTES


def test_silver_orders_limits_task_size_with_skewed_key(
    spark, export_with_frequent_id, rows_per_task
):
    silver_df = cleaning.silver_orders(spark, export_with_frequent_id)
    expected = run_duckdb_query(cleaning_sql.SILVER_ORDERS, export_with_frequent_id)
    assert_same_rows(silver_df.toArrow(), expected)
    assert max(rows_per_task) <= SMALL_TASK_BYTES
