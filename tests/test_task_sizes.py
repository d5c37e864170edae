"""Task count, not task size, scales with table size, even in a caller-provided SparkSession."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from smeltery.queries import cleaning, ingestion, star
from smeltery.sources.warehouse import Warehouse
from tests.comparison import get_physical_plan
from tests.odd_export import write_export, write_edge_case_export
from tests.sessions import override_conf
from tests.shop import make_order

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
ORDER_COUNT = 4_000
SORTING_QUERIES = [
    star.gold_dim_date,
    star.gold_fact_orders_create,
    ingestion.ingest_orders_new_columns,
    star.quarantine_fact_orders,
    cleaning.quarantine_orders,
    cleaning.silver_orders,
    cleaning.silver_step_counts,
    cleaning.order_status_transitions,
]
RANKING_QUERIES = [
    star.gold_dim_date,
    star.gold_fact_orders_create,
    star.quarantine_fact_orders,
    cleaning.quarantine_orders,
    cleaning.silver_orders,
]


@pytest.fixture(autouse=True)
def small_scans(spark) -> Iterator[None]:
    """Use Spark's default split size with a scan limit that a few thousand rows exceed."""
    spark.conf.set("spark.smeltery.scanBytes", "16384")
    with override_conf(spark, SPLIT_SETTING, "128m"), override_conf(
        spark, SHUFFLE_SETTING, 3
    ):
        yield
    spark.conf.unset("spark.smeltery.scanBytes")


@pytest.fixture
def large_export(tmp_path) -> str:
    """An export whose bronze orders are over ten times the per-task scan limit."""
    orders = [make_order(f"SO{i:040d}") for i in range(ORDER_COUNT)]
    bronze_path = (
        f"{write_export(tmp_path, bronze_orders=orders)}/bronze_orders.parquet"
    )
    pq.write_table(
        pq.read_table(bronze_path), bronze_path, row_group_size=1_000, compression=None
    )
    return str(tmp_path)


@pytest.fixture
def write_plans(spark, tmp_path, monkeypatch) -> Iterator[list[str]]:
    """Capture the plans of a test's partitioned writes, starting from Spark's default writer config."""
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        df = writer._df
        table = f"written_{uuid.uuid4().hex}"
        sql = df.sparkSession.sql
        sql(
            f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(columns)}) LOCATION '{tmp_path / table}'"
        )
        plan_df = sql(
            f"EXPLAIN INSERT INTO {table} BY NAME SELECT * FROM {{rows}}", rows=df
        )
        plans.append(plan_df.first()[0])
        sql(f"DROP TABLE {table}")
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    with override_conf(spark, OPEN_FILES_SETTING, 0):
        spark.conf.unset(OPEN_FILES_SETTING)
        yield plans


def has_sort_before_write(plan: str) -> bool:
    return "Sort [" in re.search(r"WriteFiles\n(.*)", plan)[1]


def make_random_df(spark, files: int) -> DataFrame:
    """Build 240,000 bytes of incompressible data, over fourteen times the per-task scan limit."""
    return spark.range(0, 30_000, 1, files).select(xxhash64("id").alias("n"))


def get_max_partition_row_count(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("query", SORTING_QUERIES)
def test_bronze_orders_scan_is_split_across_tasks(spark, tmp_path, monkeypatch, query):
    orders = [make_order(f"SO{i:010d}") for i in range(ORDER_COUNT)]
    bronze_path = (
        f"{write_export(tmp_path, bronze_orders=orders)}/bronze_orders.parquet"
    )
    pq.write_table(
        pq.read_table(bronze_path), bronze_path, row_group_size=250, compression=None
    )
    max_row_counts = []
    original_read = DataFrameReader.parquet

    def spy_read(reader, *paths):
        df = original_read(reader, *paths)
        if paths[0].endswith(bronze_path):
            max_row_counts.append(get_max_partition_row_count(df))
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read)
    query(spark, str(tmp_path))
    assert max(max_row_counts) <= ORDER_COUNT / 3


def test_file_written_by_one_task_is_read_by_multiple_tasks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(
        "numbers", spark.range(0, 30_000, 1, 1).select(xxhash64("id").alias("n"))
    )
    assert get_max_partition_row_count(warehouse.read("numbers")) <= 3_000


def test_preserves_smaller_split_size_set_by_caller(spark, tmp_path):
    spark.conf.set(SPLIT_SETTING, "4k")
    Warehouse(spark, str(tmp_path))
    assert spark.conf.get(SPLIT_SETTING) == "4k"


@pytest.mark.parametrize("query", RANKING_QUERIES)
def test_ranking_partitions_scale_with_input_size(
    spark, large_export, monkeypatch, query
):
    partition_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        ranking_pattern = r"hashpartitioning\(\w+#\d+, order_id#.*, (\d+)\)"
        partition_counts.extend(
            map(int, re.findall(ranking_pattern, get_physical_plan(writer._df)))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    query(spark, large_export)
    assert min(partition_counts) >= 10


@pytest.mark.parametrize(("before", "after"), [(3, 14), (50, 50)])
def test_table_read_increases_but_never_decreases_shuffle_partitions(
    spark, tmp_path, before, after
):
    spark.conf.set(SHUFFLE_SETTING, before)
    warehouse = Warehouse(spark, str(tmp_path))
    with override_conf(spark, "spark.smeltery.scanBytes", 2**20):
        warehouse.replace("numbers", make_random_df(spark, files=1))
    warehouse.read("numbers")
    assert spark.conf.get(SHUFFLE_SETTING) == str(after)


def test_order_status_transitions_spreads_orders_across_tasks(
    spark, large_export, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    max_row_counts = []
    original_with_column = dataframe_cls.withColumn

    def spy_with_column(df, name, column):
        result_df = original_with_column(df, name, column)
        if name == "before":
            max_row_counts.append(
                get_max_partition_row_count(result_df.filter("before IS NULL"))
            )
        return result_df

    monkeypatch.setattr(dataframe_cls, "withColumn", spy_with_column)
    cleaning.order_status_transitions(spark, large_export)
    assert max(max_row_counts) <= ORDER_COUNT / 8


def test_existing_and_new_bronze_orders_are_written_without_sort(
    spark, tmp_path, write_plans
):
    ingestion.ingest_orders_new_columns(spark, write_edge_case_export(tmp_path))
    bronze_order_plans = [plan for plan in write_plans if "order_id#" in plan]
    assert list(map(has_sort_before_write, bronze_order_plans)) == [False, False]


def test_preserves_max_concurrent_file_writers_set_by_caller(
    spark, warehouse, write_plans
):
    spark.conf.set(OPEN_FILES_SETTING, 0)
    warehouse.replace("numbers", spark.range(3))
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"
