"""Tests for Parquet-backed tables: read consistency, crash recovery and file rewrites."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit

from smeltery.filesystem import FileSystem
from smeltery.jobs import maintenance
from smeltery.operators.merge import DuplicateKeyError
from smeltery.queries.runs import SimulatedCrash
from smeltery.sources import table_folder
from smeltery.sources.table_folder import ConcurrentWriteError, TableFolder
from smeltery.sources.warehouse import MissingTableError, Warehouse
from tests.comparison import collect_sorted_rows
from tests.shop import make_order, make_bronze_df

pytestmark = pytest.mark.usefixtures("file_access")


def make_labeled_range(spark, start: int, end: int, label: str = "old"):
    return spark.range(start, end).withColumn("label", lit(label))


def facts(spark, start: int, end: int, label: str = "old"):
    """Build fact rows with ten consecutive IDs per month."""
    date_sk = expr("20240101 + id div 10 * 100")
    return make_labeled_range(spark, start, end, label).withColumn("date_sk", date_sk)


def test_missing_table_raises_error_with_table_name(warehouse):
    with pytest.raises(MissingTableError, match="fact_orders"):
        warehouse.read("fact_orders")


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    warehouse.replace("t", warehouse.read("t").selectExpr("id + 10 AS other"))
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read("t")) == [
        (10,),
        (11,),
        (12,),
    ]


def test_external_readers_see_current_rows_and_all_columns(spark, warehouse):
    warehouse.create("fact_orders", facts(spark, 0, 0).schema)
    warehouse.register("plain")
    location = warehouse.location("fact_orders")
    assert (
        spark.read.parquet(location).count()
        == spark.table("plain.fact_orders").count()
        == 0
    )

    warehouse.append("fact_orders", facts(spark, 9, 11), load="a")
    warehouse.upsert(
        "fact_orders", facts(spark, 10, 11, "new").withColumn("n", lit(1)), "id"
    )
    expected = [(9, "old", 20240101, None, 202401), (10, "new", 20240201, 1, 202402)]
    assert collect_sorted_rows(spark.read.parquet(location)) == expected
    assert collect_sorted_rows(spark.sql("SELECT * FROM plain.fact_orders")) == expected
    labels = duckdb.sql(
        f"SELECT label FROM '{urlparse(location).path}/**/*.parquet' ORDER BY id"
    )
    assert labels.fetchall() == [("old",), ("new",)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with pytest.raises(Exception, match="halfway"):
        warehouse.replace(
            "t", spark.range(9).selectExpr("IF(id < 8, id, raise_error('halfway'))")
        )
    assert collect_sorted_rows(warehouse.read("t")) == [(0,), (1,)]


def test_commit_is_atomic_on_crash_at_any_rename(spark, warehouse, monkeypatch):
    original_move, outcomes = FileSystem.move, []
    warehouse.replace("fact_orders", facts(spark, 5, 15, "0"))
    for max_moves in count(1):
        rows_before, move_counter = collect_sorted_rows(
            warehouse.read("fact_orders")
        ), count(1)
        df = facts(spark, 5, 15).withColumnRenamed("label", f"label_{max_moves}")
        df = df.withColumn("attempt", lit(max_moves))

        def move_or_crash(fs, source, target):
            if next(move_counter) > max_moves:
                raise SimulatedCrash
            original_move(fs, source, target)

        try:
            with monkeypatch.context() as patch:
                patch.setattr(FileSystem, "move", move_or_crash)
                Warehouse(spark, warehouse.root).replace(
                    "fact_orders", df, load=str(max_moves)
                )
            break
        except SimulatedCrash:
            warehouse = Warehouse(spark, warehouse.root)
            outcomes.append(warehouse.has_load("fact_orders", str(max_moves)))
        assert collect_sorted_rows(warehouse.read("fact_orders")) == (
            collect_sorted_rows(df) if outcomes[-1] else rows_before
        )
    assert outcomes == sorted(outcomes) and not outcomes[0] and outcomes.count(True) > 5


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a loss made up for the test")

    assert (
        warehouse.append(
            "t", spark.range(90).mapInArrow(fail_on_first_attempt, "id long")
        )
        == 90
    )
    assert collect_sorted_rows(warehouse.read("t")) == [(n,) for n in range(90)]


def test_append_evolves_schema_and_is_idempotent_per_load(spark, warehouse):
    warehouse.append("t", spark.range(1), load="a")
    for _ in range(2):
        assert (
            warehouse.append("t", make_labeled_range(spark, 1, 3, "new"), load="_b/: c")
            == 2
        )
    assert collect_sorted_rows(warehouse.read("t")) == [
        (0, None),
        (1, "new"),
        (2, "new"),
    ]
    assert warehouse.loads("t") == {"a", "_b/: c"}


@pytest.mark.parametrize(
    "shrink", [maintenance.deduplicate_bronze, maintenance.compact_small_files]
)
def test_append_stays_idempotent_after_files_are_rewritten(spark, run, shrink):
    loads = {
        load_id: make_order(load_id, day, run_id=load_id)
        for load_id, day in (("a", 1), ("b", 1), ("c", 2))
    }
    for load_id, row in loads.items():
        run.warehouse.append(
            "bronze_orders", make_bronze_df(spark, "orders", row), load_id
        )
    shrink(run)
    assert (
        run.warehouse.append(
            "bronze_orders", make_bronze_df(spark, "orders", loads["b"]), "b"
        )
        == 1
    )
    table_df = run.warehouse.read("bronze_orders")
    load_df = run.warehouse.read("bronze_orders", "b")
    assert (table_df.count(), len(table_df.inputFiles())) == (3, 2)
    assert (collect_sorted_rows(load_df, "order_id"), len(load_df.inputFiles())) == (
        [("b",)],
        1,
    )


def test_append_repartitions_facts_but_not_bronze_loads(spark, warehouse):
    date_exprs = ("timestamp_ntz'2025-01-01' AS ingestion_ts", "20250101 AS date_sk")
    four_partition_df = spark.range(0, 40, 1, 4).selectExpr("id", *date_exprs)
    for table, expected_file_count in (("bronze_orders", 4), ("fact_orders", 1)):
        assert warehouse.append(table, four_partition_df) == 40
        assert len(warehouse.read(table).inputFiles()) == expected_file_count


def test_upsert_replaces_whole_rows_and_rejects_duplicate_keys(spark, warehouse):
    warehouse.upsert("t", make_labeled_range(spark, 0, 2), "id")
    warehouse.upsert(
        "t", spark.range(1, 3).withColumn("label", lit(None).cast("string")), "id"
    )
    with pytest.raises(DuplicateKeyError):
        warehouse.upsert(
            "t",
            make_labeled_range(spark, 0, 9).union(make_labeled_range(spark, 8, 9)),
            "id",
        )
    assert collect_sorted_rows(warehouse.read("t")) == [
        (0, "old"),
        (1, None),
        (2, None),
    ]


def test_upsert_rewrites_only_affected_month_partitions(spark, warehouse):
    warehouse.replace("fact_orders", facts(spark, 0, 40))
    files_before = warehouse.read("fact_orders").inputFiles()
    updates_df = facts(spark, 5, 6, "new").union(facts(spark, 35, 42, "new"))
    warehouse.upsert("fact_orders", updates_df, "id")

    unchanged_files = set(files_before).intersection(
        warehouse.read("fact_orders").inputFiles()
    )
    assert collect_sorted_rows(spark.read.parquet(*unchanged_files), "id") == [
        (n,) for n in range(10, 30)
    ]
    expected = [(n, "new" if n == 5 or n >= 35 else "old") for n in range(42)]
    assert collect_sorted_rows(warehouse.read("fact_orders"), "id", "label") == expected


def test_rewrite_from_stale_snapshot_is_rejected(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    stale_snapshot = warehouse.select("t")
    Warehouse(spark, warehouse.root).append("t", spark.range(7, 8))
    with pytest.raises(ConcurrentWriteError):
        warehouse.rewrite(stale_snapshot, stale_snapshot.rows.filter("id > 0"))
    assert collect_sorted_rows(warehouse.read("t")) == [(0,), (1,), (7,)]


def test_second_writer_fails_while_table_is_locked(spark, warehouse, monkeypatch):
    monkeypatch.setattr(table_folder, "PATIENCE_SECONDS", 0)
    first_writer = TableFolder(FileSystem(spark, warehouse.root), warehouse.root, "t")
    with first_writer.claimed(), pytest.raises(
        ConcurrentWriteError, match="another job is changing t"
    ):
        warehouse.append("t", spark.range(1))


def test_concurrent_appends_are_all_committed(spark, warehouse):
    def append(n: int) -> int:
        return Warehouse(spark, warehouse.root).append(
            "t", spark.range(n, n + 1, 1, 1), str(n)
        )

    with ThreadPoolExecutor(4) as pool:
        assert sum(pool.map(append, range(40))) == 40
    assert collect_sorted_rows(warehouse.read("t")) == [(n,) for n in range(40)]


def test_append_and_clear_preserve_attached_files(spark, warehouse, tmp_path):
    make_labeled_range(spark, 0, 3).write.parquet(str(tmp_path / "given"))
    for table in ("appended", "cleared"):
        warehouse.attach(table, str(tmp_path / "given"))
    warehouse.append("appended", make_labeled_range(spark, 3, 4))
    warehouse.clear("cleared")
    assert (warehouse.count("appended"), warehouse.count("cleared")) == (4, 0)
    assert warehouse.read("cleared").columns == ["id", "label"]
    assert spark.read.parquet(str(tmp_path / "given")).count() == 3


def test_replaced_files_are_deleted_only_by_their_writer(spark, warehouse, tmp_path):
    for n in range(2):
        warehouse.replace("t", spark.range(n, n + 1))
    assert warehouse.replaced_files("t") == []

    copy_dir = shutil.copytree(urlparse(warehouse.root).path, tmp_path / "a copy")
    warehouse_copy = Warehouse(spark, str(copy_dir))
    warehouse_copy.update("t", lambda df: df.selectExpr("id + 1 AS id"))
    assert (
        collect_sorted_rows(warehouse.read("t")),
        collect_sorted_rows(warehouse_copy.read("t")),
    ) == ([(1,)], [(2,)])
    assert collect_sorted_rows(
        spark.read.parquet(*warehouse_copy.replaced_files("t"))
    ) == [(1,)]
