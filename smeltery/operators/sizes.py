"""DataFrame size estimates from plan statistics, and partition sizing."""

from __future__ import annotations

import re
import threading
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.types import StructType

BYTES_PER_TASK = 32 * 1024 * 1024

# Spark config key and default for the maximum file bytes scanned per task.
SCAN_BYTES_SETTING = "spark.smeltery.scanBytes"
DEFAULT_SCAN_BYTES = 16 * 1024 * 1024

# Spark config key and default for how many partitions a task writes before falling back to a sort.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_OPEN_FILES = 8

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Tables are opened concurrently, and a smaller one must not overwrite a larger one's setting.
_shuffle_partitions_lock = threading.Lock()


def estimate_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`, which Spark derives from input files."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a frame's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_bytes(table) <= threshold


def estimate_task_count(rows: DataFrame) -> int:
    """Return a task count targeting `BYTES_PER_TASK` each, with at least one task per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, estimate_bytes(rows) // BYTES_PER_TASK)


def limit_scan_partition_bytes(spark: SparkSession) -> None:
    """Lower the session's `spark.sql.files.maxPartitionBytes` to `spark.smeltery.scanBytes`.

    A task that ranks rows, or writes them to partitions, sorts all that it reads, and raw rows take
    over twenty times their Parquet bytes in memory. So larger tables must get more tasks, not
    larger ones. The limit stays in force, because Spark splits files only when a frame is used.
    """
    limit = _get_scan_bytes(spark)
    if limit < spark._jconf.filesMaxPartitionBytes():
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(limit))


def repartition_large_row_groups(
    rows: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Repartition `rows` if the input files cannot be split within the scan limit.

    A Parquet row group cannot be split across tasks, and other writers produce row groups far above
    the limit. Rows are hashed by input partition ID and `columns`, so `columns` should have high
    cardinality. No shuffle is added if the splits are already small enough.
    """
    limit = _get_scan_bytes(rows.sparkSession)
    # A task reads each row group whose midpoint is in its split, so even small ones can overshoot.
    max_split_bytes = limit * 3 // 2
    if estimate_bytes(rows) <= max_split_bytes or not (
        paths := _get_parquet_paths(rows)
    ):
        return rows
    # Non-Parquet files are skipped for this size check only. `rows` still reads every file.
    reader = rows.sparkSession.read.schema(StructType()).option(
        "ignoreCorruptFiles", True
    )
    files = reader.parquet(*paths)
    if not _has_split_over(files, max_split_bytes):
        return rows
    return rows.repartition(
        estimate_bytes(files) // limit + 1, spark_partition_id(), *columns
    )


def scale_shuffle_partitions(table: DataFrame) -> DataFrame:
    """Scale the session's shuffle partitions for a newly read `table` and return it unchanged.

    With a fixed partition count, the data each task sorts after a shuffle would grow with the
    table. `spark.sql.shuffle.partitions` is therefore raised to one per `spark.smeltery.scanBytes`
    of input and is not restored. Adaptive query execution (AQE) coalesces any small partitions.
    """
    spark = table.sparkSession
    required_partitions = estimate_bytes(table) // _get_scan_bytes(spark)
    with _shuffle_partitions_lock:
        if required_partitions > get_shuffle_partitions(spark):
            spark.conf.set(_SHUFFLE_PARTITIONS, str(required_partitions))
    return table


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input file bytes that the session's shuffle partitions are sized for."""
    return get_shuffle_partitions(spark) * _get_scan_bytes(spark)


def get_parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return write options that keep row groups, which cannot be split, within the scan limit."""
    return {
        "compression": "zstd",
        "parquet.block.size": str(_get_scan_bytes(spark) // 2),
    }


def create_partitioned_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Create a writer partitioned by `columns` that uses concurrent output file writers.

    By default, Spark buffers and sorts all of a task's rows, even if they share one partition. With
    concurrent writers, it only sorts the rows remaining once all writers are in use. The setting
    persists in the session, and a value already set by the caller is preserved.
    """
    spark = rows.sparkSession
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, str(DEFAULT_OPEN_FILES))
    return rows.write.options(**get_parquet_options(spark)).partitionBy(*columns)


def _get_parquet_paths(rows: DataFrame) -> list[str]:
    """Return the paths of input files that may be Parquet, with glob characters escaped.

    Hive and Trino write files without an extension, so only CSV and JSON landing files are skipped.
    """
    paths = (
        unquote(uri) for uri in rows.inputFiles() if not uri.endswith((".csv", ".json"))
    )
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _has_split_over(files: DataFrame, max_bytes: int) -> bool:
    """Return whether any split exceeds `max_bytes`, estimated by row share. Reads only metadata."""
    large_files = files.filter(col("_metadata.file_size") > max_bytes).select(
        "_metadata.*"
    )
    splits = large_files.groupBy("file_path", "file_size", "file_block_start").count()
    shares = splits.groupBy("file_path", "file_size").agg(
        expr("max(count) / sum(count) AS most")
    )
    return not shares.filter(col("most") * col("file_size") > max_bytes).isEmpty()


def _get_scan_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SCAN_BYTES_SETTING, str(DEFAULT_SCAN_BYTES)))
