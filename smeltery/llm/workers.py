"""Run this package's Arrow functions on executors that do not have it installed."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from smeltery.filesystem import FileSystem
from smeltery.scratch import get_shared_dir

Batches = Iterator[pa.RecordBatch]

_LIBRARY_DIR = Path(__file__).resolve().parent.parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source files to the executors, once per application.

    Skipped if the library was imported from an archive, as `--py-files` has already shipped it.
    """
    if spark.sparkContext in _shipped_contexts or not _LIBRARY_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in _LIBRARY_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_LIBRARY_DIR.parent))
    shared_dir = get_shared_dir(spark)
    filesystem = FileSystem(spark, shared_dir)
    app_dir = filesystem.application_folder(shared_dir)
    zip_path = f"{app_dir}/{app_dir.rpartition('/')[2]}.zip"
    filesystem.publish(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused buffers to the OS. Arrow otherwise retains them for the worker's lifetime."""
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: StructType | str, *args: object
) -> DataFrame:
    """Call `func(batches, *args)` on each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches, *args)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str, *args: object
) -> Callable[..., Column]:
    """Wrap `func(*arrays, *args)` as an Arrow UDF."""
    ship_library(spark)
    return arrow_udf(lambda *arrays: func(*arrays, *args), return_type)
