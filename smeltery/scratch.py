"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written table survives the loss of any executor, cuts the lineage, and tells the optimizer its
true size.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from smeltery.filesystem import FileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in this block on exit, not at application shutdown."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def create_scratch_dir(spark: SparkSession, parent: str | None = None) -> str:
    """Create an empty directory under `parent`, which defaults to the shared directory."""
    parent = parent or get_shared_dir(spark)
    scope = _scope.get()
    fs = FileSystem(spark, parent)
    if scope is None:
        return fs.application_folder(parent)
    return scope.enter_context(fs.temporary_folder(parent))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
