"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently and return their results in input order.

    Waits for all actions to finish. If any fail, raises the first exception in input order.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    # Spark stores a running query's ID and config in local properties, so each thread needs a copy.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
