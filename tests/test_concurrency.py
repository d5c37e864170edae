"""Tests for Spark local property isolation and error propagation in concurrent actions."""

from __future__ import annotations

from functools import partial
from threading import Barrier

import pytest

from smeltery.concurrency import run_concurrently


def test_each_action_inherits_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def relabel(label: str) -> tuple[str, str]:
        inherited = sc.getLocalProperty("label")
        sc.setLocalProperty("label", label)
        barrier.wait()
        return inherited, sc.getLocalProperty("label")

    sc.setLocalProperty("label", "caller")
    try:
        results = run_concurrently(
            spark, [partial(relabel, "first"), partial(relabel, "second")]
        )
        assert results == [("caller", "first"), ("caller", "second")]
        assert sc.getLocalProperty("label") == "caller"
    finally:
        sc.setLocalProperty("label", None)


def test_first_error_is_raised_after_all_actions_finish(spark):
    counts = []
    actions = [
        partial(int, "one"),
        lambda: counts.append(spark.range(3).count()),
        {}.popitem,
    ]
    with pytest.raises(ValueError, match="one"):
        run_concurrently(spark, actions)
    assert counts == [3]
