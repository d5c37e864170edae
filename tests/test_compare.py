"""Tests for comparing table snapshots."""

from __future__ import annotations

import pytest

from smeltery.operators.compare import count_rows_per_snapshot
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize("key", [None, "id"])
def test_counts_rows_per_snapshot_with_null_safe_equality(spark, key):
    before_df = spark.createDataFrame(
        [("a", None), ("a", None), (None, 1)], "id string, `n.o` int"
    )
    after_df = spark.createDataFrame(
        [("a", None), ("a", 2), (None, 1)], before_df.schema
    )
    counts_df = count_rows_per_snapshot([before_df, after_df], key)
    assert collect_sorted_rows(counts_df) == [
        (None, 1, 1, 1),
        ("a", None, 2, 1),
        ("a", 2, 0, 1),
    ]
