"""Tests comparing generic operators with plain Python on nulls, duplicates and a hot key."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from smeltery.operators import joins, merge
from smeltery.operators.components import connected_components
from smeltery.operators.dedup import deduplicate_by_key
from smeltery.operators.schemas import (
    SchemaDriftError,
    require_nested_fields,
    merge_schemas,
)
from smeltery.operators.sequences import collapse_into_periods, with_previous
from smeltery.tables import TEXT, TIMESTAMP, build_schema
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.sessions import override_broadcast_threshold, override_conf


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key"
    return spark.range(0, 900, numPartitions=6).selectExpr("id", key_expr)


@pytest.fixture
def even_keys(spark):
    return spark.range(0, 60, 2).selectExpr("id AS key", "id * 10 AS value")


def test_deduplicate_keeps_max_row_with_nulls_lowest_and_code_point_ordering(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "Ａ"),
        ("a", 2, "\U0001f600"),
        ("b", None, None),
    ]
    df = spark.createDataFrame(rows * 2, "key string, load int, text string")
    deduplicated_df = deduplicate_by_key(df, ["key"], ["load", "text"])
    assert collect_sorted_rows(deduplicated_df) == [
        ("a", 2, "\U0001f600"),
        ("b", None, None),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, even_keys, how):
    hot_keys_df = joins.find_hot_keys(skewed, "key", rows_per_slice=50)
    joined_df = joins.salted_join(skewed, even_keys, "key", how, hot_keys_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(even_keys, "key", how), *joined_df.columns
    )


def test_salted_join_spreads_only_hot_keys_across_partitions(spark, skewed, even_keys):
    hot_keys_df = joins.find_hot_keys(skewed, "key", rows_per_slice=50)
    with override_broadcast_threshold(spark, -1), override_conf(
        spark, "spark.sql.adaptive.enabled", False
    ):
        joined_df = joins.salted_join(skewed, even_keys, "key", "inner", hot_keys_df)
        key_partition_pairs = set(
            collect_sorted_rows(joined_df.select("key", spark_partition_id()))
        )
    partitions_per_key = Counter(key for key, _ in key_partition_pairs)
    assert partitions_per_key.pop(0) > 1 and set(partitions_per_key.values()) == {1}


def test_hot_keys_get_salt_buckets_proportional_to_row_count(skewed):
    assert collect_sorted_rows(
        joins.find_hot_keys(skewed, "key", rows_per_slice=50)
    ) == [(None, 2), (0, 7)]


def test_lookup_broadcasts_only_tables_within_threshold(spark, skewed, even_keys):
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup(skewed, even_keys, "key")
    )
    with override_broadcast_threshold(spark, 10):
        plan = get_physical_plan(joins.lookup(skewed, even_keys, "key"))
    assert "SortMergeJoin" in plan and "_salt" in plan


def test_lookup_broadcasts_small_table_despite_large_size_estimate(spark, skewed):
    small_df = spark.range(5_000_000).filter("id % 1000000 = 0").toDF("key")
    matched_df = joins.lookup(skewed, small_df, "key", "left_semi")
    assert "SortMergeJoin" not in get_physical_plan(matched_df)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        skewed.filter("key = 0")
    )


@pytest.mark.parametrize("known_count", [100, 3_000_000])
def test_unmatched_keys_are_flagged_without_shuffling_input(spark, skewed, known_count):
    known_keys_df = spark.range(known_count).selectExpr("id div 2 * 2 AS key")
    flagged_df = joins.flag_unmatched_keys(
        skewed, known_keys_df, "key", "unknown", keys_like=skewed
    )
    assert re.findall(r"(\w+Join) LeftOuter", get_physical_plan(flagged_df)) == [
        "BroadcastHashJoin"
    ]
    assert collect_sorted_rows(flagged_df) == [
        (n, key, key is None or key % 2 == 1) for n, key in collect_sorted_rows(skewed)
    ]


@pytest.mark.parametrize("stored_count", [5, 1_000])
def test_merge_ranks_incoming_rows_only_against_matching_keys(spark, stored_count):
    existing_df = spark.range(stored_count).selectExpr("id", "5L AS rank")
    incoming_df = spark.range(-1, 3).selectExpr("id", "id * 4 AS rank")
    merged_df = merge.merge_ranked(
        existing_df,
        incoming_df,
        col("id"),
        lambda df: deduplicate_by_key(df, ["id"], ["rank"]),
    )
    assert ("LeftAnti" in get_physical_plan(merged_df)) == (stored_count == 1_000)
    assert collect_sorted_rows(merged_df) == [
        (-1, -4),
        *((n, 8 if n == 2 else 5) for n in range(stored_count)),
    ]


def test_require_unique_reports_duplicate_keys(skewed):
    merge.require_unique(skewed, "id")
    with pytest.raises(merge.DuplicateKeyError, match="key, such as None, 0, 1"):
        merge.require_unique(skewed, "key")


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = spark.createDataFrame([(1, 2), (5, 3), (None, 4)], "a int, b int")
    swapped_df = merge.update_where(df, expr("a < b"), {"a": col("b"), "b": col("a")})
    assert collect_sorted_rows(swapped_df) == [(None, 4), (2, 1), (5, 3)]


def test_merge_schemas_adds_nested_fields_and_rejects_type_changes():
    existing_schema = build_schema(id=TEXT, address=build_schema(city=TEXT))
    incoming_schema = build_schema(note=TEXT, address=build_schema(zip=TEXT))
    expected_schema = build_schema(
        id=TEXT, address=build_schema(city=TEXT, zip=TEXT), note=TEXT
    )
    assert merge_schemas(existing_schema, incoming_schema) == expected_schema
    with pytest.raises(SchemaDriftError, match="id is stored as string"):
        merge_schemas(existing_schema, build_schema(id=TIMESTAMP))


@pytest.mark.parametrize("address", ["struct('Ulm' AS city)", "'Ulm'"])
def test_require_nested_fields_reports_missing_field(spark, address):
    df = spark.sql(f"SELECT {address} AS address")
    with pytest.raises(SchemaDriftError, match="address lacks .*country"):
        require_nested_fields(df, "address", ["city", "country"])


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(1).sample(range(100), 100)
    star_edges = [(1_500, leaf) for leaf in range(1_000, 2_000)]
    edges = [
        *pairwise(path_nodes),
        *star_edges,
        *star_edges,
        (201, 202),
        (202, 203),
        (203, 201),
        (300, 300),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected_groups = (range(100), range(201, 204), range(1_000, 2_000))
    assert collect_sorted_rows(components_df) == [
        (node, group[0]) for group in expected_groups for node in group
    ]


@pytest.fixture
def readings() -> list[tuple]:
    """Return sorted (key, timestamp, value) rows, with several in most hours and none in some."""
    rng, start = Random(1), datetime(2024, 3, 10)
    return [
        (key, start + timedelta(minutes=minute), rng.choice([1, 1, 1, 1, 2, None]))
        for key, count in (("few", 3), ("hot", 150), ("one", 1))
        for minute in sorted(rng.sample(range(2_000), count))
    ]


def test_with_previous_finds_rows_across_hour_boundaries(spark, readings):
    df = spark.createDataFrame(readings, "key string, at timestamp_ntz, value int")
    expected = [
        (*row[:2], previous_row[1] if previous_row[0] == row[0] else None)
        for previous_row, row in pairwise([(None,), *readings])
    ]
    lagged_df = with_previous(df, "key", "at", ["at"])
    assert collect_sorted_rows(lagged_df, "key", "at", "previous.at") == expected


@pytest.mark.parametrize("few_per_key", [False, True])
def test_consecutive_equal_values_collapse_into_periods_across_hour_boundaries(
    spark, readings, few_per_key
):
    periods = [
        list(rows) for _, rows in groupby(readings, key=lambda row: (row[0], row[2]))
    ]
    expected = [
        (
            *rows[0],
            next_rows[0][1] if next_rows[0][0] == rows[0][0] else None,
            len(rows),
        )
        for rows, next_rows in pairwise([*periods, [(None,)]])
    ]
    df = spark.createDataFrame(readings, "key string, at timestamp_ntz, value int")
    periods_df = collapse_into_periods(df, "key", "at", ["value"], few_per_key)
    assert (
        collect_sorted_rows(periods_df, "key", "at", "value", "until", "row_count")
        == expected
    )
