"""Tests for SCD Type 2 dimensions: merges, replays and point-in-time joins."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest

from smeltery.jobs.recovery import replay_dim_customer
from smeltery.operators import scd2
from smeltery.operators.point_in_time import join_version_as_of
from smeltery.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.shop import NOW, make_customer, load_time, make_bronze_df

SCD2_SPEC = scd2.Scd2Spec("id", tracked=("city", "tier"), carried=("note",))
SOURCE_SCHEMA = "id string, city string, tier string, note string"
DIMENSION_SCHEMA = f"{SOURCE_SCHEMA}, effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean"
EARLY = datetime(2024, 1, 1)
LATER = datetime(2024, 6, 1)

DIMENSION_ROWS = [
    ("closed", "Ulm", "gold", "", EARLY, LATER, False),
    ("doubled", "Pau", "gold", "", EARLY, None, True),
    ("doubled", "Ulm", "gold", "", LATER, None, True),
    ("gone", "Ulm", "gold", "", EARLY, None, True),
    ("moved", "Ulm", "gold", "", EARLY, None, True),
    ("nulled", "Ulm", "gold", "", EARLY, None, True),
    ("same", "Ulm", None, "", EARLY, None, True),
]
SOURCE_ROWS = [
    ("closed", "Ulm", "gold", ""),
    ("doubled", "Ulm", "gold", ""),
    ("moved", "ulm", None, ""),
    ("new", "Ulm", "gold", ""),
    ("nulled", "Ulm", None, ""),
    ("same", "Ulm", None, "an untracked change"),
]


@pytest.fixture
def dimension(spark):
    return spark.createDataFrame(DIMENSION_ROWS, DIMENSION_SCHEMA)


@pytest.fixture
def source(spark):
    return spark.createDataFrame(SOURCE_ROWS, SOURCE_SCHEMA)


def apply_scd2_merge(dimension_df, source_df, effective_ts):
    new_versions_df = materialize(
        scd2.build_new_versions(dimension_df, source_df, SCD2_SPEC, effective_ts)
    )
    return materialize(
        scd2.close_superseded(dimension_df, new_versions_df, SCD2_SPEC).union(
            new_versions_df
        )
    )


def test_detect_changes_classifies_every_change_kind(dimension, source):
    changes_df = scd2.detect_changes(dimension, source, SCD2_SPEC)
    assert collect_sorted_rows(changes_df, "id", "change_kind", "changed_columns") == [
        ("closed", "new", None),
        ("doubled", "changed", "city"),
        ("gone", "absent", None),
        ("moved", "changed", "city,tier"),
        ("new", "new", None),
        ("nulled", "null_only", "tier"),
        ("same", "unchanged", None),
    ]


def test_merge_closes_all_current_rows_of_changed_key_and_inserts_one_version(
    dimension, source
):
    merged_df = apply_scd2_merge(dimension, source, NOW)
    rows = collect_sorted_rows(
        merged_df, "id", "effective_from", "effective_to", "is_current"
    )
    assert [row[0] for row in rows if row[2:] == (NOW, False)] == [
        "doubled",
        "doubled",
        "moved",
    ]
    assert [row[0] for row in rows if row[1] == NOW] == [
        "closed",
        "doubled",
        "moved",
        "new",
    ]
    assert len(rows) == len(DIMENSION_ROWS) + 4
    assert scd2.build_new_versions(
        merged_df, source, SCD2_SPEC, NOW + timedelta(days=1)
    ).isEmpty()


def test_change_to_null_creates_version_when_enabled(dimension, source):
    new_versions_df = scd2.build_new_versions(
        dimension, source, SCD2_SPEC, NOW, null_is_change=True
    )
    assert collect_sorted_rows(new_versions_df, "id") == [
        ("closed",),
        ("doubled",),
        ("moved",),
        ("new",),
        ("nulled",),
    ]


def test_replay_matches_sequential_merges(spark, dimension):
    choose = Random(1).choice
    loads = {
        load_time(load_number): [
            (
                key,
                choose(["Ulm", "Ulm", "Pau"]),
                choose(["gold", "silver", None]),
                str(load_number),
            )
            for key, *_ in SOURCE_ROWS
        ]
        for load_number in range(1, 5)
    }
    expected_df = dimension
    for load_ts, rows in loads.items():
        expected_df = apply_scd2_merge(
            expected_df, spark.createDataFrame(rows, SOURCE_SCHEMA), load_ts
        )

    timestamped_rows = [
        (*row, load_ts) for load_ts, rows in loads.items() for row in rows
    ]
    all_loads_df = spark.createDataFrame(
        timestamped_rows, f"{SOURCE_SCHEMA}, at timestamp_ntz"
    )
    new_versions_df = materialize(
        scd2.replay_versions(dimension, all_loads_df, SCD2_SPEC, "at")
    )
    replayed_df = scd2.close_superseded(dimension, new_versions_df, SCD2_SPEC).union(
        new_versions_df
    )
    assert collect_sorted_rows(replayed_df) == collect_sorted_rows(expected_df)


def test_replay_job_processes_each_load_once(spark, run):
    tiers = ["gold", "silver", "gold", "standard"]
    records = [
        make_customer("C1", load_number, tier=tier)
        for load_number, tier in enumerate(tiers, start=1)
    ]
    for pending_records in (records[:3], records[3:], []):
        run.warehouse.append(
            "bronze_customers", make_bronze_df(spark, "customers", *pending_records)
        )
        replay_dim_customer(run)
    versions = collect_sorted_rows(
        run.warehouse.read("dim_customer"), "effective_from", "tier"
    )
    assert versions == [(record["ingestion_ts"], record["tier"]) for record in records]


def test_as_of_join_selects_latest_effective_version_when_versions_overlap(spark):
    rng, versions = Random(1), []
    for key, version_count in (("hot", 120), ("few", 4), ("one", 1)):
        for hours in rng.sample(range(0, 1_440, 3), version_count):
            start = EARLY + timedelta(hours=hours)
            duration_hours = rng.choice([None, -24, 0, 3, 3, 24, 24, 48, 240])
            end = (
                None
                if duration_hours is None
                else start + timedelta(hours=duration_hours)
            )
            versions.append((key, "Ulm", "gold", "", start, end, end is None))
    midnights = [EARLY + timedelta(days=days) for days in range(-2, 75)]
    lookups = [
        (key, midnight)
        for key in ("few", "hot", "one", "unknown")
        for midnight in midnights
    ]

    def get_latest_effective_from(key: str, as_of: datetime) -> datetime | None:
        effective_starts = [
            v[4]
            for v in versions
            if v[0] == key and v[4] <= as_of < (v[5] or datetime.max)
        ]
        return max(effective_starts, default=None)

    lookup_rows = [
        ("few", None),
        *((key, midnight.date()) for key, midnight in lookups),
    ]
    joined_df = join_version_as_of(
        spark.createDataFrame(lookup_rows, "id string, day date"),
        spark.createDataFrame(versions, DIMENSION_SCHEMA),
        "id",
        "day",
        ["tier"],
    )
    expected = [
        (key, as_of.date(), get_latest_effective_from(key, as_of))
        for key, as_of in lookups
    ]
    assert collect_sorted_rows(joined_df, "id", "day", "version.effective_from") == [
        ("few", None, None),
        *expected,
    ]
