"""Tests for the pipeline log tables."""

from __future__ import annotations

from datetime import timedelta

from smeltery.jobs import logs, maintenance
from tests.comparison import list_data_files, collect_sorted_rows
from tests.shop import NOW


def test_start_run_generates_unique_run_ids(run):
    run_ids = sorted((logs.start_run(run.warehouse).run_id,) for _ in range(2))
    assert (
        run_ids[0] != run_ids[1]
        and collect_sorted_rows(run.warehouse.read("run_log"), "run_id") == run_ids
    )


def test_run_is_logged_once_and_end_run_updates_only_its_entry(run):
    message = 'can\'t read "orders";\n-- line two'
    for run_id, hours in (("a", 0), ("b", 1), ("a", 2)):
        logs.start_run(run.warehouse, run_id, NOW + timedelta(hours=hours))
    logs.end_run(run.warehouse, "a", "FAILED", message, NOW + timedelta(minutes=5))
    assert collect_sorted_rows(run.warehouse.read("run_log")) == [
        ("a", NOW, NOW + timedelta(minutes=5), "FAILED", message),
        ("b", NOW + timedelta(hours=1), None, "RUNNING", None),
    ]


def test_only_runs_open_for_over_a_day_are_closed_as_abandoned(run):
    day_ago = NOW - timedelta(days=1)
    logs.start_run(run.warehouse, "alive", day_ago)
    stale_run = logs.start_run(run.warehouse, "dead", day_ago - timedelta(seconds=1))
    for _ in range(2):
        maintenance.close_stale_runs(run)
    assert collect_sorted_rows(run.warehouse.read("run_log").drop("started_at")) == [
        ("alive", None, "RUNNING", None),
        ("dead", stale_run.as_of, "FAILED", "abandoned"),
    ]


def test_log_files_are_compacted_after_threshold(run):
    source_names = [f"source-{n:02}" for n in range(logs.LOG_COMPACTION_THRESHOLD + 3)]
    for name in source_names:
        logs.append_log_entry(
            run.warehouse, "watermark_log", source_name=name, updated_at=NOW
        )
    log_df = run.warehouse.read("watermark_log")
    assert collect_sorted_rows(log_df) == [(name, None, NOW) for name in source_names]
    assert len(list_data_files(log_df)) == 3
