"""Read and write the run, step and watermark logs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql.functions import col, lit

from smeltery.concurrency import run_concurrently
from smeltery.functions.dates import as_utc, timestamp_literal, utc_now
from smeltery.jobs.run import RowCounts, Run, new_run_id
from smeltery.operators.merge import update_where
from smeltery.plans.watermarks import Watermark, get_current_watermark
from smeltery.scratch import scratch_scope
from smeltery.sources.warehouse import Warehouse
from smeltery.tables import FAILED, LOG_TABLES, RUNNING, SUCCESS

logger = logging.getLogger(__name__)

LOG_COMPACTION_THRESHOLD = 30


def create_logs(warehouse: Warehouse) -> None:
    """Create the three log tables with their schemas if they do not exist."""
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.create, *table_spec) for table_spec in LOG_TABLES.items()],
    )


def append_log_entry(warehouse: Warehouse, log_table: str, **values: object) -> None:
    """Append one row to a log. Each entry is a separate file, so logs are compacted periodically."""
    warehouse.append_row(log_table, LOG_TABLES[log_table], values)
    warehouse.compact(log_table, allowed=LOG_COMPACTION_THRESHOLD)


def get_watermark(warehouse: Warehouse, source_name: str) -> Watermark:
    """Return the current watermark for a source."""
    return get_current_watermark(warehouse.read("watermark_log"), source_name)


def set_watermark(
    run: Run, source_name: str, value: datetime, previous: Watermark
) -> None:
    """Record a new watermark that supersedes `previous`."""
    # The last write must win, even if an earlier writer's clock ran ahead.
    written_at = run.as_of
    if previous.written_at is not None:
        written_at = max(written_at, previous.written_at + timedelta(microseconds=1))
    append_log_entry(
        run.warehouse,
        "watermark_log",
        source_name=source_name,
        last_watermark=value.isoformat(sep=" "),
        updated_at=written_at,
    )


def start_run(
    warehouse: Warehouse, run_id: str | None = None, started_at: datetime | None = None
) -> Run:
    """Log a run as RUNNING under `run_id` or a generated id, unless it is already logged.

    The returned run uses the logged start time as `as_of`, so a restart writes the same timestamps.
    """
    run_id = run_id or new_run_id()
    existing = warehouse.read("run_log").filter(col("run_id") == run_id).collect()
    if existing:
        return Run(warehouse, run_id, existing[0].started_at)
    run = Run(warehouse, run_id, as_utc(started_at or utc_now()))
    append_log_entry(
        warehouse, "run_log", run_id=run_id, started_at=run.as_of, status=RUNNING
    )
    return run


def end_run(
    warehouse: Warehouse,
    run_id: str,
    status: str = SUCCESS,
    error_message: str | None = None,
    completed_at: datetime | None = None,
) -> None:
    """Set the completion time, status and error message of a run."""
    updates = {
        "completed_at": timestamp_literal(completed_at or utc_now()),
        "status": lit(status),
        "error_message": lit(error_message),
    }
    warehouse.update(
        "run_log", lambda runs: update_where(runs, col("run_id") == run_id, updates)
    )


@contextmanager
def logged_run(warehouse: Warehouse, run_id: str | None) -> Iterator[Run]:
    """Start a run on entry; on exit, log it as SUCCESS, or as FAILED with the raised error."""
    create_logs(warehouse)
    run = start_run(warehouse, run_id)
    try:
        yield run
    except Exception as error:
        end_run(warehouse, run.run_id, FAILED, str(error))
        raise
    end_run(warehouse, run.run_id)


def get_completed_steps(warehouse: Warehouse, run_id: str) -> set[str]:
    """Return the names of the steps that a run has logged as SUCCESS."""
    succeeded = (col("run_id") == run_id) & (col("status") == SUCCESS)
    steps = warehouse.read("step_log").filter(succeeded).select("step_name")
    return {row.step_name for row in steps.collect()}


def run_logged_step(
    run: Run, step_name: str, step: Callable[[Run], RowCounts]
) -> RowCounts:
    """Run a step and log it as SUCCESS with its row counts, or as FAILED with the raised error."""
    attempt = {"run_id": run.run_id, "step_name": step_name, "started_at": utc_now()}

    def log_attempt(**outcome: object) -> None:
        append_log_entry(
            run.warehouse, "step_log", **attempt, completed_at=utc_now(), **outcome
        )

    logger.info("run %s: %s started", run.run_id, step_name)
    try:
        with scratch_scope():
            counts = step(run)
    except Exception as error:
        log_attempt(**RowCounts()._asdict(), status=FAILED, error_message=str(error))
        raise
    log_attempt(**counts._asdict(), status=SUCCESS)
    logger.info(
        "run %s: %s read %d, wrote %d, quarantined %d", run.run_id, step_name, *counts
    )
    return counts
