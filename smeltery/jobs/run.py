"""Run context, options and metrics shared by the steps of a pipeline run."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from smeltery.functions.dates import timestamp_literal, utc_now
from smeltery.sources.warehouse import Warehouse


class MissingLandingError(ValueError):
    """Raised when a step or report needs source files but no landing folder is configured."""


def new_run_id() -> str:
    """Generate a unique run ID."""
    return str(uuid.uuid4())


def _noop_wait() -> None:
    """Return immediately. Used for steps with no upstream step to wait for."""


@dataclass(frozen=True)
class RunPolicy:
    """Opt-in settings for error handling, change detection and incremental processing.

    `withhold_incomplete_files`: skip CSV files that are missing a required column and load the
    rest instead of failing the run.
    `guard_update_times`: exclude future update times from the product watermark and load rows
    that have no update time.
    `null_is_change`: create a customer version even when a value only changes to or from null.
    `changes_only`: load only new or modified files, and clean and merge only their rows.
    """

    withhold_incomplete_files: bool = False
    guard_update_times: bool = False
    null_is_change: bool = False
    changes_only: bool = False


@dataclass(frozen=True)
class Run:
    """Pipeline run context. `as_of` timestamps rows and versions and is the future-date cutoff.

    A load may start before the previous one finishes. Before writing, it calls `await_turn`, which
    blocks until all earlier loads have succeeded and aborts the step if any does not.
    """

    warehouse: Warehouse
    run_id: str = field(default_factory=new_run_id)
    as_of: datetime = field(default_factory=utc_now)
    landing: str | None = None
    policy: RunPolicy = RunPolicy()
    await_turn: Callable[[], None] = _noop_wait

    def landing_folder(self, source: str) -> str:
        """Return the landing folder path for a source."""
        if self.landing is None:
            raise MissingLandingError(
                f"reading the {source} files needs a landing folder"
            )
        return f"{self.landing}/{source}"

    def with_lineage(self, df: DataFrame) -> DataFrame:
        """Add this run's `run_id` and `ingestion_ts` lineage columns."""
        return df.withColumns(
            {"run_id": lit(self.run_id), "ingestion_ts": timestamp_literal(self.as_of)}
        )


class RowCounts(NamedTuple):
    """Number of rows read, written and quarantined by a step."""

    row_count_in: int = 0
    row_count_out: int = 0
    quarantined_count: int = 0
