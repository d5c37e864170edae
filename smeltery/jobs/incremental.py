"""Incrementally load the source rows that changed since the last watermark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from smeltery.functions.dates import timestamp_literal
from smeltery.jobs.logs import set_watermark, get_watermark
from smeltery.jobs.run import Run
from smeltery.plans.watermarks import Watermark
from smeltery.sources.warehouse import CheckCallback


@dataclass(frozen=True)
class IncrementalSource:
    """A source that appends rows to `table` when `changed_at` is strictly after its watermark.

    By default, timestamps are trusted: rows with a null timestamp never load, and a single future
    timestamp causes all real updates until then to be skipped. A `guarded` source loads rows with
    null or future timestamps on every run and excludes them from the watermark.

    Spark cannot skip Parquet data using a TIMESTAMP_NTZ filter. If the source also has the change
    date as a partition or date column, set `changed_on` to that column to prune earlier dates.
    """

    name: str
    table: str
    changed_at: str
    guarded: bool = False
    changed_on: str | None = None

    def load(self, run: Run, df: DataFrame, *checks: CheckCallback) -> int:
        """Append the changed rows, then advance the watermark. Returns the appended row count.

        A crash between the two loses no data. Resuming the same run does not append again; a new
        run appends the rows a second time, and silver deduplicates them.
        """
        watermark = get_watermark(run.warehouse, self.name)
        appended = self.append_changes(run, df, watermark, *checks)
        if appended:
            self.advance_mark(run, watermark)
        return appended

    def append_changes(
        self, run: Run, df: DataFrame, watermark: Watermark, *checks: CheckCallback
    ) -> int:
        """Append rows newer than `watermark`, with run lineage, unless one of `checks` raises."""
        is_changed = col(self.changed_at) > timestamp_literal(watermark.value)
        if self.guarded:
            is_changed |= isnull(self.changed_at)
        if self.changed_on is not None:
            is_changed &= (col(self.changed_on) >= watermark.value.date()) | isnull(
                self.changed_on
            )
        changes = run.with_lineage(df.filter(is_changed))
        return run.warehouse.append(self.table, changes, run.run_id, *checks)

    def advance_mark(self, run: Run, previous: Watermark) -> None:
        """Advance the watermark to the latest change timestamp among the rows this run loaded."""
        loaded = run.warehouse.read(self.table, run.run_id)
        if self.guarded:
            loaded = loaded.filter(col(self.changed_at) <= timestamp_literal(run.as_of))
        (max_changed_at,) = loaded.agg(F.max(self.changed_at)).first()
        if max_changed_at is not None and max_changed_at > previous.value:
            set_watermark(run, self.name, max_changed_at, previous)
