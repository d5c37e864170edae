"""Reports on the run and step logs, which grow by a few rows per run regardless of data volume."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    lit,
    percentile,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from smeltery.functions.dates import seconds_between, timestamp_literal
from smeltery.operators.merge import update_where
from smeltery.tables import FAILED, RUNNING, STEP_NAMES, SUCCESS

BASELINE_RUNS = 5
ALERT_FACTOR = 2


def _succeeded() -> Column:
    return col("status") == SUCCESS


def _duration() -> Column:
    return seconds_between(col("started_at"), col("completed_at"))


def summarize_runs(run_log: DataFrame, step_log: DataFrame) -> DataFrame:
    """Summarize each run's status, duration, error and row counts. Retried steps count once."""
    attempt = struct(
        "completed_at", "row_count_in", "row_count_out", "quarantined_count"
    )
    steps = step_log.groupBy("run_id", "step_name").agg(
        F.max(when(_succeeded(), attempt)).alias("done"),
        count_if(~_succeeded()).alias("failures"),
    )
    totals = steps.groupBy("run_id").agg(
        count("done").alias("steps_done"),
        F.sum("failures").alias("failed_attempts"),
        F.sum("done.row_count_in").alias("rows_in"),
        F.sum("done.row_count_out").alias("rows_out"),
        F.sum("done.quarantined_count").alias("quarantined"),
    )
    return run_log.join(totals, "run_id", "left").select(
        "run_id",
        "started_at",
        "status",
        "error_message",
        _duration().alias("duration_seconds"),
        *(coalesce(name, lit(0)).alias(name) for name in totals.columns[1:]),
    )


def compute_step_statistics(step_log: DataFrame) -> DataFrame:
    """Compute failures per step, plus duration, throughput and quarantine rate on success."""
    seconds = when(_succeeded(), _duration())
    rows_in = F.sum(when(_succeeded(), col("row_count_in")))
    rows_quarantined = F.sum(when(_succeeded(), col("quarantined_count")))
    percentiles = percentile(seconds, [0.5, 0.95])
    return step_log.groupBy("step_name").agg(
        count("*").alias("attempts"),
        count_if(~_succeeded()).alias("failures"),
        percentiles[0].alias("median_seconds"),
        percentiles[1].alias("p95_seconds"),
        try_divide(rows_in, F.sum(seconds)).alias("rows_per_second"),
        try_divide(rows_quarantined, rows_in).alias("quarantined_share"),
    )


def find_resume_points(run_log: DataFrame, step_log: DataFrame) -> DataFrame:
    """Return each unsuccessful run's first incomplete step and whether a later run succeeded."""
    completed_by_run = (
        step_log.filter(_succeeded() & col("step_name").isin(*STEP_NAMES))
        .groupBy("run_id")
        .agg(collect_set("step_name").alias("done"))
    )
    last_success = run_log.filter(_succeeded()).agg(F.max("started_at")).scalar()
    completed_steps = coalesce("done", array().cast("array<string>"))
    return (
        run_log.filter(~_succeeded())
        .join(completed_by_run, "run_id", "left")
        .select(
            "run_id",
            "status",
            "started_at",
            size(completed_steps).cast("bigint").alias("steps_done"),
            get(array_except(lit(list(STEP_NAMES)), completed_steps), 0).alias(
                "resume_at"
            ),
            coalesce(col("started_at") < last_success, lit(False)).alias("superseded"),
        )
    )


def detect_volume_anomalies(step_log: DataFrame) -> DataFrame:
    """Find successful steps whose input is under half or over twice their prior five-run median."""
    successful_steps = (
        step_log.filter(_succeeded())
        .groupBy("run_id", "step_name")
        .agg(F.max(struct("completed_at", "row_count_in")).alias("last"))
        .select("run_id", "step_name", "last.*")
    )
    step_window = Window.partitionBy("step_name").orderBy("completed_at", "run_id")
    recent_counts = collect_list("row_count_in").over(
        step_window.rowsBetween(-BASELINE_RUNS, -1)
    )
    volume = col("row_count_in")
    baseline = col("baseline")
    alert = when(volume < baseline / ALERT_FACTOR, "drop").when(
        volume / ALERT_FACTOR > baseline, "jump"
    )
    return (
        successful_steps.withColumn("recent", sort_array(recent_counts))
        .filter(size("recent") == BASELINE_RUNS)
        .withColumn("baseline", get("recent", BASELINE_RUNS // 2))
        .withColumn("alert", alert)
        .filter("alert IS NOT NULL")
        .drop("recent")
    )


def with_stale_runs_closed(
    run_log: DataFrame, step_log: DataFrame, started_before: datetime
) -> DataFrame:
    """Return the run log with stale RUNNING runs marked FAILED as of their last activity."""
    last_steps = step_log.groupBy("run_id").agg(
        F.max("completed_at").alias("last_step_at")
    )
    is_stale = col("started_at") < timestamp_literal(started_before)
    updated_log = update_where(
        run_log.join(last_steps, "run_id", "left"),
        (col("status") == RUNNING) & is_stale,
        {
            "status": lit(FAILED),
            "error_message": lit("abandoned"),
            "completed_at": coalesce("last_step_at", "started_at"),
        },
    )
    return updated_log.select(run_log.columns)
