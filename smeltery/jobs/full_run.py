"""Run the end-to-end pipeline from landing through bronze, silver and gold, logging every step."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from smeltery.concurrency import run_concurrently
from smeltery.functions.dates import as_utc
from smeltery.jobs import bronze, catch_up, gold, logs
from smeltery.jobs.run import RowCounts, RunPolicy, Run
from smeltery.jobs.silver import rebuild_silver
from smeltery.plans.entities import ENTITIES
from smeltery.sources.warehouse import Warehouse
from smeltery.tables import BRONZE_STEPS, STEP_NAMES

Step = Callable[[Run], RowCounts]

STEPS: dict[str, Step] = {
    "bronze_customers": bronze.ingest_customers,
    "bronze_orders": bronze.ingest_orders,
    "bronze_products": bronze.ingest_products,
    **{entity.silver: partial(rebuild_silver, entity=entity) for entity in ENTITIES},
    "gold_dim_date": gold.build_dim_date,
    "gold_dim_customer": gold.merge_dim_customer,
    "gold_dim_product": gold.merge_dim_product,
    "gold_fact_orders": gold.merge_fact_orders,
}
INCREMENTAL_STEPS: dict[str, Step] = {
    **STEPS,
    "bronze_customers": catch_up.ingest_new_customers,
    "bronze_orders": catch_up.ingest_new_orders,
    **{
        entity.silver: partial(catch_up.clean_new_rows, entity=entity)
        for entity in ENTITIES
    },
    "gold_dim_date": catch_up.extend_calendar,
    "gold_dim_customer": catch_up.merge_new_customers,
    "gold_dim_product": catch_up.merge_new_products,
    "gold_fact_orders": catch_up.merge_new_facts,
}

# The three sources are independent between the bronze loads and the fact merge. Their branches
# run concurrently, so that the small dimensions do not leave the cluster idle.
PARALLEL_BRANCHES = (
    ("silver_orders", "gold_dim_date"),
    ("silver_customers", "gold_dim_customer"),
    ("silver_products", "gold_dim_product"),
)

# Called with a step's name and "written" once its tables are committed, then with "logged".
ProgressCallback = Callable[[str, str], None]


class _LoadCancelled(BaseException):
    """Cancels a load after another fails. Nothing was committed, so it is not logged as failed."""


def _noop_progress(step_name: str, event: str) -> None:
    """Default `ProgressCallback` that ignores all events."""


def run_warehouse(
    spark: SparkSession,
    landing: str,
    location: str,
    run_id: str | None = None,
    as_of: datetime | None = None,
    policy: RunPolicy = RunPolicy(),
    on_progress: ProgressCallback = _noop_progress,
) -> Run:
    """Load the `landing` folder into the new or existing warehouse at `location`.

    Passing the id of an interrupted run resumes it, skipping the steps logged as SUCCESS.
    A step that committed its rows but was not logged does not write duplicates. Errors are
    logged for both the step and the run, then re-raised. `as_of` defaults to the time at which
    the run first started.
    """
    warehouse = Warehouse(spark, location)
    with logs.logged_run(warehouse, run_id) as started_run:
        run = Run(
            warehouse,
            started_run.run_id,
            as_utc(as_of or started_run.as_of),
            landing,
            policy,
        )
        run_steps(
            run,
            set(STEP_NAMES) - logs.get_completed_steps(warehouse, run.run_id),
            on_progress,
        )
    return run


def run_steps(
    run: Run,
    step_names: Collection[str],
    on_progress: ProgressCallback = _noop_progress,
) -> None:
    """Run and log the named steps in pipeline order.

    Bronze loads read and stage their files concurrently, but commit and log sequentially.
    A failed load therefore leaves the tables as if the later loads had never started.
    """
    if unknown := set(step_names).difference(STEP_NAMES):
        raise ValueError(f"there is no step {', '.join(sorted(unknown))}")
    steps = INCREMENTAL_STEPS if run.policy.changes_only else STEPS

    def execute_step(name: str, run: Run) -> RowCounts:
        try:
            counts = steps[name](run)
        finally:
            run.await_turn()
        on_progress(name, "written")
        return counts

    def run_branch(run: Run, *names: str) -> None:
        try:
            for name in names:
                if name in step_names and not stop_event.is_set():
                    logs.run_logged_step(run, name, partial(execute_step, name))
                    on_progress(name, "logged")
        except BaseException:
            stop_event.set()
            raise

    def await_loads(*names: str) -> None:
        for name in names:
            done_events[name].wait()
        if stop_event.is_set():
            raise _LoadCancelled

    def run_load(name: str) -> None:
        predecessors = BRONZE_STEPS[: BRONZE_STEPS.index(name)]
        try:
            with suppress(_LoadCancelled):
                run_branch(
                    replace(run, await_turn=partial(await_loads, *predecessors)), name
                )
        finally:
            done_events[name].set()

    # Once one branch fails, the others start no further steps.
    stop_event = threading.Event()
    done_events = {name: threading.Event() for name in BRONZE_STEPS}
    load_jobs = [partial(run_load, name) for name in BRONZE_STEPS]
    # Copy in attached bronze tables while their source files are still being validated.
    copy_jobs = [
        partial(run.warehouse.copy_in, name)
        for name in BRONZE_STEPS
        if name in step_names
    ]
    run_concurrently(run.warehouse.spark, [*load_jobs, *copy_jobs])
    run_concurrently(
        run.warehouse.spark,
        [partial(run_branch, run, *branch) for branch in PARALLEL_BRANCHES],
    )
    run_branch(run, "gold_fact_orders")
