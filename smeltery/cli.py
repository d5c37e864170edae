"""Load, inspect and repair a layered retail data warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery import catalog
from smeltery.functions.dates import as_utc, utc_now
from smeltery.jobs import logs, maintenance
from smeltery.jobs.backfill import backfill_orders
from smeltery.jobs.corrections import roll_back_load
from smeltery.jobs.full_run import run_steps, run_warehouse
from smeltery.jobs.run import MissingLandingError, RunPolicy, Run, new_run_id
from smeltery.operators.merge import DuplicateKeyError
from smeltery.operators.schemas import SchemaDriftError
from smeltery.session import build_session
from smeltery.sources.table_folder import ConcurrentWriteError
from smeltery.sources.warehouse import MissingTableError, TableNotEmptyError, Warehouse
from smeltery.streaming.orders import watch_order_files
from smeltery.streaming.runner import Stream
from smeltery.tables import FAILED, STEP_NAMES, SUCCESS

ROWS_SHOWN = 50

Command = Callable[[Run, Namespace], None]
Catalog = Mapping[str, Callable]

# Data and usage errors, where a plain message is more useful than a traceback.
_EXPECTED_ERRORS = (
    SchemaDriftError,
    DuplicateKeyError,
    MissingTableError,
    TableNotEmptyError,
    MissingLandingError,
    ConcurrentWriteError,
)

_POLICY_HELP = {
    "withhold_incomplete_files": "set files that lack a required column aside instead of stopping",
    "guard_update_times": "keep future times out of the product mark, and load undated rows",
    "null_is_change": "open a customer version also for a move to or from null",
    "changes_only": "load only new or changed files, and clean and merge only their rows",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(options.master), options.warehouse)
    policy = RunPolicy(**{name: getattr(options, name, False) for name in _POLICY_HELP})
    as_of = as_utc(options.as_of or utc_now())
    run = Run(warehouse, options.run_id or new_run_id(), as_of, options.landing, policy)
    try:
        options.command(run, options)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"smeltery: {error}") from error


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_command(
        name: str, command: Command, registry: Catalog | None = None
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            parents=[_shared_options()],
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        if registry:
            subparser.add_argument(
                "name", choices=registry, metavar="NAME", help="see below"
            )
            subparser.epilog = "\n".join(
                f"{key}: {_docstring_summary(func)}" for key, func in registry.items()
            )
        return subparser

    run = add_command("run", _cmd_run)
    step = add_command("step", _cmd_step)
    backfill = add_command("backfill", _cmd_backfill)
    step.add_argument("steps", nargs="+", choices=STEP_NAMES)
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    _add_policy_flags(run, *_POLICY_HELP)
    _add_policy_flags(step, *_POLICY_HELP)
    _add_policy_flags(backfill, "withhold_incomplete_files")

    add_command("end", _cmd_end).add_argument(
        "--error", help="log the run as FAILED with this message"
    )
    add_command("job", _cmd_job, catalog.JOBS)

    report = add_command("report", _cmd_report, catalog.REPORTS)
    sql = add_command("sql", _cmd_sql)
    sql.add_argument("statement")
    for query_parser in (report, sql):
        query_parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )

    watch = add_command("watch", _cmd_watch)
    stream = add_command("stream", _cmd_stream, catalog.STREAMS)
    watch.add_argument(
        "--promote", action="store_true", help="go on into silver and the facts"
    )
    stream.add_argument(
        "--inbox", required=True, help="holds a Parquet folder per bronze table"
    )
    for streaming_parser in (watch, stream):
        streaming_parser.add_argument(
            "--checkpoint", required=True, help="where progress is saved"
        )
        streaming_parser.add_argument(
            "--interval", help="such as '1 minute'; else stop when caught up"
        )

    mark = add_command("mark", _cmd_mark)
    mark.add_argument("source")
    mark.add_argument("time", type=datetime.fromisoformat)
    attach = add_command("attach", _cmd_attach)
    attach.add_argument("table")
    attach.add_argument("path")
    add_command("setup", _cmd_setup)
    add_command("reset", _cmd_reset).add_argument(
        "--yes", action="store_true", required=True
    )
    add_command("register", _cmd_register).add_argument("database")
    withdraw = add_command("withdraw", _cmd_withdraw)
    withdraw.add_argument("load", help="the id of the run that loaded the rows")
    withdraw.add_argument(
        "--backup", required=True, help="a copy of gold from before that run"
    )
    return parser


def _shared_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--warehouse", required=True, help="the folder of the tables")
    parser.add_argument(
        "--landing", help="the folder that holds orders, customers and products"
    )
    parser.add_argument(
        "--run-id", help="a new one by default; that of a stopped run resumes it"
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the run's time in UTC"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    return parser


def _add_policy_flags(parser: ArgumentParser, *policy_names: str) -> None:
    for policy_name in policy_names:
        flag = f"--{policy_name.replace('_', '-')}"
        parser.add_argument(flag, action="store_true", help=_POLICY_HELP[policy_name])


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _cmd_run(run: Run, options: Namespace) -> None:
    """Load landing files through bronze, silver and gold, or resume an interrupted run."""
    spark = run.warehouse.spark
    location = run.warehouse.root
    run_warehouse(
        spark, options.landing, location, run.run_id, options.as_of, run.policy
    )


def _cmd_step(run: Run, options: Namespace) -> None:
    """Run individual steps, starting the run if needed. Useful with one scheduler task per step."""
    logs.create_logs(run.warehouse)
    started_run = logs.start_run(run.warehouse, run.run_id)
    run_steps(
        run if options.as_of else replace(run, as_of=started_run.as_of), options.steps
    )


def _cmd_end(run: Run, options: Namespace) -> None:
    """Record the final status of a run whose steps were executed individually."""
    if options.run_id is None:
        raise SystemExit("name the run to close with --run-id")
    logs.end_run(
        run.warehouse, run.run_id, FAILED if options.error else SUCCESS, options.error
    )


def _cmd_backfill(run: Run, options: Namespace) -> None:
    """Backfill the existing fact table from redelivered order files in a date range."""
    logs.create_logs(run.warehouse)
    date_range = (options.first_day, options.last_day)
    logs.run_logged_step(
        run, "backfill_orders", lambda run: backfill_orders(run, *date_range)
    )


def _cmd_job(run: Run, options: Namespace) -> None:
    """Run a recovery or maintenance job."""
    catalog.JOBS[options.name](run)


def _cmd_report(run: Run, options: Namespace) -> None:
    """Show or write a report."""
    _show_or_write(catalog.build_report(run, options.name), options.output)


def _cmd_sql(run: Run, options: Namespace) -> None:
    """Query the warehouse tables, including logs, with Spark SQL."""
    run.warehouse.create_views()
    _show_or_write(run.warehouse.spark.sql(options.statement), options.output)


def _cmd_watch(run: Run, options: Namespace) -> None:
    """Watch the landing directory and ingest each new order file once."""
    landing_dir = run.landing_folder("orders")
    watch_order_files(
        _build_stream(run, options), landing_dir, promote=options.promote
    ).awaitTermination()


def _cmd_stream(run: Run, options: Namespace) -> None:
    """Incrementally update a table from a stream of raw rows."""
    catalog.start_stream(
        _build_stream(run, options), options.name, options.inbox
    ).awaitTermination()


def _cmd_mark(run: Run, options: Namespace) -> None:
    """Set a source's watermark so the next load reads rows updated after it."""
    previous_watermark = logs.get_watermark(run.warehouse, options.source)
    logs.set_watermark(run, options.source, as_utc(options.time), previous_watermark)


def _cmd_attach(run: Run, options: Namespace) -> None:
    """Initialize a table from existing Parquet files without modifying them."""
    run.warehouse.attach(options.table, options.path)


def _cmd_setup(run: Run, options: Namespace) -> None:
    """Create the run, step and watermark log tables if they do not exist."""
    logs.create_logs(run.warehouse)


def _cmd_reset(run: Run, options: Namespace) -> None:
    """Truncate all tables, preserving their schemas, so the next run starts from scratch."""
    maintenance.reset(run.warehouse)


def _cmd_register(run: Run, options: Namespace) -> None:
    """Register all tables in a Spark catalog database. The entries stay current after later runs."""
    run.warehouse.register(options.database)


def _cmd_withdraw(run: Run, options: Namespace) -> None:
    """Roll back a bad load from bronze, silver and gold."""
    roll_back_load(run, Warehouse(run.warehouse.spark, options.backup), options.load)


def _build_stream(run: Run, options: Namespace) -> Stream:
    as_of = run.as_of if options.as_of else None
    return Stream(run.warehouse, options.checkpoint, as_of, options.interval)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(ROWS_SHOWN, truncate=False)
    else:
        df.write.parquet(output_path)
