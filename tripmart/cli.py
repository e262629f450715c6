"""Command-line interface. Exits with 2 if any input was rejected, otherwise with 1 if a check failed."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics.dashboard import PANELS
from tripmart.operators.incremental import LOOKBACK_DAYS
from tripmart.quality.screening import require_no_violations
from tripmart.quality.suites import source_checks
from tripmart.schemas import LOOKUP_TABLES, Lookups
from tripmart.session import session_builder
from tripmart.sources.deliveries import UnfitDelivery, read_delivery
from tripmart.sources.lookup_files import load_lookups, read_lookup_lines
from tripmart.sources.tables import read_lookups, read_table, table_path
from tripmart.streaming.inbox import read_inbox
from tripmart.streaming.ingest import ingest_new_files
from tripmart.streaming.job import StreamingJob
from tripmart.streaming.monitors import BoroughDemand, QualityMonitor
from tripmart.streaming.trips import CleanTrips, DailyTotals, ReversalFlags
from tripmart.warehouse.archive import backfill_archive
from tripmart.warehouse.audit import intake_by_month
from tripmart.warehouse.build import (
    Build,
    WouldLoseDeliveries,
    build_from_files,
    monthly_run,
    publish_and_check,
    report_freshness,
)
from tripmart.warehouse.checks import (
    AmbiguousLookup,
    UnknownCheck,
    check_log,
    find_violations,
    require_unique_keys,
)
from tripmart.warehouse.refresh import (
    Lookback,
    rebuild_fact_months,
    relabel_fact,
    withdraw_delivery,
)
from tripmart.warehouse.reports import export_reports, read_reports
from tripmart.warehouse.tables import Warehouse
from tripmart.warehouse.views import Models, define_models, publish_views

log = logging.getLogger(__name__)

SUCCESS, CHECKS_FAILED, BAD_INPUT = 0, 1, 2

Command = Callable[[SparkSession, argparse.Namespace], Build | None]

_STREAMING_JOBS: dict[str, Callable[[SparkSession, str, Lookups], StreamingJob]] = {
    "clean_trips": lambda spark, folder, _: CleanTrips(spark, folder),
    "reversal_flags": lambda spark, folder, _: ReversalFlags(spark, folder),
    "daily_totals": DailyTotals,
    "quality_monitor": QualityMonitor,
    "borough_demand": BoroughDemand,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        build = args.command(session_builder().getOrCreate(), args)
    except (UnfitDelivery, AmbiguousLookup, UnknownCheck, WouldLoseDeliveries) as error:
        log.error("refused: %s", error)
        return BAD_INPUT
    if build is None:
        return SUCCESS
    return BAD_INPUT if build.refused else CHECKS_FAILED if build.failures else SUCCESS


def _build(spark: SparkSession, args: argparse.Namespace) -> Build:
    """Build a new warehouse from source files or the data folder's raw trips, and run all checks."""
    source_path = args.source or table_path(args.data, "raw_trips")
    return build_from_files(
        source_path, *_open_for_loading(spark, args), replace_raw=args.replace
    )


def _monthly(spark: SparkSession, args: argparse.Namespace) -> Build:
    """Append deliveries, update the stored models and run all checks."""
    new_records = read_delivery(spark, *args.deliveries, file_month=args.file_month)
    lookups, warehouse = _open_for_loading(spark, args)
    if args.gate:
        require_no_violations(new_records, source_checks(lookups))
    lookback = (
        None if args.full_refresh else Lookback(args.lookback_days, args.cap_mark)
    )
    return monthly_run(new_records, lookups, warehouse, lookback=lookback)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> Build:
    """Ingest new deliveries from an inbox folder and run all checks."""
    lookups, warehouse = _open_for_loading(spark, args)
    lookback = Lookback(args.lookback_days, args.cap_mark)
    rejected = ingest_new_files(
        args.inbox, lookups, warehouse, f"{args.warehouse}/inbox_checkpoint", lookback
    )
    return replace(
        publish_and_check(warehouse.raw, lookups, warehouse), refused=rejected
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the unprocessed files in an inbox folder and show its result."""
    lookups, _ = _open_for_loading(spark, args)
    job = _STREAMING_JOBS[args.job](
        spark, f"{args.warehouse}/streams/{args.job}", lookups
    )
    job.catch_up(read_inbox(spark, args.inbox, args.max_batch_bytes))
    _show_or_write(job.result.read(), args.output)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> Build:
    """Backfill archived deliveries from the data folder, rebuild the affected months and run all checks."""
    lookups, warehouse = _open_for_loading(spark, args)
    backfill = backfill_archive(
        read_table(spark, args.data, "archive_trips"), warehouse, args.quarantine
    )
    rebuild_fact_months(warehouse, lookups, backfill.months)
    return publish_and_check(warehouse.raw, lookups, warehouse)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> Build:
    """Remove a delivery from the warehouse and run all checks."""
    lookups, warehouse = _open_for_loading(spark, args)
    log.info(
        "rebuilt the months %s",
        sorted(withdraw_delivery(warehouse, lookups, args.delivery)),
    )
    return publish_and_check(warehouse.raw, lookups, warehouse)


def _relabel(spark: SparkSession, args: argparse.Namespace) -> Build:
    """Refresh the fact table's labels from the current lookup tables and run all checks."""
    lookups, warehouse = _open_for_loading(spark, args)
    relabel_fact(warehouse.fact, lookups)
    return publish_and_check(warehouse.raw, lookups, warehouse)


def _check(spark: SparkSession, args: argparse.Namespace) -> Build:
    """Export the reports from the current fact table and run all checks."""
    warehouse = Warehouse.at(spark, args.warehouse)
    return publish_and_check(warehouse.raw, read_lookups(spark, args.data), warehouse)


def _check_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the stored check results, sorted with failures first and then by most recent load."""
    results = check_log(Warehouse.at(spark, args.warehouse))
    _show_or_write(results.orderBy("status", results.load_no.desc()), args.output)


def _intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a monthly summary of loads, rejections with their reasons, and fact table trip counts."""
    _show_or_write(
        intake_by_month(Warehouse.at(spark, args.warehouse)).orderBy(
            "month", ascending=False
        ),
        args.output,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the six plain Parquet reports in the warehouse's reports folder."""
    export_reports(Warehouse.at(spark, args.warehouse))


def _violations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the rows that fail the given check."""
    lookups = read_lookups(spark, args.data)
    warehouse = Warehouse.at(spark, args.warehouse)
    raw = warehouse.raw.read()
    models = _stored_models(warehouse, lookups)
    table, _, column = args.column.partition(".")
    _show_or_write(
        find_violations(
            raw, lookups, models, table=table, column=column, name=args.check
        ),
        args.output,
    )


def _freshness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report how stale the raw table is."""
    report_freshness(Warehouse.at(spark, args.warehouse), args.as_of)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List orphaned folders that no table references. Run only when no load is writing."""
    for folder in Warehouse.at(spark, args.warehouse).unused_folders():
        print(folder)


def _load_lookups(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the five lookup CSV files into typed tables in a data folder."""
    for name in LOOKUP_TABLES:
        load_lookups(
            read_lookup_lines(spark, f"{args.csv}/{name}.csv", name), [name], args.data
        )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over the warehouse's twelve models."""
    publish_views(
        _stored_models(
            Warehouse.at(spark, args.warehouse), read_lookups(spark, args.data)
        )
    )
    _show_or_write(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data folder, or compute a dashboard panel from a warehouse's reports."""
    if args.data:
        _show_or_write(args.query(spark, args.data), args.output)
    elif panel := PANELS.get(args.query.__name__):
        _show_or_write(
            panel(read_reports(Warehouse.at(spark, args.warehouse))), args.output
        )
    else:
        _parser().error(f"the reports answer only these queries: {', '.join(PANELS)}")


def _open_for_loading(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Lookups, Warehouse]:
    return require_unique_keys(read_lookups(spark, args.data)), Warehouse.at(
        spark, args.warehouse
    )


def _stored_models(warehouse: Warehouse, lookups: Lookups) -> Models:
    return define_models(
        warehouse.raw.read(), lookups, warehouse.cleaned.read(), warehouse.fact.read()
    )


def _show_or_write(result: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output_path)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"tripmart.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


_ARGUMENTS = {
    "--data": {
        "required": True,
        "help": "folder of the input tables, each named <table>.parquet",
    },
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--inbox": {"required": True, "help": "folder into which deliveries are moved"},
    "--quarantine": {"required": True, "help": "new folder for the rejected rows"},
    "--csv": {
        "required": True,
        "help": "folder of the lookup files, each named <table>.csv",
    },
    "--source": {
        "help": "folder of monthly files with YYYY-MM in their names; by default raw_trips"
    },
    "--replace": {
        "action": "store_true",
        "help": "give up the raw trips that the warehouse already has",
    },
    "--gate": {
        "action": "store_true",
        "help": "append nothing if any row breaks a source check",
    },
    "--output": {
        "help": "new Parquet folder for the result; without it the first rows are printed"
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild from all history, with no lookback",
    },
    "--lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days to reprocess behind the mark",
    },
    "--cap-mark": {
        "type": datetime.fromisoformat,
        "help": "latest time that the mark may have",
    },
    "--file-month": {
        "type": date.fromisoformat,
        "help": "month of deliveries that have no such column",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time at which to grade; by default now",
    },
    "--max-batch-bytes": {
        "type": int,
        "help": "input per batch; by default all unseen files",
    },
    "job": {"choices": _STREAMING_JOBS},
    "deliveries": {"nargs": "*", "help": "Parquet files or folders to append"},
    "delivery": {
        "type": date.fromisoformat,
        "help": "its file_month, such as 2025-01-01",
    },
    "column": {"help": "table and column, such as raw_trips.vendorid"},
    "check": {"help": "name of the check, such as not_null"},
    "statement": {"help": "such as: SELECT * FROM totals_by_hour"},
    "query": {
        "type": _find_query,
        "help": "module and function, such as dashboard.headline_kpis",
    },
}

_LOAD = ("--data", "--warehouse", "--lookback-days", "--cap-mark")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "build": (_build, ["--data", "--warehouse", "--source", "--replace"]),
    "monthly": (
        _monthly,
        [*_LOAD, "--full-refresh", "--file-month", "--gate", "deliveries"],
    ),
    "ingest": (_ingest, [*_LOAD, "--inbox"]),
    "stream": (
        _stream,
        ["--data", "--warehouse", "--inbox", "--max-batch-bytes", "--output", "job"],
    ),
    "backfill": (_backfill, ["--data", "--warehouse", "--quarantine"]),
    "withdraw": (_withdraw, ["--data", "--warehouse", "delivery"]),
    "relabel": (_relabel, ["--data", "--warehouse"]),
    "check": (_check, ["--data", "--warehouse"]),
    "check-log": (_check_log, ["--warehouse", "--output"]),
    "intake": (_intake, ["--warehouse", "--output"]),
    "export": (_export, ["--warehouse"]),
    "violations": (
        _violations,
        ["--data", "--warehouse", "--output", "column", "check"],
    ),
    "freshness": (_freshness, ["--warehouse", "--as-of"]),
    "unused": (_unused, ["--warehouse"]),
    "load-lookups": (_load_lookups, ["--csv", "--data"]),
    "sql": (_sql, ["--data", "--warehouse", "--output", "statement"]),
    "query": (_query, ["--output", "query"]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    source_group = subparsers.choices["query"].add_mutually_exclusive_group(
        required=True
    )
    for argument in ("--data", "--warehouse"):
        source_group.add_argument(argument, help=_ARGUMENTS[argument]["help"])
    return parser
