"""Command-line interface: ``python -m meterhouse COMMAND``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import io
import logging
import os
import tomllib
from collections.abc import Callable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.dates import date_range
from meterhouse.models import catalog, documentation, extensions, lineage
from meterhouse.models.marts import MART_TABLES
from meterhouse.plans import build, load, refresh
from meterhouse.plans.raw import CopiesRemain
from meterhouse.privacy import erasure, retention, schedule, sharing
from meterhouse.quality.quarantine import publish_with_quarantine
from meterhouse.schema import ERASURE_REQUEST_COLUMNS
from meterhouse.session import build_session
from meterhouse.sources import diagnosis, export
from meterhouse.sources.daily_files import Source
from meterhouse.sources.exploration import explore
from meterhouse.storage import write_table
from meterhouse.streaming.files import ingest_files
from meterhouse.warehouse import RAW, Warehouse
from meterhouse.warehouse.folders import read_folder
from meterhouse.warehouse.reading import KeptChanging, read_whole

QUERY_PACKAGES = ("sources", "plans", "quality", "privacy", "analytics", "learning")
SECRET_VARIABLE = "METERHOUSE_TOKEN_SECRET"

_MAX_DISPLAY_ROWS = 100

# Shared argparse option definitions. Each command selects its options by name.
_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--source": {
        "required": True,
        "help": "the folder or web address of the daily files",
    },
    "--landing": {
        "help": "shared storage to copy the source's files to before they are read"
    },
    "--start": {"required": True, "type": date.fromisoformat, "help": "the first day"},
    "--end": {"type": date.fromisoformat, "help": "the last day (default: today)"},
    "--before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day to keep",
    },
    "--force": {
        "nargs": "+",
        "default": [],
        "type": date.fromisoformat,
        "help": "days to reload",
    },
    "--reissued": {
        "action": "store_true",
        "help": "also reload days whose file has changed",
    },
    "--ignore-labels": {
        "action": "store_true",
        "help": "remove no rows of other days' files",
    },
    "--any-dialect": {
        "action": "store_true",
        "help": "learn each file's format from its content",
    },
    "--loss-limit": {
        "type": int,
        "default": load.MAX_LOAD_GROUP_BYTES,
        "help": "the most bytes of files to load between two commits (default: %(default)s)",
    },
    "--at": {"type": datetime.fromisoformat, "help": "the run's time (default: now)"},
    "--incremental": {
        "action": "store_true",
        "help": "scan only the changed raw partitions",
    },
    "--marts-by-date": {
        "action": "store_true",
        "help": "give each mart date its own folder",
    },
    "--export": {"required": True, "help": "a folder of exported Parquet tables"},
    "--requests": {"required": True, "help": "a Parquet table of erasure requests"},
    "--checkpoint": {"required": True, "help": "the folder for the stream's progress"},
    "--every": {"help": "how often to look, such as '5 minutes' (default: once)"},
    "--even-if-marts-lag": {
        "action": "store_true",
        "help": "lose what the marts still lack",
    },
    "--recorded-only": {
        "action": "store_true",
        "help": "hide raw rows of days not in the ledger",
    },
    "--database": {"required": True, "help": "a database of the session's catalog"},
    "--output": {"help": "a Parquet table to write the result to (default: show it)"},
    "days": {"nargs": "+", "type": date.fromisoformat, "help": "the days to remove"},
    "file": {"type": Path, "help": "TOML with columns, meanings, marts and rules"},
    "statement": {"help": "SQL over the warehouse's tables and models"},
    "name": {"nargs": "?", "help": "the query to run (default: list them)"},
}
_LOAD_OPTIONS = ("--warehouse", "--source", "--any-dialect", "--loss-limit")

Command = Callable[[SparkSession, argparse.Namespace], object]
_commands: list[tuple[Command, Sequence[str]]] = []


def _command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands.append((handler, options))
        return handler

    return register


def find_queries(
    *extra_modules: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return export queries by name, from the built-in packages and any ``extra_modules``."""
    module_names = [
        *(f"meterhouse.{package}.queries" for package in QUERY_PACKAGES),
        *extra_modules,
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """Open the warehouse or exit, so an erasure at a mistyped path cannot appear to succeed."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.exists():
        raise SystemExit(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    options = {
        name: vars(args)[name] for name in ("landing", "any_dialect") if name in args
    }
    return Source(spark, args.source, **options)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        write_table(df, output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _output_consistent_result(
    warehouse: Warehouse,
    query_fn: Callable[[Warehouse], DataFrame],
    output_path: str | None,
) -> None:
    """Write or show a query result from a consistent warehouse state, despite concurrent writes."""

    def run_query() -> str:
        with redirect_stdout(io.StringIO()) as captured_stdout:
            _write_or_show(query_fn(warehouse), output_path)
        return captured_stdout.getvalue()

    print(read_whole(warehouse, run_query), end="")


@_command("--warehouse", "--marts-by-date")
def _init(spark, args):
    """Create an empty warehouse. Load commands also create one, using the default layout."""
    Warehouse(spark, args.warehouse).create(MART_TABLES if args.marts_by_date else ())


@_command("--warehouse", "--export", "--marts-by-date")
def _restore(spark, args):
    """Restore a warehouse from an exported raw table and ledger."""
    raw = export.read_raw(spark, args.export)
    ledger = export.read_ledger(spark, args.export)
    Warehouse(spark, args.warehouse).restore(
        raw, ledger, MART_TABLES if args.marts_by_date else ()
    )


@_command(
    *_LOAD_OPTIONS, "--landing", "--start", "--end", "--incremental", "--reissued"
)
def _refresh(spark, args):
    """Load pending days, then build and validate the models."""
    warehouse = Warehouse(spark, args.warehouse)
    source = _source(spark, args)
    result = refresh.refresh(
        warehouse,
        source,
        args.start,
        args.end,
        args.incremental,
        args.loss_limit,
        args.reissued,
    )
    result.build.raise_if_failed()


@_command(*_LOAD_OPTIONS, "--landing", "--start", "--at", "--reissued")
def _daily(spark, args):
    """Run one scheduled refresh, with retries and a log of every day attempted."""
    warehouse = Warehouse(spark, args.warehouse)
    source = _source(spark, args)
    run_at = args.at or datetime.now()
    options = {"loss_limit": args.loss_limit, "reissued": args.reissued}
    refresh.scheduled_run(
        warehouse, source, args.start, run_at, **options
    ).build.raise_if_failed()


@_command(
    *_LOAD_OPTIONS,
    "--landing",
    "--start",
    "--end",
    "--force",
    "--ignore-labels",
    "--reissued",
)
def _load(spark, args):
    """Load pending days and reload any days passed to --force."""
    warehouse = Warehouse(spark, args.warehouse)
    source = _source(spark, args)
    end = args.end or date.today()
    by_label = not args.ignore_labels
    options = {
        "by_label": by_label,
        "loss_limit": args.loss_limit,
        "reissued": args.reissued,
    }
    load.load(warehouse, source, args.start, end, args.force, **options)


@_command("--warehouse", "days")
def _unload(spark, args):
    """Delete the rows and ledger entries for the given days, making them pending again."""
    load.unload(_open_existing_warehouse(spark, args), args.days)


@_command("--warehouse", "--incremental")
def _build(spark, args):
    """Build and validate the models without loading new data."""
    result = build.build(
        _open_existing_warehouse(spark, args), incremental=args.incremental
    )
    _write_or_show(result.report(spark), None)
    result.raise_if_failed()


@_command("--warehouse")
def _quarantine(spark, args):
    """Quarantine rows that fail validation and publish the marts without them."""
    publish_with_quarantine(_open_existing_warehouse(spark, args)).raise_if_failed()


@_command(*_LOAD_OPTIONS, "--checkpoint", "--every")
def _watch(spark, args):
    """Ingest files as they arrive in a directory and keep the marts up to date."""
    warehouse = Warehouse(spark, args.warehouse)
    source = _source(spark, args)
    ingest_files(
        warehouse, source, args.checkpoint, args.every, args.loss_limit
    ).awaitTermination()


@_command("--source", "--landing", "--start", "--end")
def _explore(spark, args):
    """Profile a source over a date range without loading it."""
    profile = explore(_source(spark, args), args.start, args.end or date.today())
    print(profile.describe())
    _write_or_show(profile.regions, None)


@_command("--source", "--landing", "--start", "--end", "--output")
def _diagnose(spark, args):
    """List the malformed lines that prevent source files from loading."""
    _, lines = _source(spark, args).text(
        date_range(args.start, args.end or date.today())
    )
    _write_or_show(diagnosis.malformed_lines(lines), args.output)


@_command("--warehouse", "--requests")
def _erase(spark, args):
    """Erase users from the raw table and recompute the affected mart dates."""
    warehouse = _open_existing_warehouse(spark, args)
    erasure.erase_and_correct(
        warehouse, read_folder(spark, args.requests, ERASURE_REQUEST_COLUMNS)
    )


@_command("--warehouse", "--before", "--even-if-marts-lag")
def _expire(spark, args):
    """Delete raw partitions before a cutoff date. History already in the marts is retained."""
    retention.delete_before(
        _open_existing_warehouse(spark, args), args.before, not args.even_if_marts_lag
    )


@_command("--warehouse", "--before")
def _anonymize(spark, args):
    """Remove identifiers from raw partitions before a cutoff date."""
    retention.anonymize_before(_open_existing_warehouse(spark, args), args.before)


@_command("--warehouse", "--requests", "--before")
def _privacy(spark, args):
    """Run the scheduled privacy job: erase users, correct marts and anonymize before a cutoff."""
    requests = read_folder(spark, args.requests, ERASURE_REQUEST_COLUMNS)
    schedule.run_privacy_job(
        _open_existing_warehouse(spark, args), requests, args.before
    )


@_command("--warehouse", "--output")
def _pseudonymize(spark, args):
    """Output operations with identifiers replaced by tokens keyed by $METERHOUSE_TOKEN_SECRET."""
    warehouse = _open_existing_warehouse(spark, args)
    secret = os.environ.get(SECRET_VARIABLE, "")
    _output_consistent_result(
        warehouse, lambda wh: sharing.pseudonymize(wh.read(RAW), secret), args.output
    )


@_command("--warehouse", "file")
def _define(spark, args):
    """Define custom columns, marts and rules. Personally identifying measures are excluded."""
    config = extensions.Extensions.from_dict(
        tomllib.loads(args.file.read_text(encoding="utf-8"))
    )
    extensions.define(_open_existing_warehouse(spark, args), config)


@_command("--warehouse", "--database")
def _register(spark, args):
    """Register the tables and models in the catalog so other sessions can query them."""
    catalog.register_catalog_views(_open_existing_warehouse(spark, args), args.database)


@_command("--warehouse", "--output", "--recorded-only", "statement")
def _sql(spark, args):
    """Run SQL over the raw table, the ledger, both views and both marts."""
    query_fn = partial(
        catalog.query, sql=args.statement, recorded_only=args.recorded_only
    )
    _output_consistent_result(
        _open_existing_warehouse(spark, args), query_fn, args.output
    )


@_command("--warehouse", "--output")
def _catalog(spark, args):
    """Describe every column of the tables and models, with its lineage."""
    _output_consistent_result(
        _open_existing_warehouse(spark, args), documentation.describe, args.output
    )


@_command("--warehouse", "--output")
def _lineage(spark, args):
    """Show the SQL of each model, and trace every row of both marts to its source files."""
    warehouse = _open_existing_warehouse(spark, args)
    _write_or_show(documentation.describe_models(warehouse).drop("columns"), None)
    _output_consistent_result(warehouse, lineage.trace_figures, args.output)


@_command("--export", "--output", "name")
def _query(spark, args):
    """Run a report or preview a job on an export."""
    queries = find_queries()
    if args.name in queries:
        _write_or_show(queries[args.name](spark, args.export), args.output)
        return
    for name, query in queries.items():
        print(f"{name}: {inspect.getdoc(query)}")
    if args.name:
        raise SystemExit(f"there is no query named {args.name}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meterhouse", description="Usage-billing analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _commands:
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=doc, description=doc
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 1 on a failed rule, unsafe or partial deletion, or inconsistent read."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except build.BuildFailed:
        return 1
    except (CopiesRemain, KeptChanging, retention.MartsLagBehind) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    return 0
