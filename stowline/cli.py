"""Command-line interface with one subcommand per job, for use with cron or another scheduler.

Connection settings are read from the environment to keep passwords out of the process list.
"""

from __future__ import annotations

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from stowline.plans.backup import jobs as backup_jobs
from stowline.plans.backup import queries as backup_queries
from stowline.plans.inventory import queries as inventory_queries
from stowline.plans.inventory.listings import SnapshotInventory, combine_volume_listings
from stowline.plans.power import queries as power_queries
from stowline.plans.power.actions import merge_power_state, run_power_requests
from stowline.plans.proximity import queries as proximity_queries
from stowline.plans.rollout import queries as rollout_queries
from stowline.plans.rollout.drift import find_stale_servers
from stowline.plans.rollout.manifests import Manifests, flatten_downloads
from stowline.plans.rollout.release import release_steps
from stowline.plans.rollout.replacement import merge_launch_configs, run_rollout
from stowline.plans.rollout.servers import extract_identity
from stowline.plans.runlog import queries as runlog_queries
from stowline.plans.runlog.ingest import load_log_files
from stowline.plans.unload import full
from stowline.plans.unload import queries as unload_queries
from stowline.plans.unload.incremental import History, IncrementalTable
from stowline.plans.unload.monthly import MonthFolders
from stowline.plans.unload.publish import publish
from stowline.plans.unload.schema import SchemaUnload
from stowline.session import build_session
from stowline.sources.delimited import SPOOL_WIDTH
from stowline.sources.jdbc import Database, Relation
from stowline.sources.parquet import overwrite_parquet, write_parquet
from stowline.sources.splits import Split
from stowline.sources.tables import read_table, read_tables
from stowline.streaming.power import PowerState
from stowline.streaming.runs import RunProgress
from stowline.streaming.snapshots import (
    CopyLag,
    CopyOrders,
    HourlyCounts,
    StalledSnapshots,
)
from stowline.streaming.words import DistanceCounts

Job = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]

_BATCH_QUERY_MODULES = (
    backup_queries,
    inventory_queries,
    power_queries,
    proximity_queries,
    rollout_queries,
    runlog_queries,
    unload_queries,
)
_JOBS: list[tuple[Job, Sequence[Option]]] = []


def _option(name: str, help_text: str, **kwargs) -> Option:
    return name, {"help": help_text, **kwargs}


def _register_job(*options: Option) -> Callable[[Job], Job]:
    """Register a function as a subcommand named after it, with its docstring as the help text."""

    def decorator(func: Job) -> Job:
        _JOBS.append((func, options))
        return func

    return decorator


def _discover_queries(*modules) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _choice_option(name: str, choices: dict[str, Callable]) -> Option:
    """Build an option whose help lists each choice with the first line of its docstring."""
    help_lines = (
        f"{key}\n    {choice.__doc__.splitlines()[0]}"
        for key, choice in choices.items()
    )
    return _option(name, "\n".join(help_lines), choices=choices, metavar=name)


_REPORTS = _discover_queries(*_BATCH_QUERY_MODULES)
_STREAMS = {
    "copy-orders": CopyOrders,
    "stalled-snapshots": StalledSnapshots,
    "hourly-counts": HourlyCounts,
    "copy-lag": CopyLag,
    "run-progress": RunProgress,
    "power-state": PowerState,
    "distance-counts": DistanceCounts,
}

_DATA_DIR_OPTION = _option("data_dir", "folder of <table>.parquet inputs")
_TARGET_OPTION = _option("target", "where to write")
_RUN_DAY_OPTION = _option(
    "--run-day", "yyyy-MM-dd; by default today in UTC", type=date.fromisoformat
)
_WORKERS_OPTION = _option("--workers", "parallel workers", type=int, default=1)
_SOURCE_OPTIONS = (
    _option("--table", "table or view to read"),
    _option("--query", "statement to run; by default SQL_STMT from the environment"),
    _option(
        "--dates", "columns to unload as dates", nargs="+", default=[], metavar="COLUMN"
    ),
    _option("--consistent", "read the source as of one moment", action="store_true"),
    _option(
        "--up-to-now", "rising column at whose present end to stop", metavar="COLUMN"
    ),
)
_SPLIT_OPTIONS = (
    _WORKERS_OPTION,
    _option("--split-by", "column to divide among the workers"),
    _option("--then-by", "column that divides a single frequent value further"),
    _option("--like", "earlier Parquet landing from which to take the workers' bounds"),
)


@contextmanager
def _open_source(spark: SparkSession, args: Namespace) -> Iterator[Relation]:
    database = Database.from_environment(spark, os.environ)
    statement = args.query or os.environ.get("SQL_STMT")
    if (args.table and args.query) or not (args.table or statement):
        raise SystemExit("give either --table, or --query or SQL_STMT")
    source = database.table(args.table) if args.table else database.query(statement)
    source = source.with_dates(*args.dates)
    if args.up_to_now:
        source = source.up_to_now(args.up_to_now)
    with source.frozen() if args.consistent else nullcontext(source) as relation:
        yield relation


def _split(spark: SparkSession, args: Namespace) -> Split:
    if args.like and args.split_by:
        previous_df = spark.read.parquet(args.like)
        return Split.like_landing(
            previous_df, args.split_by, args.workers, args.then_by
        )
    return Split(args.split_by, args.workers, args.then_by)


def _resolve_run_day(args: Namespace) -> date:
    return args.run_day or datetime.now(UTC).date()


@_register_job(
    _TARGET_OPTION, _option("csv_target", "folder for the CSV file"), *_SPLIT_OPTIONS
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Unload the query in SQL_FILE to Parquet, export a single CSV and print a summary."""
    targets = args.target, args.csv_target
    print(
        full.extract_sql_file(spark, os.environ, *targets, _split(spark, args)).report()
    )


@_register_job(_TARGET_OPTION, *_SOURCE_OPTIONS, *_SPLIT_OPTIONS)
def unload_text(spark: SparkSession, args: Namespace) -> None:
    """Unload a table or query to comma-delimited part files, overwriting the target."""
    with _open_source(spark, args) as source:
        full.unload_to_text(source, args.target, _split(spark, args))


@_register_job(
    _TARGET_OPTION,
    *_SOURCE_OPTIONS,
    *_SPLIT_OPTIONS,
    _option("--verify", "compare row counts", action="store_true"),
)
def unload_parquet(spark: SparkSession, args: Namespace) -> None:
    """Unload a table or query to Parquet, overwriting the target."""
    with _open_source(spark, args) as source:
        output_df = full.unload_to_parquet(source, args.target, _split(spark, args))
        if args.verify:
            print(full.verify_row_count(source, output_df))


@_register_job(
    _TARGET_OPTION,
    *_SOURCE_OPTIONS,
    *_SPLIT_OPTIONS,
    _option("--separator", "text between the columns", default="|"),
    _option("--width", "longest line", type=int, default=SPOOL_WIDTH),
    _option(
        "--order-by", "columns to sort by", nargs="+", default=[], metavar="COLUMN"
    ),
)
def spool(spark: SparkSession, args: Namespace) -> None:
    """Spool a table or query to a single delimited text file, overwriting the target."""
    format_args = args.separator, args.width, args.order_by
    with _open_source(spark, args) as source:
        full.spool(source, args.target, _split(spark, args), *format_args)


@_register_job(
    _TARGET_OPTION,
    *_SOURCE_OPTIONS,
    *_SPLIT_OPTIONS,
    _option("--month", "refresh only this yyyy-MM, or 'unknown'"),
)
def unload_months(spark: SparkSession, args: Namespace) -> None:
    """Unload a table into monthly partitions based on the --split-by date column."""
    with _open_source(spark, args) as source:
        partitions = MonthFolders(source, args.target, _split(spark, args))
        if args.month:
            partitions.refresh(args.month)
        else:
            partitions.unload_all()


@_register_job(
    _TARGET_OPTION,
    *_SOURCE_OPTIONS,
    _WORKERS_OPTION,
    _option("--key", "column that identifies a row across its versions", required=True),
    _option(
        "--sequence", "integer column that rises with every version", required=True
    ),
    _option("--changed-at", "column that says which version is newest", required=True),
    _option(
        "--deleted", "what marks a deletion", required=True, metavar="COLUMN=VALUE"
    ),
    _option("--batches", "steps in which to merge the new rows", type=int, default=1),
    _option("--export", "folder to replace by the current rows, as plain Parquet"),
)
def unload_changes(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge source rows added since the last run into the target table."""
    history = History(
        args.key, args.sequence, args.changed_at, *args.deleted.split("=", 1)
    )
    with _open_source(spark, args) as source:
        table = IncrementalTable(source, history, args.target, args.workers)
        table.catch_up(args.batches)
    if args.export:
        overwrite_parquet(table.read(), args.export)
    print(f"merged up to {args.sequence} {table.last_merged()}")


@_register_job(
    _TARGET_OPTION,
    _WORKERS_OPTION,
    _option(
        "--at-once",
        "tables to unload side by side, each with --workers",
        type=int,
        default=1,
    ),
    _option("--max-tables", "stop after so many tables", type=int),
)
def unload_schema(spark: SparkSession, args: Namespace) -> None:
    """Unload every table in the database, skipping those completed by a previous run."""
    database = Database.from_environment(spark, os.environ)
    job = SchemaUnload(database, args.target, args.workers, args.at_once)
    print(
        f"unloaded {len(job.run(args.max_tables))} tables, {len(job.pending())} to go"
    )


@_register_job(
    _option("staging", "folder of the staged unload"), _TARGET_OPTION, _WORKERS_OPTION
)
def publish_unload(spark: SparkSession, args: Namespace) -> None:
    """Copy a staged unload to its final location, skipping files that already exist."""
    print(publish(spark, args.staging, args.target, args.workers))


@_register_job(_option("log_dir", "folder of raw log files"), _TARGET_OPTION)
def load_logs(spark: SparkSession, args: Namespace) -> None:
    """Load backup run logs, overwriting the target table."""
    print(f"loaded {load_log_files(spark, args.log_dir, args.target).count()} records")


@_register_job(
    _option("text_dir", "folder of unquoted comma-separated parts"),
    _option("schema", "the columns, as in 'id bigint, name string'"),
    _TARGET_OPTION,
    _option("quarantine", "folder for the broken lines"),
)
def load_text(spark: SparkSession, args: Namespace) -> None:
    """Convert raw text part files to typed Parquet."""
    result = full.load_text_parts(
        spark, args.text_dir, args.schema, args.target, args.quarantine
    )
    print(f"loaded {result.loaded.count()}, quarantined {result.quarantined.count()}")


@_register_job(_DATA_DIR_OPTION, _TARGET_OPTION, _RUN_DAY_OPTION)
def backup(spark: SparkSession, args: Namespace) -> None:
    """Plan the daily snapshot create, copy and delete actions for all stacks."""
    tables = read_tables(spark, args.data_dir, "stacks", "snapshots", "disk_volumes")
    run_day = _resolve_run_day(args)
    now = datetime.now(UTC)
    result = backup_jobs.run_daily_backup(*tables, run_day, args.target, now)
    backup_jobs.write_notification_lines(
        result.status, tables[-1], run_day, now, args.target
    )
    print(
        f"{result.actions.count()} actions, {result.rejected_stacks.count()} stacks set aside"
    )


@_register_job(_DATA_DIR_OPTION, _TARGET_OPTION, _RUN_DAY_OPTION)
def create_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Plan only the create actions for snapshots missing on the run day."""
    tables = read_tables(spark, args.data_dir, "stacks", "snapshots", "disk_volumes")
    backup_jobs.run_snapshot_creation(*tables, _resolve_run_day(args), args.target)


@_register_job(_DATA_DIR_OPTION, _TARGET_OPTION)
def copy_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Plan copy actions for snapshots that have no disaster recovery copy yet."""
    tables = read_tables(spark, args.data_dir, "stacks", "snapshots")
    backup_jobs.run_copy_catch_up(*tables, args.target)


@_register_job(_DATA_DIR_OPTION, _TARGET_OPTION)
def power(spark: SparkSession, args: Namespace) -> None:
    """Convert stop and start requests into actions and merge them into the stored state."""
    tables = read_tables(spark, args.data_dir, *power_queries.POWER_TABLES)
    result = run_power_requests(*tables, args.target)
    merge_power_state(*tables, f"{args.target}/state")
    print(
        f"{result.actions.count()} actions, {result.rejected_requests.count()} requests set aside"
    )


@_register_job(
    _DATA_DIR_OPTION,
    _TARGET_OPTION,
    _option("--manifests", "folder of downloads to use instead of the table"),
)
def rollout(spark: SparkSession, args: Namespace) -> None:
    """Plan replacements for all stale servers and merge the new scaling group launch configs."""
    servers, images, groups, volumes = read_tables(
        spark,
        args.data_dir,
        "servers",
        "machine_images",
        "scaling_groups",
        "disk_volumes",
    )
    if args.manifests:
        manifests = Manifests.from_files(spark, args.manifests)
    else:
        manifests = Manifests.from_table(
            read_table(spark, args.data_dir, "image_manifests")
        )
    fleet = extract_identity(servers)
    result = run_rollout(fleet, manifests, images, groups, volumes, args.target)
    release_steps(
        find_stale_servers(fleet, manifests), images, groups, volumes, args.target
    )
    merge_launch_configs(
        groups, fleet, manifests, images, f"{args.target}/scaling_groups"
    )
    print(
        f"{result.plan.count()} servers to replace, {result.unknown_servers.count()} set aside"
    )


@_register_job(
    _option("download_dir", "folder of manifest_id=<number>/<file> downloads"),
    _TARGET_OPTION,
)
def flatten_manifests(spark: SparkSession, args: Namespace) -> None:
    """Flatten downloaded manifests into a table of entries."""
    flatten_downloads(spark, args.download_dir, args.target)


@_register_job(
    _TARGET_OPTION,
    _option("listings", "a region's JSON pages", nargs="+", metavar="REGION=FOLDER"),
)
def combine_listings(spark: SparkSession, args: Namespace) -> None:
    """Union per-region volume listings into a single inventory."""
    dirs_by_region = dict(listing.split("=", 1) for listing in args.listings)
    combine_volume_listings(spark, dirs_by_region, args.target)


@_register_job(_DATA_DIR_OPTION, _TARGET_OPTION)
def merge_sightings(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of snapshot observations into the stored inventory."""
    SnapshotInventory(spark, args.target).merge(
        read_table(spark, args.data_dir, "snapshots")
    )


@_register_job(
    _choice_option("name", _STREAMS),
    _DATA_DIR_OPTION,
    _TARGET_OPTION,
    _option("--interval", "keep running at an interval such as '5 minutes'"),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    job = _STREAMS[args.name].on_tables(spark, args.data_dir, args.target)
    job.start(args.interval).awaitTermination()


@_register_job(
    _choice_option("query", _REPORTS),
    _DATA_DIR_OPTION,
    _RUN_DAY_OPTION,
    _option(
        "--arguments", "the query's own arguments, as JSON", type=json.loads, default={}
    ),
    _option(
        "--target",
        "new folder for the whole result; without it the first rows are shown",
    ),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run any batch query by name."""
    query = _REPORTS[args.query]
    run_day_kwargs = (
        {"run_day": _resolve_run_day(args)}
        if "run_day" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, args.data_dir, **run_day_kwargs, **args.arguments)
    if args.target:
        write_parquet(result, args.target)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand for each registered job."""
    parser = ArgumentParser(prog="stowline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for func, options in _JOBS:
        name = func.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=func.__doc__,
            description=func.__doc__,
            formatter_class=RawTextHelpFormatter,
        )
        subparser.set_defaults(run=func)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stowline").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"stowline {args.job}"), args
    )
