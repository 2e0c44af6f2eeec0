"""Command-line entry point for scheduled jobs: ``python -m wattvault <command>``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattvault.jobs import (
    archiving,
    cleanup,
    compaction,
    csv_staging,
    database_exchange,
    grid_staging,
    repairs,
    retention,
    whole_day,
)
from wattvault.jobs.release import release_quarantine
from wattvault.model.loads import Load, LoadsRefused, TimeWindow, load_day_of, unix_time
from wattvault.model.schemas import ANALOG, Family
from wattvault.model.subsystems import SUBSYSTEMS, subsystem_ids
from wattvault.operators.loads import loads_to_dataframe
from wattvault.plans.common import SEED, union_across_families
from wattvault.plans.directory import named_queries
from wattvault.runtime import build_session
from wattvault.sources.archive import Archive
from wattvault.sources.database import Database
from wattvault.sources.staging import StagingArea
from wattvault.sources.tables import PlantTables

Arguments = argparse.Namespace


def stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage one day of data from the catalog."""
    loads = [Load(sub_sys, args.day) for sub_sys in args.subsystems]
    grid_staging.stage_loads(_load_catalog(spark, args), args.staging, loads, args.seed)
    return grid_staging.read_grid_counts(spark, args.staging, loads)


def catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage all missing or failed loads from --since through --day."""
    catalog = _load_catalog(spark, args)
    run_log = PlantTables(spark, args.data).run_log()
    return grid_staging.catch_up_staging(
        catalog, run_log, args.staging, args.since, args.day, args.seed
    )


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Stage the delivered CSV lines for both analog subsystems."""
    lines = PlantTables(spark, args.data).delivered_lines()
    rejected_loads = []
    for sub_sys in subsystem_ids(ANALOG):
        try:
            csv_staging.stage_delivery(
                lines, args.staging, SUBSYSTEMS[sub_sys], strict=args.strict
            )
        except LoadsRefused as error:
            rejected_loads += error.loads
    if rejected_loads:
        raise LoadsRefused(rejected_loads)


def close_day(spark: SparkSession, args: Arguments) -> DataFrame:
    """Finalize a day staged by a streaming job so that it can be archived."""
    area = csv_staging.delivery_area(spark, args.staging)
    return loads_to_dataframe(spark, csv_staging.close_streamed_days(area, [args.day]))


def archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive a scheduled interval's load day for each fully staged subsystem."""

    def run(family: Family) -> DataFrame:
        area = StagingArea(spark, args.staging, family)
        target = _archive(spark, args, family)
        day = load_day_of(args.interval_start)
        loads = [load for load in area.staged_loads() if load.load_day == day]
        return archiving.archive_interval(
            area.read(loads),
            loads,
            target,
            args.interval_start,
            _parse_window(args),
            strict=args.strict,
        )

    return union_across_families(spark, run)


def archive_via_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive a staged day through merged tables in a database."""
    database = Database.from_profile(spark, args.profile)

    def run(family: Family) -> DataFrame:
        area = StagingArea(spark, args.staging, family)
        target = _archive(spark, args, family)
        staged = area.read(
            [Load(sub_sys, args.day) for sub_sys in subsystem_ids(family)]
        )
        loads = database_exchange.archive_through_database(
            database, staged, target, _parse_window(args)
        )
        return loads_to_dataframe(spark, loads)

    return union_across_families(spark, run)


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive all fully staged loads that are missing from the archive."""

    def run(family: Family) -> DataFrame:
        area = StagingArea(spark, args.staging, family)
        target = _archive(spark, args, family)
        loads = area.staged_loads()
        return archiving.backfill(
            area.read(), loads, target, args.since, _parse_window(args)
        )

    return union_across_families(spark, run)


def run_day(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage and archive a day for all subsystems."""
    return whole_day.run_whole_day(
        _load_catalog(spark, args),
        args.staging,
        args.archive,
        args.day,
        args.seed,
        _parse_window(args),
    )


def clean_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove staged loads after verifying that they are archived."""

    def run(family: Family) -> DataFrame:
        area = StagingArea(spark, args.staging, family)
        history = Archive(spark, args.archive, family).read(area.staged_loads())
        return cleanup.clean_up_staging(area, history, _parse_window(args))

    return union_across_families(spark, run)


def deduplicate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove duplicate rows from each archived load."""
    return union_across_families(
        spark, lambda f: repairs.deduplicate(_archive(spark, args, f))
    )


def repair_clock(spark: SparkSession, args: Arguments) -> DataFrame:
    """Normalize the archive's wall-clock timestamps to UTC."""
    return union_across_families(
        spark, lambda f: repairs.repair_wall_clock(_archive(spark, args, f))
    )


def release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive quarantined rows that now pass validation, using the time window if given."""
    window = _parse_window(args)
    return union_across_families(
        spark, lambda f: release_quarantine(_archive(spark, args, f), window)
    )


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the small files in a day's archived loads."""
    loads = [Load(sub_sys, args.day) for sub_sys in args.subsystems]
    return union_across_families(
        spark, lambda f: compaction.compact(_archive(spark, args, f), loads)
    )


def expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move readings older than a cutoff to a cold archive."""

    def run(family: Family) -> DataFrame:
        cold = Archive(spark, args.cold, family)
        return retention.expire(
            _archive(spark, args, family), cold, unix_time(args.before)
        )

    return union_across_families(spark, run)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query against a directory of plant tables."""
    query_fn = named_queries()[args.name]
    if "output" in inspect.signature(query_fn).parameters:
        return query_fn(spark, args.data, output=args.output)
    return query_fn(spark, args.data)


# A tuple in a command's options defines a required, mutually exclusive group.
_CATALOG_OPTIONS = [("--data", "--catalog-profile"), "--catalog-table"]
_LOG_AND_CATALOG_OPTIONS = ["--data", "--catalog-profile", "--catalog-table"]
_ARCHIVE_OPTIONS = ["--archive", "--namespace"]
_COMMANDS = {
    stage: [*_CATALOG_OPTIONS, "--staging", "--day", "--subsystems", "--seed"],
    catch_up: [*_LOG_AND_CATALOG_OPTIONS, "--staging", "--since", "--day", "--seed"],
    load_csv: ["--data", "--staging", "--strict"],
    close_day: ["--staging", "--day"],
    archive: [
        "--staging",
        *_ARCHIVE_OPTIONS,
        "--interval-start",
        "--window",
        "--strict",
    ],
    archive_via_database: [
        "--staging",
        "--profile",
        *_ARCHIVE_OPTIONS,
        "--day",
        "--window",
    ],
    backfill: ["--staging", *_ARCHIVE_OPTIONS, "--since", "--window"],
    run_day: [
        *_CATALOG_OPTIONS,
        "--staging",
        "--archive",
        "--day",
        "--seed",
        "--window",
    ],
    clean_up: ["--staging", "--archive", "--window"],
    deduplicate: _ARCHIVE_OPTIONS,
    repair_clock: _ARCHIVE_OPTIONS,
    release: [*_ARCHIVE_OPTIONS, "--window"],
    compact: [*_ARCHIVE_OPTIONS, "--day", "--subsystems"],
    expire: [*_ARCHIVE_OPTIONS, "--cold", "--before"],
    query: ["name", "--data", "--output"],
}

_OPTIONS = {
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "see the command 'list'",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--catalog-profile": {
        "help": "read the catalog through this database profile instead"
    },
    "--catalog-table": {
        "default": database_exchange.CATALOG_TABLE,
        "help": "the catalog's table in that database, optionally with its schema",
    },
    "--profile": {"required": True, "help": "profile of the staging database"},
    "--cold": {"required": True, "help": "folder of the cold archive"},
    "--before": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first instant to keep",
    },
    "--staging": {"required": True, "help": "folder of the staging area"},
    "--archive": {"required": True, "help": "folder of the archive"},
    "--namespace": {"help": "SQL database in which to register the yearly tables"},
    "--output": {"help": "folder for the tables that the query writes"},
    "--result": {
        "help": "write the result to this new Parquet table instead of showing its head"
    },
    "--day": {"required": True, "type": date.fromisoformat, "help": "UTC load day"},
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first UTC load day",
    },
    "--interval-start": {"required": True, "type": datetime.fromisoformat},
    "--subsystems": {
        "type": int,
        "nargs": "+",
        "choices": SUBSYSTEMS,
        "default": SUBSYSTEMS,
    },
    "--seed": {"type": int, "default": SEED, "help": "seed of the stand-in values"},
    "--strict": {"action": "store_true", "help": "let a rejected row fail its load"},
    "--window": {
        "type": datetime.fromisoformat,
        "nargs": 2,
        "metavar": ("START", "END"),
        "help": "admit only times from START up to END (UTC unless they say otherwise)",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if strict mode rejected a load, otherwise 0."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in named_queries().items():
            print(f"{name:26}{query_fn.__doc__.splitlines()[0]}")
        return 0
    try:
        result = args.run(spark or build_session(), args)
    except LoadsRefused as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and args.result:
        result.write.parquet(args.result)
    elif result is not None:
        result.show(truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattvault", description="Plant telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*options, "--result"]:
            _add_option(subparser, option)
    return parser


def _add_option(parser: argparse.ArgumentParser, option: str | tuple[str, ...]) -> None:
    if isinstance(option, str):
        parser.add_argument(option, **_OPTIONS[option])
        return
    group = parser.add_mutually_exclusive_group(required=True)
    for name in option:
        group.add_argument(name, **_OPTIONS[name] | {"required": False})


def _load_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.catalog_profile:
        database = Database.from_profile(spark, args.catalog_profile)
        return database_exchange.read_catalog(database, args.catalog_table)
    return PlantTables(spark, args.data).catalog()


def _archive(spark: SparkSession, args: Arguments, family: Family) -> Archive:
    return Archive(spark, args.archive, family, args.namespace)


def _parse_window(args: Arguments) -> TimeWindow | None:
    return TimeWindow(*map(unix_time, args.window)) if args.window else None
