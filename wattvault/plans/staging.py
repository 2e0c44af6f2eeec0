"""Queries that stage loads from the catalog, CSV deliveries and tables with 64-bit columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wattvault.jobs.csv_staging import stage_delivery
from wattvault.jobs.grid_staging import catch_up_staging, stage_day, stage_loads
from wattvault.jobs.narrowing import narrow_staged
from wattvault.model.loads import FIRST_LOAD_DAY, Load
from wattvault.model.schemas import ANALOG, DISCRETE, LOAD, PAGE
from wattvault.model.subsystems import (
    FAST_ANALOG,
    ONE_HERTZ_ANALOG,
    SLOW_ANALOG,
    Subsystem,
    subsystem_ids,
)
from wattvault.operators.csv_lines import parse_lines, validate_lines
from wattvault.operators.merge import StagedReadings
from wattvault.operators.snapshots import (
    on_page_boundary,
    page_index,
    sample_by_position,
)
from wattvault.plans.common import SEED, output_folder
from wattvault.sources.partitioned import FileLayout, PartitionedTable
from wattvault.sources.staging import StagingArea
from wattvault.sources.tables import PlantTables

CATCH_UP_THROUGH = date(2025, 11, 5)


def stage_analog_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = FIRST_LOAD_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Generate and stage one day of fast analog readings at 5-second intervals.

    The values are seeded synthetic data, so downstream jobs can run at full volume without a live
    plant. Also writes states and time pages. Returns the events.
    """
    return _stage_seeded_day(
        spark, data_dir, output, FAST_ANALOG, day, seed
    ).events.drop(*LOAD)


def stage_analog_states(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = FIRST_LOAD_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Generate and stage one day of slow analog snapshots at 150-second intervals.

    This subsystem has no events, but an empty event table is written so that the merge needs no
    special case. Returns the states.
    """
    return _stage_seeded_day(
        spark, data_dir, output, SLOW_ANALOG, day, seed
    ).states.drop(*LOAD)


def stage_analog_strided(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = FIRST_LOAD_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Generate and stage one day of fast analog readings at 1 Hz, and downsample by row position.

    Unlike time-based sampling, this staggers the signals across seconds. Returns the sampled states.
    """
    return _stage_seeded_day(
        spark, data_dir, output, ONE_HERTZ_ANALOG, day, seed
    ).states.drop(*LOAD)


def stage_discrete(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = FIRST_LOAD_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Generate and stage one day of hourly polls for both discrete subsystems.

    Each poll reads all signals at the same seeded offset within its hour. Also writes events and
    time pages. Returns the states.
    """
    root = output_folder(spark, output)
    loads = [Load(sub_sys, day) for sub_sys in subsystem_ids(DISCRETE)]
    stage_loads(PlantTables(spark, data_dir).catalog(), root, loads, seed)
    return StagingArea(spark, root, DISCRETE).read(loads).states.drop("load_day")


def stage_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date = FIRST_LOAD_DAY,
    last: date = CATCH_UP_THROUGH,
    seed: int = SEED,
) -> DataFrame:
    """Backfill missed or unsuccessful staging runs.

    The scheduler's run log determines which loads are pending. Returns the rows written per load.
    """
    tables = PlantTables(spark, data_dir)
    root = output_folder(spark, output)
    return catch_up_staging(tables.catalog(), tables.run_log(), root, first, last, seed)


def stage_csv_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage the fast analog subsystem's CSV lines as events, states and time pages.

    Invalid lines are quarantined. Returns the events, with ``time_page`` set on those that are also
    state rows.
    """
    events_df = _stage_lines(spark, data_dir, output, FAST_ANALOG, strict).events
    time_page = when(on_page_boundary(), col("time")).alias("time_page")
    return events_df.select("line_id", "load_day", time_page, *ANALOG.reading)


def stage_csv_states(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage the slow analog subsystem's CSV lines as states.

    Invalid lines are quarantined. Timestamps are not validated until the rows are archived.
    """
    states_df = _stage_lines(spark, data_dir, output, SLOW_ANALOG, strict).states
    return states_df.select("line_id", "load_day", "time_page", *ANALOG.reading)


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation errors in a CSV delivery without loading it.

    Returns one row per invalid line, with its first error and field, to send to the data producer.
    """
    rejected_df = validate_lines(
        parse_lines(PlantTables(spark, data_dir).delivered_lines())
    ).rejected
    return rejected_df.select("line_id", *LOAD, "reason", "bad_field")


def narrow_discrete_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Downcast the 64-bit discrete tables to the archive types and restage them.

    If a value would overflow, the entire row is quarantined. Returns valid rows with their ``kind``.
    """
    raw_staged = PlantTables(spark, data_dir).staged(DISCRETE)
    narrowed_df = (
        narrow_staged(raw_staged, output_folder(spark, output), strict=strict)
        .read()
        .stacked()
    )
    return narrowed_df.select("kind", *LOAD, "time_page", *DISCRETE.reading)


def stride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample staged analog events to states, taking every fifth row in a deterministic order.

    Useful for events with irregular timestamps, which rarely align to a page boundary.
    """
    return sample_by_position(PlantTables(spark, data_dir).events(ANALOG), ANALOG)


def time_page_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an index of snapshot timestamps for each staged load.

    Viewers use this index to navigate a day without scanning its state rows.
    """
    tables = PlantTables(spark, data_dir)
    root = output_folder(spark, output)
    index_table = PartitionedTable(
        spark, f"{root}/pages", {**LOAD, **PAGE}, tuple(LOAD), FileLayout.COMPACT
    )
    index_table.replace(page_index(tables.events(ANALOG), tables.states(DISCRETE)))
    return index_table.read()


def _stage_seeded_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    subsystem: Subsystem,
    day: date,
    seed: int,
) -> StagedReadings:
    catalog_df = PlantTables(spark, data_dir).catalog()
    area = stage_day(catalog_df, output_folder(spark, output), subsystem, day, seed)
    return area.read([Load(subsystem.id, day)])


def _stage_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    subsystem: Subsystem,
    strict: bool,
) -> StagedReadings:
    lines_df = PlantTables(spark, data_dir).delivered_lines()
    area = stage_delivery(
        lines_df, output_folder(spark, output), subsystem, strict=strict
    )
    return area.read().where(col("sub_sys") == subsystem.id)
