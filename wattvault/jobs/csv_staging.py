"""Bulk-load delivered CSV lines into the analog staging tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattvault.jobs.strict import publishable
from wattvault.model.loads import Load
from wattvault.model.schemas import ANALOG
from wattvault.model.subsystems import (
    FAST_ANALOG,
    RecordingMode,
    Subsystem,
    subsystem_ids,
)
from wattvault.operators.catalog import in_subsystem
from wattvault.operators.csv_lines import (
    BAD_LINE,
    LINE_READING,
    parse_lines,
    validate_lines,
)
from wattvault.operators.loads import in_loads, collect_loads
from wattvault.operators.merge import StagedReadings
from wattvault.operators.snapshots import sample_by_time, distinct_pages
from wattvault.runtime import run_concurrently
from wattvault.sources.intermediate import intermediate
from wattvault.sources.partitioned import PartitionedTable, get_load_partitions
from wattvault.sources.staging import StagingArea


def delivery_area(spark: SparkSession, root: str) -> StagingArea:
    """Return the analog staging area, with each reading's source ``line_id`` in the schema."""
    return StagingArea(spark, root, ANALOG, LINE_READING)


def bad_line_quarantine(area: StagingArea) -> PartitionedTable:
    """Return the quarantine table for invalid lines, with their raw text and rejection reason."""
    return area.table("bad_lines", BAD_LINE)


def stage_delivery(
    lines: DataFrame, root: str, subsystem: Subsystem, *, strict: bool = False
) -> StagingArea:
    """Stage all of an analog subsystem's loads in ``lines``, overwriting earlier attempts.

    If the subsystem delivers events, its state and page index are derived from them. If it
    delivers state, its event table stays empty.
    """
    if subsystem.recording not in (RecordingMode.EVENTS, RecordingMode.SNAPSHOTS):
        raise ValueError(f"subsystem {subsystem.id} delivers no CSV")
    area = delivery_area(lines.sparkSession, root)
    with intermediate(
        parse_lines(lines.where(in_subsystem(subsystem.id))), "parsed"
    ) as parsed:
        rejected = validate_lines(parsed).rejected
        with publishable(
            collect_loads(parsed), rejected, bad_line_quarantine(area), strict
        ) as loads:
            _publish(area, subsystem, parsed.where(in_loads(loads)), loads)
    return area


def delivered_loads(area: StagingArea) -> list[Load]:
    """Return the analog loads that have received at least one line, valid or invalid."""
    tables = area.events, area.states, bad_line_quarantine(area)
    filters = [{"sub_sys": sub_sys} for sub_sys in subsystem_ids(ANALOG)]
    return sorted(
        {
            Load(**partition)
            for table in tables
            for partition in table.partitions(filters)
        }
    )


def close_streamed_days(area: StagingArea, days: Collection[date]) -> list[Load]:
    """Finalize the streamed loads for ``days``, mark them as staged and return them.

    State and page indexes are derived from the events. Other days stay open. Closing a day is
    idempotent, except that a rerun picks up late-arriving lines.
    """
    loads = [load for load in delivered_loads(area) if load.load_day in days]
    event_loads = [load for load in loads if load.sub_sys == FAST_ANALOG.id]
    states = sample_by_time(area.events.read(get_load_partitions(event_loads)))
    with area.ledger.writing(loads):
        run_concurrently(
            area.spark,
            lambda: area.states.replace(states, get_load_partitions(event_loads)),
            lambda: area.replace_pages(
                distinct_pages(states), FAST_ANALOG, event_loads
            ),
        )
        area.create_missing_sides(loads)
    return loads


def _publish(
    area: StagingArea, subsystem: Subsystem, parsed: DataFrame, loads: list[Load]
) -> None:
    valid, rejected = validate_lines(parsed)
    staged = StagedReadings.unstack(ANALOG, valid)
    if subsystem.recording is RecordingMode.EVENTS:
        staged = StagedReadings(ANALOG, staged.events, sample_by_time(staged.events))
    with area.ledger.writing(loads):
        run_concurrently(
            area.spark,
            lambda: area.replace_readings(staged, loads),
            lambda: area.replace_pages(distinct_pages(staged.states), subsystem, loads),
            lambda: bad_line_quarantine(area).replace(
                rejected, get_load_partitions(loads)
            ),
        )
        area.create_missing_sides(loads)
