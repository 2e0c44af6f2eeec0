"""Stage and archive rows as they arrive.

Rows are deduplicated against the target tables rather than the state store, so they may arrive
arbitrarily late and streaming state does not grow with history. The lookup reads only the
partitions for the batch's loads, and within them only the files that overlap the batch's range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wattvault.jobs.csv_staging import bad_line_quarantine, delivery_area
from wattvault.model.loads import Load, TimeWindow
from wattvault.model.schemas import ANALOG, LOAD
from wattvault.operators.admission import validate_readings
from wattvault.operators.csv_lines import parse_lines, validate_lines
from wattvault.operators.merge import StagedReadings, filter_new_rows
from wattvault.runtime import run_concurrently
from wattvault.sources.archive import Archive
from wattvault.sources.intermediate import intermediate
from wattvault.sources.partitioned import PartitionedTable, get_load_partitions
from wattvault.sources.staging import StagingArea
from wattvault.streaming.sinks import start_stream


def start_staging(
    lines_df: DataFrame, root: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append each incoming CSV line exactly once to the analog event, state or quarantine table.

    The stream cannot detect when a day's delivery is complete, so it never marks a load as staged.
    Call ``close_streamed_days`` once the delivery has finished.
    """
    staging_area = delivery_area(lines_df.sparkSession, root)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with intermediate(parse_lines(batch_df), "parsed") as parsed_df:
            _stage_lines(staging_area, parsed_df)

    return [
        start_stream(lines_df, f"{staging_area.path}/checkpoint", write_batch, every)
    ]


def start_archiving(
    staged: StagedReadings,
    archive: Archive,
    window: TimeWindow | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Deduplicate incoming event and state readings and write them to the archive or quarantine."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _archive_readings(archive, batch_df, window)

    return [
        start_stream(
            staged.readings(), f"{archive.path}/checkpoint", write_batch, every
        )
    ]


def _stage_lines(staging_area: StagingArea, parsed_df: DataFrame) -> None:
    loads, range_filter = _get_loads_and_range_filter(parsed_df, "line_id")
    valid_df, rejected_df = validate_lines(parsed_df)
    staged = StagedReadings.unstack(ANALOG, valid_df)

    def append_new_rows(table: PartitionedTable, df: DataFrame) -> None:
        table.append(
            filter_new_rows(
                df,
                table.read(get_load_partitions(loads)).where(range_filter),
                ["line_id"],
            )
        )

    run_concurrently(
        staging_area.spark,
        lambda: append_new_rows(staging_area.events, staged.events),
        lambda: append_new_rows(staging_area.states, staged.states),
        lambda: append_new_rows(bad_line_quarantine(staging_area), rejected_df),
    )


def _archive_readings(
    archive: Archive, batch_df: DataFrame, window: TimeWindow | None
) -> None:
    loads, range_filter = _get_loads_and_range_filter(batch_df, "time")
    valid_df, rejected_df = validate_readings(batch_df, archive.family, window)
    load_partitions = get_load_partitions(loads)
    key_cols = [*LOAD, *archive.family.reading]

    def append_valid_readings() -> None:
        if not archive.readings.partitions(load_partitions):
            archive.append(valid_df, distinct=True)
            return
        archived_df = archive.readings.read(load_partitions).where(range_filter)
        with intermediate(
            filter_new_rows(valid_df.distinct(), archived_df, key_cols), "new"
        ) as new_df:
            archive.append(new_df)

    archive.recover()
    run_concurrently(
        archive.spark,
        append_valid_readings,
        lambda: archive.add_to_quarantine(rejected_df, loads),
    )
    archive.declare_tables(loads)


def _get_loads_and_range_filter(
    batch_df: DataFrame, col_name: str
) -> tuple[list[Load], Column]:
    """Return the batch's loads and a filter covering its min/max range of ``col_name``."""
    load_ranges = (
        batch_df.groupBy(*LOAD).agg(F.min(col_name), F.max(col_name)).collect()
    )
    bounds = [bound for row in load_ranges for bound in row[2:] if bound is not None]
    range_filter = (
        col(col_name).between(min(bounds), max(bounds)) if bounds else lit(False)
    )
    return [Load(*row[:2]) for row in load_ranges], range_filter
