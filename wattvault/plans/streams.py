"""Queries that run a streaming job over a table's files and return its output table.

Each query processes the available files and then stops. When rerun with the same ``output``, it
resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from wattvault.jobs.archiving import archive_staged
from wattvault.jobs.csv_staging import (
    bad_line_quarantine,
    close_streamed_days,
    delivered_loads,
    delivery_area,
)
from wattvault.model.loads import DECLARED_WINDOW
from wattvault.model.schemas import ANALOG, DISCRETE, LOAD, Family
from wattvault.operators.loads import count_per_load, loads_to_dataframe
from wattvault.operators.merge import StagedReadings
from wattvault.plans.common import output_folder
from wattvault.sources.archive import Archive
from wattvault.sources.tables import StreamingPlantTables, PlantTables
from wattvault.streaming import event_logs, live_tables, loading
from wattvault.streaming.daily_log import DailyLog
from wattvault.streaming.sinks import await_all


def stream_csv_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage CSV lines incrementally instead of in a daily batch.

    Each line is written exactly once, to the event, state or quarantine table.
    """
    root = output_folder(spark, output)
    await_all(
        loading.start_staging(
            StreamingPlantTables(spark, data_dir).delivered_lines(), root
        )
    )
    area = delivery_area(spark, root)
    staged = StagedReadings(ANALOG, area.events.read(), area.states.read())
    return staged.stacked().select(
        "line_id", "kind", *LOAD, "time_page", *ANALOG.reading
    )


def stream_day_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream CSV lines into staging, then finalize and archive each day.

    Returns per-load row counts for the quarantine, the staging tables and the archive.
    """
    root = output_folder(spark, output)
    lines_df = StreamingPlantTables(spark, data_dir).delivered_lines()
    await_all(loading.start_staging(lines_df, f"{root}/staging"))
    area = delivery_area(spark, f"{root}/staging")
    archive = Archive(spark, f"{root}/archive", ANALOG)
    loads = close_streamed_days(area, {load.load_day for load in delivered_loads(area)})
    staged = area.read(loads)
    archive_staged(staged, archive, DECLARED_WINDOW)
    return count_per_load(
        loads_to_dataframe(spark, loads),
        bad_lines=bad_line_quarantine(area).read(),
        event_rows=staged.events,
        state_rows=staged.states,
        pages=area.pages.read(),
        archived_rows=archive.read(loads),
    )


def stream_archive_analog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive staged analog rows incrementally instead of in a daily batch.

    The result matches the daily batch job, even with late-arriving or duplicate rows.
    """
    return _archive(spark, data_dir, output, ANALOG)


def stream_archive_discrete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive staged discrete rows incrementally, downcasting them to the archive types."""
    return _archive(spark, data_dir, output, DISCRETE)


def stream_latest_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest reading of each analog signal for current-state dashboards."""
    events_df = StreamingPlantTables(spark, data_dir).events(ANALOG)
    root = output_folder(spark, output)
    await_all(live_tables.start_current_values(events_df, root))
    return live_tables.get_current_values_table(spark, root).read().drop("bucket")


def stream_window_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each analog signal's hourly count, min, max and mean, including open windows."""
    events_df = StreamingPlantTables(spark, data_dir).events(ANALOG)
    root = output_folder(spark, output)
    await_all(live_tables.start_hourly_statistics(events_df, root))
    return (
        live_tables.get_hourly_statistics_table(spark, root)
        .read()
        .drop("reading_day", "bucket")
    )


def stream_discrete_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the log of discrete state changes in event-time order."""
    return _maintain_log(spark, data_dir, output, event_logs.build_change_log())


def stream_range_alarms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the log of alarms raised and cleared as analog values cross their unit's limits."""
    log = event_logs.build_alarm_log(PlantTables(spark, data_dir).catalog())
    return _maintain_log(spark, data_dir, output, log)


def stream_event_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the log of analog event bursts, which often accompany a plant disturbance."""
    return _maintain_log(spark, data_dir, output, event_logs.build_burst_log())


def _archive(
    spark: SparkSession, data_dir: str, output: str | None, family: Family
) -> DataFrame:
    staged = StreamingPlantTables(spark, data_dir).staged(family)
    archive = Archive(spark, output_folder(spark, output), family)
    await_all(loading.start_archiving(staged, archive, DECLARED_WINDOW))
    return archive.read().select(*family.archived)


def _maintain_log(
    spark: SparkSession, data_dir: str, output: str | None, log: DailyLog
) -> DataFrame:
    root = output_folder(spark, output)
    await_all(log.start(StreamingPlantTables(spark, data_dir).events(log.family), root))
    return log.read(spark, root)
