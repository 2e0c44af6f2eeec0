"""Transformations from staged rows to archive rows, exposed as separate queries for inspection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from wattvault.functions import names
from wattvault.functions.codes import is_overlong, pad_code
from wattvault.functions.numbers import to_state_code
from wattvault.functions.times import day_start, epoch_seconds, wall_clock
from wattvault.jobs.narrowing import narrowing_quarantine, narrow_staged
from wattvault.model.loads import DAY, HOUR, PLANT_ZONE, Load
from wattvault.model.schemas import ANALOG, CODE, DISCRETE, LOAD, with_page
from wattvault.model.subsystems import FAST_ANALOG, SUBSYSTEMS
from wattvault.operators import snapshots
from wattvault.operators.admission import validate_readings
from wattvault.operators.catalog import in_subsystem
from wattvault.operators.grid import grid_step, poll_time
from wattvault.operators.merge import select_comparison_columns
from wattvault.plans.common import SEED, output_folder
from wattvault.sources.tables import PlantTables

SCANNED_LOAD = Load(FAST_ANALOG.id, date(2025, 11, 2))


def staged_day_scan(
    spark: SparkSession, data_dir: str, load: Load = SCANNED_LOAD
) -> DataFrame:
    """Read the staged events and states of one load, skipping the files of other loads."""
    staged = PlantTables(spark, data_dir).staged(SUBSYSTEMS[load.sub_sys].family)
    return staged.only([load]).stacked()


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the analog state columns in bulk-load order."""
    return (
        PlantTables(spark, data_dir).states(ANALOG).select(*with_page(ANALOG.reading))
    )


def filter_time_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter analog events to those aligned to a 5-second boundary."""
    return (
        PlantTables(spark, data_dir).events(ANALOG).where(snapshots.on_page_boundary())
    )


def event_to_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive analog state from the events on a 5-second boundary."""
    return snapshots.sample_by_time(PlantTables(spark, data_dir).events(ANALOG))


def state_to_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive discrete events from the polled state."""
    return snapshots.as_events(PlantTables(spark, data_dir).states(DISCRETE))


def time_pages_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct 5-second boundaries that have an event, per analog load."""
    return snapshots.distinct_pages(event_to_state(spark, data_dir))


def time_pages_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the fast analog subsystem's time pages to both analog subsystems."""
    pages_df = time_pages_distinct(spark, data_dir).where(in_subsystem(FAST_ANALOG.id))
    return snapshots.replicate_pages(pages_df, FAST_ANALOG.page_index_of)


def time_pages_from_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 24 hourly time pages for each load that has discrete state rows."""
    loads_df = PlantTables(spark, data_dir).states(DISCRETE).select(*LOAD).distinct()
    return snapshots.grid_pages(loads_df, HOUR)


def time_jitter(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Add a poll time with seeded jitter to each hourly time page of the discrete loads."""
    pages_df = time_pages_from_grid(spark, data_dir)
    return pages_df.withColumn("time", poll_time(HOUR, seed).cast("int"))


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the time grid of each staged load at its subsystem's sampling interval."""
    loads_df = _read_staged_loads(spark, data_dir).where(
        col("sub_sys").isin(*SUBSYSTEMS)
    )
    return snapshots.grid_pages(loads_df, grid_step())


def day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first and last second of each staged load's day and count the rows in range."""
    first_second = day_start("load_day")
    last_second = first_second + DAY - 1
    return (
        PlantTables(spark, data_dir)
        .all_staged()
        .groupBy(*LOAD)
        .agg(
            first_second.alias("first_second"),
            last_second.alias("last_second"),
            count("*").alias("row_count"),
            count_if(col("time").between(first_second, last_second)).alias(
                "rows_within"
            ),
        )
    )


def table_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table names used at each pipeline step for each staged load."""
    name_templates = {
        "event_table": names.EVENT_TABLE,
        "state_table": names.STATE_TABLE,
        "page_table": names.PAGE_TABLE,
        "merged_table": names.MERGED_TABLE,
        "external_table": names.EXTERNAL_TABLE,
        "archive_table": names.ARCHIVE_TABLE,
    }
    name_exprs = {
        column: template.per_row() for column, template in name_templates.items()
    }
    return _read_staged_loads(spark, data_dir).withColumns(name_exprs)


def merge_analog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate the events and states of each analog load."""
    return PlantTables(spark, data_dir).staged(ANALOG).merged()


def merge_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate the events and states of each discrete load."""
    return PlantTables(spark, data_dir).staged(DISCRETE).merged()


def narrow_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Downcast discrete events and states to the archive types; return valid and rejected rows.

    If a value cannot be downcast, the entire row is quarantined and returned with its
    ``bad_column`` and null values. In strict mode, such a row raises an error.
    """
    raw_staged = PlantTables(spark, data_dir).staged(DISCRETE)
    area = narrow_staged(raw_staged, output_folder(spark, output), strict=strict)
    valid_df = area.read().stacked().select("kind", *LOAD, *with_page(DISCRETE.reading))
    rejected_df = (
        narrowing_quarantine(area)
        .read()
        .select("kind", *LOAD, "num_sign", "bad_column")
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def value_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged state code cast to its intermediate float and back to an archive code."""
    float_value = col("data").cast("float")
    events_df = (
        PlantTables(spark, data_dir)
        .events(DISCRETE)
        .select(*LOAD, "num_sign", "time", "data")
    )
    return events_df.withColumns(
        {"transit_data": float_value, "archive_data": to_state_code(float_value)}
    )


def fixed_width_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the code of each discrete event to the fixed width; overlong codes become null."""
    events_df = (
        PlantTables(spark, data_dir)
        .events(DISCRETE)
        .select(*LOAD, "num_sign", "time", CODE)
    )
    return events_df.withColumn(
        "padded_code", pad_code(when(~is_overlong(), col(CODE)))
    )


def archive_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid analog events to the archive schema."""
    events_df = PlantTables(spark, data_dir).events(ANALOG)
    return validate_readings(
        select_comparison_columns(events_df, ANALOG), ANALOG
    ).admitted


def epoch_to_timestamp(
    spark: SparkSession, data_dir: str, zone: str = PLANT_ZONE
) -> DataFrame:
    """Convert each analog event's epoch time to UTC and plant-local timestamps."""
    events_df = (
        PlantTables(spark, data_dir).events(ANALOG).select(*LOAD, "num_sign", "time")
    )
    timestamp_exprs = {
        "time_normal": wall_clock("time"),
        "local_time": wall_clock("time", zone),
    }
    return events_df.withColumns(timestamp_exprs)


def timestamp_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored timestamp of each discrete archive row back to epoch seconds."""
    history_df = PlantTables(spark, data_dir).history(DISCRETE)
    seconds = epoch_seconds("time_normal").alias("normal_seconds")
    return history_df.select(*LOAD, "num_sign", "time", "time_normal", seconds)


def _read_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return PlantTables(spark, data_dir).all_staged().select(*LOAD).distinct()
