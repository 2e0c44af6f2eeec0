"""Queries that retrieve, aggregate and downsample archived history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattvault.analytics import (
    deadband,
    energy,
    retrieval,
    rollups,
    sketches,
    states,
    trends,
)
from wattvault.functions.times import utc_day
from wattvault.model.loads import MINUTE, PLANT_ZONE, unix_time
from wattvault.model.schemas import ANALOG, DISCRETE
from wattvault.model.subsystems import FAST_ANALOG, SLOW_ANALOG
from wattvault.plans.common import output_folder, overwrite_and_read_table
from wattvault.runtime import materialize, union_all
from wattvault.sources.tables import PlantTables

SCANNED_PERIOD = (datetime(2025, 10, 25, 18), datetime(2025, 10, 27, 6))
SNAPSHOT_INSTANT = datetime.fromisoformat("2025-10-28T12:00Z")


def archive_range_scan(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = SCANNED_PERIOD,
    zone: str = PLANT_ZONE,
    code_pattern: str = FAST_ANALOG.code_pattern,
) -> DataFrame:
    """Return the analog rows matching a code pattern and a period in the plant's local time.

    Includes late-arriving rows, regardless of which load delivered them.
    """
    history_df = PlantTables(spark, data_dir).history(ANALOG)
    return retrieval.scan_period(history_df, ANALOG, *period, zone, code_pattern)


def plant_snapshot(
    spark: SparkSession, data_dir: str, instant: datetime = SNAPSHOT_INSTANT
) -> DataFrame:
    """Return the last known value of every signal as of ``instant``.

    Use ``age_seconds`` to identify stale values.
    """
    tables = PlantTables(spark, data_dir)
    return retrieval.snapshot_at(
        tables.all_history(), tables.catalog(), unix_time(instant)
    )


def state_from_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write snapshots at 150-second intervals for signals that only report changes.

    Values are forward-filled for up to ten minutes, after which the signal is treated as unknown.
    """
    events_df = PlantTables(spark, data_dir).events(ANALOG)
    snapshots_df = retrieval.forward_fill_onto_grid(
        events_df, SLOW_ANALOG.step, max_age=10 * MINUTE
    )
    return overwrite_and_read_table(
        snapshots_df, output, "carried_state", utc_day("time_page")
    )


def resample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample analog signals onto a common hourly grid so they can be compared.

    Values are linearly interpolated, except across gaps longer than two hours.
    """
    return retrieval.interpolate_onto_grid(PlantTables(spark, data_dir).history(ANALOG))


def analog_rollups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly, daily and monthly rollup tables for analog signals.

    Reports query these instead of the raw readings. Returns their union with a ``grain`` column.
    """
    history_df = PlantTables(spark, data_dir).history(ANALOG)
    root = output_folder(spark, output)
    hourly_df = overwrite_and_read_table(
        rollups.hourly_rollup(history_df), root, "rollup_hour", col("period_start")
    )
    daily_df = overwrite_and_read_table(
        rollups.daily_rollup(hourly_df), root, "rollup_day", col("period_start")
    )
    monthly_df = overwrite_and_read_table(
        rollups.monthly_rollup(daily_df), root, "rollup_month"
    )
    return union_all(
        df.select("num_sign", lit(grain).alias("grain"), *hourly_df.columns[1:])
        for grain, df in {
            "hour": hourly_df,
            "day": daily_df,
            "month": monthly_df,
        }.items()
    )


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each analog signal's mean, minimum and maximum over a trailing one-hour window."""
    return rollups.compute_rolling_statistics(
        PlantTables(spark, data_dir).history(ANALOG)
    )


def parameter_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per parameter and hour, with a column per electrical quantity.

    Each signal is averaged first, so high-frequency signals do not dominate the result.
    """
    tables = PlantTables(spark, data_dir)
    return rollups.pivot_by_parameter(tables.history(ANALOG), tables.catalog())


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy in megawatt-hours for each active-power signal.

    ``covered_seconds`` shows how much of the day is covered by data.
    """
    tables = PlantTables(spark, data_dir)
    return energy.compute_daily_energy(tables.history(ANALOG), tables.catalog())


def discrete_state_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each discrete signal's state intervals with their start and end times.

    Consecutive polls with the same state are merged into one interval.
    """
    intervals_df = states.build_state_intervals(
        PlantTables(spark, data_dir).history(DISCRETE)
    )
    return overwrite_and_read_table(
        intervals_df, output, "state_intervals", utc_day("start_time")
    )


def discrete_time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and occurrence count of each state per discrete signal and day.

    These running hours and operation counts are used for maintenance planning.
    """
    return states.compute_time_in_state(PlantTables(spark, data_dir).history(DISCRETE))


def deadband_compression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deadband-compressed analog history that omits small changes.

    Forward-filling the retained values reconstructs each day to within 5% of its range.
    """
    compressed_df = deadband.apply_deadband(
        PlantTables(spark, data_dir).history(ANALOG)
    )
    return overwrite_and_read_table(
        compressed_df, output, "thinned_history", utc_day("time")
    )


def trend_compression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vertices of a piecewise linear approximation of each analog signal's daily curve.

    Interpolating between them reconstructs each day to within 10% of its range. Returns all points
    with a ``kept`` flag.
    """
    history_df = PlantTables(spark, data_dir).history(ANALOG)
    points_df = materialize(trends.mark_trend_points(history_df), "points")
    overwrite_and_read_table(
        points_df.where("kept").drop("kept"), output, "trend_points", utc_day("time")
    )
    return points_df


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles per analog signal, with at most 1% rank error."""
    return sketches.compute_value_quantiles(
        PlantTables(spark, data_dir).history(ANALOG)
    )


def approx_load_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per archived load and merge them into approximate distinct counts.

    Each new load adds one sketch, so totals can be updated without rescanning the archive.
    """
    sketches_df = sketches.build_load_sketches(
        PlantTables(spark, data_dir).all_history()
    )
    return sketches.estimate_distinct_counts(
        overwrite_and_read_table(sketches_df, output, "load_sketches")
    )


def approx_busiest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty signals by archived row count."""
    return sketches.rank_signals_by_row_count(
        PlantTables(spark, data_dir).all_history()
    )
