"""Queries that detect sensor faults and equipment anomalies."""

from pyspark.sql import DataFrame, SparkSession

from wattvault.analytics import (
    joint_anomalies,
    level_shifts,
    operating_limits,
    sensor_faults,
    states,
    switch_effects,
    switch_states,
    switching_sequences,
)
from wattvault.model.schemas import ANALOG, DISCRETE
from wattvault.plans.common import overwrite_and_read_table
from wattvault.sources.tables import PlantTables


def range_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals in which an analog signal was above or below its unit's range."""
    tables = PlantTables(spark, data_dir)
    return sensor_faults.find_range_excursions(tables.history(ANALOG), tables.catalog())


def stuck_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flatlines that last at least six hours and ten readings.

    Real measurements are noisy, so a constant value suggests a stuck sensor.
    """
    return sensor_faults.find_flatlines(PlantTables(spark, data_dir).history(ANALOG))


def spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect individual analog readings that are outliers relative to their ten neighbours."""
    return sensor_faults.find_spikes(PlantTables(spark, data_dir).history(ANALOG))


def clipped_operating_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each analog signal's normal operating range as a basis for alarm limits.

    Iterative sigma clipping excludes values more than three standard deviations from the mean, so
    faults do not widen the range.
    """
    return operating_limits.compute_sigma_clipped_limits(
        PlantTables(spark, data_dir).history(ANALOG)
    )


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each analog signal's history at level shifts.

    A change point marks a recalibration or new operating mode, so averaging across it is misleading.
    """
    return level_shifts.segment_by_level(PlantTables(spark, data_dir).history(ANALOG))


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly multivariate anomaly score across each parameter's analog signals.

    Detects faulty sensors that are still within range and identifies the most likely one.
    """
    tables = PlantTables(spark, data_dir)
    return joint_anomalies.score_hours(tables.history(ANALOG), tables.catalog())


def chattering_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten fastest-toggling discrete signals per day.

    Five or more state changes within a minute suggest a worn or loose contact.
    """
    return states.rank_chattering_signals(
        PlantTables(spark, data_dir).history(DISCRETE)
    )


def analog_at_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of related analog signals before and after each switching event.

    Shows whether the operation took effect, such as current dropping to zero when a breaker opens.
    """
    tables = PlantTables(spark, data_dir)
    discrete_df = tables.history(DISCRETE)
    analog_df = tables.history(ANALOG)
    return switch_effects.values_at_switchings(discrete_df, analog_df, tables.catalog())


def analog_by_switch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each analog signal's values across the states of its related switches."""
    tables = PlantTables(spark, data_dir)
    discrete_df = tables.history(DISCRETE)
    analog_df = tables.history(ANALOG)
    return switch_states.summarise_by_switch_state(
        discrete_df, analog_df, tables.catalog()
    )


def switching_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine frequent operating sequences of related switches and check each event against them.

    The sequences are written to a table. A ``departs`` verdict flags a deviation from the usual order.
    """
    tables = PlantTables(spark, data_dir)
    history_df = tables.history(DISCRETE)
    patterns_df, verdicts_df = switching_sequences.find_patterns(
        history_df, tables.catalog()
    )
    overwrite_and_read_table(patterns_df, output, "patterns")
    return verdicts_df
