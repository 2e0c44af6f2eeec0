"""Detect faults in individual analog signals: range excursions, flatlines and spikes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, sort_array, when

from wattvault.functions.times import seconds_between
from wattvault.functions.units import NORMAL, range_zone
from wattvault.model.loads import HOUR
from wattvault.operators.catalog import known_units
from wattvault.operators.readings import READING
from wattvault.operators.sequences import WANTED, find_runs, with_neighbours
from wattvault.operators.slices import sliced_readings


def find_range_excursions(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find runs of readings outside the range of the signal's unit, each with its ``peak``."""
    readings = sliced_readings(history, known_units(catalog))
    side = col("label")
    return find_runs(readings, range_zone(), wanted=side != NORMAL).select(
        "num_sign",
        side.alias("side"),
        col("time").alias("start_time"),
        col("mcs").alias("start_mcs"),
        "end_time",
        "readings",
        when(side == "high", col("max_data")).otherwise(col("min_data")).alias("peak"),
    )


def find_flatlines(
    history: DataFrame, min_readings: int = 10, min_seconds: int = 6 * HOUR
) -> DataFrame:
    """Find runs of identical values that span at least ``min_readings`` and ``min_seconds``."""
    meets_min_duration = seconds_between("time", "end_time") >= min_seconds
    is_flatline = meets_min_duration & (col("readings") >= min_readings)
    return find_runs(sliced_readings(history), col("data"), wanted=is_flatline).select(
        "num_sign", col("time").alias("start_time"), "end_time", "data", "readings"
    )


def find_spikes(history: DataFrame, radius: int = 5, threshold: float = 6) -> DataFrame:
    """Detect spikes with a Hampel filter.

    The window holds a reading and ``radius`` readings on each side. The reading is a spike if it
    is more than ``threshold`` median absolute deviations (MAD) from the window median.
    """
    offsets = {
        f"_near_{radius + offset}": offset
        for offset in range(-radius, radius + 1)
        if offset
    }
    values = [col(name).cast("double") for name in ("data", *offsets)]
    median = col("window_median")
    mad = col("window_mad")
    is_outlier = (mad > 0) & (F.abs(values[0] - median) > threshold * mad)
    has_full_window = isnotnull("_near_0") & isnotnull(f"_near_{2 * radius}")

    def flag_spikes(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("window_median", _median(values))
            .withColumn(
                "window_mad", _median([F.abs(value - median) for value in values])
            )
            .withColumn(WANTED, has_full_window & is_outlier)
        )

    spikes = with_neighbours(
        sliced_readings(history), col("data"), offsets, assess=flag_spikes
    )
    return spikes.select(*READING, median, mad)


def _median(values: list[Column]) -> Column:
    """Return the median of an odd number of values.

    Uses a generator (``explode``) so that downstream filters do not re-evaluate the sort.
    """
    return explode(F.slice(sort_array(array(*values)), len(values) // 2 + 1, 1))
