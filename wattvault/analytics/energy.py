"""Compute energy from active power readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from wattvault.model.loads import HOUR
from wattvault.model.units import ACTIVE_POWER
from wattvault.operators.catalog import signal_units
from wattvault.operators.sequences import with_neighbours
from wattvault.operators.slices import sliced_readings
from wattvault.operators.spans import split_at_midnight


def compute_daily_energy(
    history: DataFrame, catalog: DataFrame, max_hold_seconds: int = HOUR
) -> DataFrame:
    """Compute energy, covered seconds and time-weighted mean per active-power signal and UTC day.

    Each value is carried forward until the next reading, for at most ``max_hold_seconds``.
    """
    power_signals_df = (
        signal_units(catalog).where(col("dimension") == ACTIVE_POWER).select("num_sign")
    )
    spans_df = with_neighbours(
        sliced_readings(history, power_signals_df), col("time"), {"next_time": 1}
    )
    end_time = least("next_time", col("time").cast("bigint") + max_hold_seconds)
    megawatt_seconds = F.sum(col("data").cast("double") * col("held_seconds"))
    return (
        split_at_midnight(spans_df, end_time)
        .groupBy("num_sign", "reading_day")
        .agg(
            F.sum("held_seconds").alias("covered_seconds"),
            (megawatt_seconds / HOUR).alias("energy_mwh"),
            (megawatt_seconds / F.sum("held_seconds")).alias("mean_mw"),
        )
    )
