"""Downsample readings to fixed-interval means, so the time range bounds the rows per signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count, sort_array, struct

from wattvault.functions.times import floor_to
from wattvault.model.loads import HOUR
from wattvault.operators.readings import select_valid_readings
from wattvault.operators.sizing import PartitionSizing
from wattvault.operators.slices import SLICE, TimeSlicing, sliced_readings


def second_means(df: DataFrame, sizing: PartitionSizing | None = None) -> DataFrame:
    """Return the mean ``data`` of each signal's readings per ``time``."""
    readings = select_valid_readings(df)
    slicing = TimeSlicing.measure(readings, sizing=sizing)
    return slicing.per_second(readings, avg("data").alias("data"))


def hourly_totals(df: DataFrame, sizing: PartitionSizing | None = None) -> DataFrame:
    """Return each slice's ``total`` and ``readings`` count per ``hour``, partitioned by signal."""
    sizing = sizing or PartitionSizing.measure(df)
    return (
        sliced_readings(df, sizing=sizing)
        .groupBy("num_sign", SLICE, floor_to("time", HOUR).alias("hour"))
        .agg(F.sum("data").alias("total"), count("*").alias("readings"))
        .transform(sizing.gather, "num_sign")
    )


def hourly_means(df: DataFrame, sizing: PartitionSizing | None = None) -> DataFrame:
    """Return the mean ``level`` of each signal's readings per ``hour``, partitioned by signal."""
    return (
        hourly_totals(df, sizing)
        .groupBy("num_sign", "hour")
        .agg((F.sum("total") / F.sum("readings")).alias("level"))
    )


def collect_series(hourly_df: DataFrame) -> DataFrame:
    """Collect hourly means into one row per signal with the arrays ``hours`` and ``levels``."""
    points = sort_array(collect_list(struct("hour", "level")))
    return hourly_df.groupBy("num_sign").agg(
        points["hour"].alias("hours"), points["level"].alias("levels")
    )
