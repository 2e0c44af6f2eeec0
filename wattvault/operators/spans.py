"""Operators for the validity intervals of readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from wattvault.functions.times import floor_to, utc_day
from wattvault.model.loads import DAY


def split_at_midnight(df: DataFrame, until: Column) -> DataFrame:
    """Split each interval ``[time, until)`` into one row per UTC ``reading_day`` it overlaps.

    ``held_seconds`` is the overlap with that day. An empty interval yields one row with 0.
    """
    start = col("time").cast("bigint")
    end = col("_until")
    midnight = col("_midnight")
    last_second = greatest(start, end - 1)
    days = sequence(floor_to(start, DAY), floor_to(last_second, DAY), lit(DAY))
    overlap = least(end, midnight + DAY) - greatest(start, midnight)
    return (
        df.withColumn("_until", until.cast("bigint"))
        .withColumn("_midnight", explode(days))
        .select(
            *df.columns,
            utc_day(midnight).alias("reading_day"),
            overlap.alias("held_seconds")
        )
    )
