"""Reports on gaps in the archive: missing time grid slots and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    isnotnull,
    lag,
    lead,
    sequence,
    when,
)

from wattvault.functions.times import day_number, floor_to, seconds_between
from wattvault.model.loads import DAY, HOUR
from wattvault.model.subsystems import SUBSYSTEMS
from wattvault.operators.grid import grid_step


def completeness(history_df: DataFrame) -> DataFrame:
    """Return each signal's daily fraction of grid slots with data, from its first to last day."""
    signal_keys = ["sub_sys", "num_sign"]
    step = grid_step()
    daily_counts_df = (
        history_df.where(isnotnull("num_sign") & isnotnull("data"))
        .where(col("sub_sys").isin(*SUBSYSTEMS))
        .select(*signal_keys, floor_to("time", step).alias("slot"))
        .distinct()
        .groupBy(*signal_keys, day_number("slot").cast("int").alias("filled_day"))
        .count()
    )
    next_day = lead("filled_day").over(
        Window.partitionBy(signal_keys).orderBy("filled_day")
    )
    filled_slots = when(col("day") == col("filled_day"), col("count")).otherwise(0)
    return (
        daily_counts_df.withColumn("until", coalesce(next_day - 1, "filled_day"))
        .withColumn("day", explode(sequence("filled_day", "until")))
        .select(
            *signal_keys,
            date_from_unix_date("day").alias("reading_day"),
            (DAY / step).cast("int").alias("expected_slots"),
            filled_slots.alias("filled_slots"),
        )
        .withColumn("completeness", col("filled_slots") / col("expected_slots"))
    )


def outages(history_df: DataFrame, threshold_seconds: int = 2 * HOUR) -> DataFrame:
    """Return gaps longer than ``threshold_seconds`` between consecutive rows of a signal.

    Such a gap cannot fit inside a time bucket of that length, so only the min and max time of each
    bucket need to be sorted.
    """
    signal_keys = ["family", "num_sign"]
    buckets_df = (
        history_df.dropna(subset=["num_sign"])
        .groupBy(*signal_keys, floor_to("time", threshold_seconds).alias("bucket"))
        .agg(F.min("time").alias("gap_end"), F.max("time").alias("last_time"))
    )
    gap_start = lag("last_time").over(Window.partitionBy(signal_keys).orderBy("bucket"))
    return (
        buckets_df.select(*signal_keys, gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(col("gap_seconds") > threshold_seconds)
    )
