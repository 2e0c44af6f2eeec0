"""Analyse discrete signal history: state intervals, time in state and chatter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    row_number,
    struct,
)

from wattvault.functions.times import utc_day
from wattvault.model.loads import MINUTE
from wattvault.operators.readings import READING
from wattvault.operators.sequences import (
    with_row_number,
    find_runs,
    state_changes,
    with_neighbours,
)
from wattvault.operators.slices import SLICE, sliced_readings
from wattvault.operators.spans import split_at_midnight
from wattvault.runtime import materialize


def build_state_intervals(history: DataFrame) -> DataFrame:
    """Build each signal's consecutive state intervals; the last interval is open-ended."""
    runs = find_runs(sliced_readings(history), col("data"))
    runs = materialize(runs.select(*READING, SLICE, "readings"), "runs")
    numbered_runs = with_row_number(runs, "run_no")
    return with_neighbours(numbered_runs, struct("time", "mcs"), {"next": 1}).select(
        "num_sign",
        "run_no",
        "data",
        col("time").alias("start_time"),
        col("mcs").alias("start_mcs"),
        col("next.time").alias("end_time"),
        col("next.mcs").alias("end_mcs"),
        "readings",
    )


def compute_time_in_state(history: DataFrame) -> DataFrame:
    """Compute the duration in seconds and the entry count per signal, UTC day and state."""
    readings = with_neighbours(
        sliced_readings(history), struct("time", "data"), {"previous": -1, "next": 1}
    )
    is_entry = (col("data") != col("previous.data")) & (
        col("reading_day") == utc_day("time")
    )
    return (
        split_at_midnight(readings, until=coalesce("next.time", "time"))
        .groupBy("num_sign", "reading_day", "data")
        .agg(
            F.sum("held_seconds").alias("held_seconds"),
            count_if(is_entry).alias("entries"),
        )
        .where((col("held_seconds") > 0) | (col("entries") > 0))
    )


def rank_chattering_signals(
    history: DataFrame, seconds: int = MINUTE, min_rate: int = 5, top_n: int = 10
) -> DataFrame:
    """Rank each day's ``top_n`` signals by their peak state change count in a rolling window.

    The window length, ``seconds``, must not exceed one day.
    """
    time = col("time")
    # Changes just before midnight also count toward the rates of the next day.
    days = array_distinct(array(utc_day(time), utc_day(time + seconds - 1)))
    by_signal_day = Window.partitionBy("num_sign", "reading_day")
    rate = F.sum("count").over(by_signal_day.orderBy(time).rangeBetween(1 - seconds, 0))
    rank_window = Window.partitionBy("reading_day").orderBy(
        desc("peak_rate"), desc("changes"), "num_sign"
    )
    return (
        state_changes(sliced_readings(history))
        .groupBy("num_sign", time.cast("bigint").alias("time"))
        .count()
        .withColumn("reading_day", explode(days))
        .withColumn("rate", rate)
        .where(col("reading_day") == utc_day(time))
        .groupBy("reading_day", "num_sign")
        .agg(F.max("rate").alias("peak_rate"), F.sum("count").alias("changes"))
        .where(col("peak_rate") >= min_rate)
        .withColumn("day_rank", row_number().over(rank_window))
        .where(col("day_rank") <= top_n)
        .select("reading_day", "day_rank", "num_sign", "peak_rate", "changes")
    )
