"""Query signal history by time range, as of a point in time, or resampled to a regular grid."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lit, sequence, struct, when

from wattvault.functions.codes import code_like
from wattvault.functions.times import (
    ceil_to,
    epoch_seconds,
    floor_to,
    seconds_between,
    wall_clock,
)
from wattvault.model.loads import HOUR
from wattvault.model.schemas import LOAD, Family
from wattvault.operators.catalog import signal_units
from wattvault.operators.merge import select_comparison_columns
from wattvault.operators.readings import is_reading, last_reading
from wattvault.operators.series import second_means
from wattvault.operators.sizing import PartitionSizing


def scan_period(
    history: DataFrame,
    family: Family,
    start: datetime,
    end: datetime,
    zone: str,
    code_pattern: str,
) -> DataFrame:
    """Return the rows of matching signals in ``[start, end)``, given as local times in ``zone``.

    The range is applied as a filter on ``time`` so that the scan can skip files. Partition pruning
    is not safe here, because late-arriving rows are stored under the load that delivered them.
    """
    if start.tzinfo or end.tzinfo:
        raise ValueError(
            "give the period as wall-clock times, without a zone of their own"
        )
    start_epoch, end_epoch = (
        epoch_seconds(lit(bound.isoformat()).cast("timestamp_ntz"), zone)
        for bound in (start, end)
    )
    in_period = history.where((col("time") >= start_epoch) & (col("time") < end_epoch))
    return select_comparison_columns(
        in_period.where(code_like(code_pattern)), family
    ).select(*LOAD, wall_clock("time", zone).alias("local_time"), *family.reading)


def snapshot_at(history: DataFrame, catalog: DataFrame, as_of_time: int) -> DataFrame:
    """Return the latest reading per family and signal at ``as_of_time``, with its age and unit."""
    return (
        history.where(is_reading() & (col("time") <= as_of_time))
        .groupBy("family", "num_sign")
        .agg(last_reading())
        .join(signal_units(catalog), "num_sign", "left")
        .select(
            "family",
            "num_sign",
            "last.time",
            "last.mcs",
            col("last.data").cast("float").alias("data"),
            seconds_between("last.time", lit(as_of_time)).alias("age_seconds"),
            "dimension",
        )
    )


def forward_fill_onto_grid(events: DataFrame, step: int, max_age: int) -> DataFrame:
    """Forward-fill readings to multiples of ``step`` while their age is below ``max_age``."""
    age = seconds_between("time", "time_page")
    fill_times = sequence("time_page", col("time_page") + (max_age - 1), lit(step))
    return (
        events.where(is_reading())
        .groupBy("num_sign", ceil_to("time", step).alias("time_page"))
        .agg(last_reading())
        .select("num_sign", explode(fill_times).alias("time_page"), "last.*")
        .where(age < max_age)
        .groupBy("num_sign", "time_page")
        .agg(last_reading())
        .select("num_sign", "time_page", "last.*")
        .withColumn("age_seconds", age.cast("int"))
    )


def interpolate_onto_grid(
    history: DataFrame, step: int = HOUR, max_span: int = 2 * HOUR
) -> DataFrame:
    """Linearly interpolate each signal at multiples of ``step``.

    Gaps longer than ``max_span`` seconds are treated as outages and are not interpolated. Only the
    first and last point of each grid interval affect the result, so only those are sorted.
    """
    point = struct(col("time").cast("bigint").alias("time"), "data")
    before = col("before")
    after = col("after")
    tick = col("tick")
    sizing = PartitionSizing.measure(history)
    points = second_means(history, sizing).withColumn("cell", floor_to("time", step))
    endpoints = (
        sizing.spread(points, "num_sign", "cell")
        .groupBy("num_sign", "cell")
        .agg(F.min(point).alias("after"), F.max(point).alias("last"))
    )
    previous_point = lag("last").over(Window.partitionBy("num_sign").orderBy("cell"))
    cells = sizing.spread(endpoints, "num_sign").withColumn("before", previous_point)
    span = after.time - before.time
    can_fill = span <= max_span
    on_tick = after.time == tick
    first_tick = when(can_fill, floor_to(before.time, step) + step).otherwise(
        col("cell")
    )
    interpolated = (
        before.data + (after.data - before.data) * (tick - before.time) / span
    )
    return (
        cells.withColumn("tick", explode(sequence(first_tick, "cell", lit(step))))
        .where(on_tick | can_fill)
        .select(
            "num_sign",
            "tick",
            when(on_tick, after.data).otherwise(interpolated).alias("data"),
            when(on_tick, 0).otherwise(span).cast("int").alias("span_seconds"),
        )
    )
