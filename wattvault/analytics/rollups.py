"""Aggregate analog history by period, by rolling window and by parameter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from wattvault.functions.times import floor_to, month_of, wall_clock
from wattvault.model.loads import HOUR
from wattvault.model.units import UNITS
from wattvault.operators.catalog import known_units, parameter_members
from wattvault.operators.crowding import salted_join
from wattvault.operators.readings import (
    READING_ORDER,
    select_valid_readings,
    value_aggregates,
)
from wattvault.operators.series import hourly_means
from wattvault.operators.sizing import PartitionSizing
from wattvault.operators.slices import TimeSlicing, sliced_readings


def hourly_rollup(history: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, stddev and first and last value per signal and UTC hour."""
    reading = struct(*READING_ORDER)
    return (
        sliced_readings(history)
        .groupBy("num_sign", floor_to("time", HOUR).alias("period_start"))
        .agg(
            *value_aggregates(),
            stddev_samp("data").alias("stddev_data"),
            F.min(reading)["data"].alias("first_data"),
            F.max(reading)["data"].alias("last_data"),
        )
        .withColumn("period_start", wall_clock("period_start"))
        .withColumn("stddev_data", _exact_stddev())
    )


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Aggregate an hourly rollup by day, without rescanning the readings."""
    return _merge_rollup(hourly, col("period_start").cast("date"))


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Aggregate a daily rollup by month, without rescanning the readings."""
    return _merge_rollup(daily, month_of("period_start"))


def compute_rolling_statistics(history: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Compute count, mean, min and max over the trailing ``seconds``, per signal and second.

    Only seconds in which the signal reported are returned.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense signal. Instead,
    time is split into blocks of the window's length. Each window is then a prefix of the current
    block plus a suffix of the previous one, and both are cumulative aggregates.
    """
    agg_funcs = {
        "readings": F.sum,
        "total": F.sum,
        "min_data": F.min,
        "max_data": F.max,
    }
    in_current_block = col("is_own")
    readings = select_valid_readings(history)
    sizing = PartitionSizing.measure(history)
    points = (
        TimeSlicing.measure(readings, sizing=sizing)
        .per_second(readings, *value_aggregates(), F.sum("data").alias("total"))
        .withColumn("is_own", explode(lit([True, False])))
        .withColumn(
            "block",
            floor_to("time", seconds) + when(in_current_block, 0).otherwise(seconds),
        )
        .withColumn("offset", pmod("time", lit(seconds)))
    )
    by_block = Window.partitionBy("num_sign", "block")
    prefix_window = by_block.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = by_block.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def partial_aggregates(name: str) -> tuple[Column, Column]:
        prefix = agg_funcs[name](when(in_current_block, col(name))).over(prefix_window)
        return prefix, agg_funcs[name](when(~in_current_block, col(name))).over(
            suffix_window
        )

    def rolling_sum(name: str) -> Column:
        prefix, suffix = partial_aggregates(name)
        return prefix + coalesce(suffix, lit(0))

    rolling_stats = sizing.spread(points, "num_sign", "block").select(
        "num_sign",
        "time",
        rolling_sum("readings").alias("readings"),
        (rolling_sum("total") / nullif(rolling_sum("readings"), lit(0))).alias(
            "mean_data"
        ),
        least(*partial_aggregates("min_data")).alias("min_data"),
        greatest(*partial_aggregates("max_data")).alias("max_data"),
        in_current_block,
    )
    return rolling_stats.where(in_current_block).drop("is_own")


def pivot_by_parameter(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pivot hourly means per parameter into one column per quantity, weighting signals equally."""
    sizing = PartitionSizing.measure(history)
    units = sizing.spread(known_units(catalog), "num_sign")
    hourly = hourly_means(history, sizing).join(units, "num_sign")
    quantity_means = [
        avg(when(col("dimension") == unit.symbol, col("level"))).alias(unit.quantity)
        for unit in UNITS
    ]
    return (
        salted_join(parameter_members(catalog), hourly, ["num_sign"], sizing=sizing)
        .withColumn("hour_start", wall_clock("hour"))
        .transform(sizing.spread, "kks_id_param", "hour_start")
        .groupBy("kks_id_param", "hour_start")
        .agg(F.count("*").alias("signals"), *quantity_means)
    )


def _merge_rollup(rollup: DataFrame, start_date: Column) -> DataFrame:
    """Aggregate a rollup into coarser periods identified by ``start_date``.

    The total sum of squared deviations is the within-group sum plus the between-group sum.
    """
    count = col("readings")
    mean = col("mean_data")
    period = Window.partitionBy("num_sign", "coarse_start")
    ss_within = coalesce(col("stddev_data") ** 2 * (count - 1), lit(0.0))
    ss_between = count * (mean - col("coarse_mean")) ** 2
    partials = rollup.withColumn("coarse_start", start_date.cast("timestamp_ntz"))
    return (
        PartitionSizing.measure(rollup)
        .spread(partials, "num_sign", "coarse_start")
        .withColumn(
            "coarse_mean", F.sum(count * mean).over(period) / F.sum(count).over(period)
        )
        .groupBy("num_sign", "coarse_start")
        .agg(
            F.sum(count).alias("readings"),
            F.min("min_data").alias("min_data"),
            F.max("max_data").alias("max_data"),
            F.max("coarse_mean").alias("mean_data"),
            sqrt(try_divide(F.sum(ss_within + ss_between), F.sum(count) - 1)).alias(
                "stddev_data"
            ),
            min_by("first_data", "period_start").alias("first_data"),
            max_by("last_data", "period_start").alias("last_data"),
        )
        .withColumnRenamed("coarse_start", "period_start")
        .withColumn("stddev_data", _exact_stddev())
    )


def _exact_stddev() -> Column:
    """Set the stddev to exactly 0 when all values are equal, removing floating-point error."""
    all_equal = (col("readings") > 1) & (col("min_data") == col("max_data"))
    return when(all_equal, 0.0).otherwise(col("stddev_data"))
