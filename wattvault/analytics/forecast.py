"""Day-ahead forecasts of hourly means."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    map_from_entries,
    median,
    pmod,
    struct,
    try_element_at,
    when,
)

from wattvault.functions.times import day_number, wall_clock
from wattvault.model.loads import DAY, HOUR
from wattvault.operators.series import hourly_means


def forecast_day(history: DataFrame, day_start: int, min_hours: int = 48) -> DataFrame:
    """Return forecast, baseline and actual values for the 24 hours from Unix time ``day_start``.

    The forecast is the signal's level over its last ``min_hours`` hours plus an hour-of-day
    seasonal offset. Both are medians, which makes them robust to spikes and error values. The
    baseline is the simple mean. Both models train only on readings before ``day_start`` (midnight).
    """
    signal_window = Window.partitionBy("num_sign")
    is_train = col("hour") < day_start
    train_level = when(is_train, col("level"))
    # Each sort buffers a task's rows. Sorting newest first by day and hour serves two windows.
    is_recent = (
        count(train_level).over(signal_window.orderBy("days_back", desc("hour")))
        <= min_hours
    )
    daily_median = median(train_level).over(Window.partitionBy("num_sign", "days_back"))
    seasonality = median("swing").over(Window.partitionBy("num_sign", "time_of_day"))
    models_df = (
        hourly_means(history.where(col("time") < day_start + DAY))
        .withColumn("time_of_day", pmod(col("hour") - day_start, lit(DAY)))
        .withColumn("days_back", -day_number("hour"))
        .withColumn("is_recent", is_recent)
        .withColumn("swing", train_level - daily_median)
        .withColumn("shape", seasonality)
        .groupBy("num_sign")
        .agg(
            count(train_level).alias("train_hours"),
            avg(train_level).alias("baseline"),
            median(when(col("is_recent"), train_level - col("shape"))).alias(
                "recent_level"
            ),
            _map_by_time_of_day(col("shape")).alias("shapes"),
            _map_by_time_of_day(when(~is_train, col("level"))).alias("actuals"),
        )
        .where(col("train_hours") >= min_hours)
    )
    seasonal_offset = coalesce(try_element_at("shapes", "time_of_day"), lit(0.0))
    hour_offsets = lit(list(range(0, DAY, HOUR))).cast("array<bigint>")
    return models_df.withColumn("time_of_day", explode(hour_offsets)).select(
        "num_sign",
        wall_clock(col("time_of_day") + day_start).alias("hour_start"),
        try_element_at("actuals", "time_of_day").alias("actual"),
        "baseline",
        (col("recent_level") + seasonal_offset).alias("forecast"),
    )


def compute_forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute each signal's forecast and baseline mean absolute error over hours with actuals."""
    return forecasts_df.groupBy("num_sign").agg(
        count("actual").alias("hours"),
        *(
            avg(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "baseline")
        ),
    )


def _map_by_time_of_day(value: Column) -> Column:
    entry = when(value.isNotNull(), struct("time_of_day", value))
    return map_from_entries(collect_set(entry))
