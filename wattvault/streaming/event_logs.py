"""Streaming logs of discrete state changes, range alarms and analog event bursts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    pmod,
)

from wattvault.functions.times import floor_to, seconds_between, utc_day
from wattvault.functions.units import range_zone
from wattvault.model.loads import DAY
from wattvault.model.schemas import ANALOG, DISCRETE
from wattvault.operators.catalog import known_units
from wattvault.operators.readings import last_reading
from wattvault.operators.sequences import state_changes, filter_by_previous
from wattvault.operators.slices import sliced_readings
from wattvault.streaming.buckets import READING_DAY_COL
from wattvault.streaming.daily_log import DailyLog, DailyLogResult, get_reading_columns

_CHANGE_COLUMNS = dict.fromkeys(
    ["num_sign", "time", "mcs", "new_state", "old_state", "quiet_seconds"], "bigint"
)
_ALARM_COLUMNS = {
    "num_sign": "bigint",
    "time": "int",
    "mcs": "int",
    "new_zone": "string",
    "old_zone": "string",
    "data": "float",
}
_BURST_COLUMNS = {
    "num_sign": "bigint",
    "start_time": "int",
    "end_time": "int",
    "readings": "bigint",
    "min_data": "float",
    "max_data": "float",
}
_BURST_AGGREGATIONS = {
    "start_time": F.min,
    "end_time": F.max,
    "readings": F.sum,
    "min_data": F.min,
    "max_data": F.max,
}


def build_change_log() -> DailyLog:
    """Build a log of discrete readings whose state differs from the previous one in event time."""

    def derive(
        readings_df: DataFrame, prev_carryover_df: DataFrame, days: Sequence[date]
    ) -> DailyLogResult:
        readings_df = readings_df.unionByName(prev_carryover_df)
        changes_df = state_changes(sliced_readings(readings_df)).withColumns(
            {
                "new_state": col("data"),
                "old_state": col("previous.data"),
                "quiet_seconds": seconds_between("previous.time", "time"),
                READING_DAY_COL: utc_day("time"),
            }
        )
        return DailyLogResult(changes_df, _get_end_of_day_readings(readings_df, days))

    return DailyLog(DISCRETE, _CHANGE_COLUMNS, get_reading_columns(DISCRETE), derive)


def build_alarm_log(catalog_df: DataFrame) -> DailyLog:
    """Build a log of analog readings that leave or re-enter their unit's range.

    Each signal is assumed to start in the normal range.
    """

    def derive(
        readings_df: DataFrame, prev_carryover_df: DataFrame, days: Sequence[date]
    ) -> DailyLogResult:
        readings_df = readings_df.unionByName(prev_carryover_df)
        monitored_readings = sliced_readings(readings_df, known_units(catalog_df))
        zone_cols = {
            "new_zone": range_zone("data"),
            "old_zone": range_zone("previous.data"),
        }
        alarms_df = filter_by_previous(
            monitored_readings, zone_cols["new_zone"] != zone_cols["old_zone"]
        )
        alarms_df = alarms_df.withColumns(
            {**zone_cols, READING_DAY_COL: utc_day("time")}
        )
        return DailyLogResult(alarms_df, _get_end_of_day_readings(readings_df, days))

    return DailyLog(ANALOG, _ALARM_COLUMNS, get_reading_columns(ANALOG), derive)


def build_burst_log(max_gap: int = 30, min_readings: int = 5) -> DailyLog:
    """Build a log of bursts: ``min_readings`` or more readings at most ``max_gap`` seconds apart.

    Bursts are partitioned by end date, so a reading just after midnight can move a burst out of
    the previous day's partition.
    """
    if not 0 < max_gap <= DAY:
        raise ValueError("max_gap must be between a second and a day")

    def derive(
        readings_df: DataFrame, prev_carryover_df: DataFrame, _days: Sequence[date]
    ) -> DailyLogResult:
        # Pre-aggregate: readings in the same max_gap-second bin always belong to the same burst.
        binned_df = (
            sliced_readings(readings_df)
            .groupBy(
                "num_sign",
                utc_day("time").alias(READING_DAY_COL),
                floor_to("time", max_gap),
            )
            .agg(
                F.min("time").alias("start_time"),
                F.max("time").alias("end_time"),
                count("*").alias("readings"),
                F.min("data").alias("min_data"),
                F.max("data").alias("max_data"),
            )
        )
        intraday_df = _merge_intervals(
            binned_df, ["num_sign", READING_DAY_COL], max_gap
        )
        is_near_midnight = (pmod("start_time", lit(DAY)) < max_gap) | (
            pmod("end_time", lit(DAY)) >= DAY - max_gap
        )
        boundary_df = (
            intraday_df.where(is_near_midnight)
            .drop(READING_DAY_COL)
            .unionByName(prev_carryover_df)
        )
        bursts_df = (
            _merge_intervals(boundary_df, ["num_sign"], max_gap)
            .unionByName(intraday_df.where(~is_near_midnight).drop(READING_DAY_COL))
            .where(col("readings") >= min_readings)
        )
        burst_window = Window.partitionBy("num_sign", "burst_no").orderBy("start_time")
        running_aggs = {
            name: agg_func(name).over(burst_window)
            for name, agg_func in _BURST_AGGREGATIONS.items()
        }
        carryover_df = _assign_burst_numbers(
            boundary_df, ["num_sign"], max_gap
        ).withColumns(running_aggs)
        partition_cols = {READING_DAY_COL: utc_day("end_time")}
        return DailyLogResult(
            bursts_df.withColumns(partition_cols),
            carryover_df.withColumns(partition_cols),
        )

    return DailyLog(ANALOG, _BURST_COLUMNS, _BURST_COLUMNS, derive, days_back=1)


def _get_end_of_day_readings(readings_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return each signal's latest reading as of the end of each day in ``days``."""
    daily_latest_df = readings_df.groupBy(
        "num_sign", utc_day("time").alias("since")
    ).agg(last_reading())
    valid_until = lead("since").over(Window.partitionBy("num_sign").orderBy("since"))

    def is_valid_on(day: Column) -> Column:
        return (day >= col("since")) & coalesce(day < col("until"), lit(True))

    valid_day = explode(F.filter(lit(list(days)), is_valid_on))
    return daily_latest_df.withColumn("until", valid_until).select(
        "num_sign", valid_day.alias(READING_DAY_COL), "last.*"
    )


def _assign_burst_numbers(
    intervals_df: DataFrame, group_cols: list[str], max_gap: int
) -> DataFrame:
    window = Window.partitionBy(group_cols).orderBy("start_time")
    gap_seconds = seconds_between(lag("end_time").over(window), "start_time")
    flagged_df = intervals_df.withColumn("breaks", gap_seconds > max_gap)
    return flagged_df.withColumn("burst_no", count_if("breaks").over(window))


def _merge_intervals(
    intervals_df: DataFrame, group_cols: list[str], max_gap: int
) -> DataFrame:
    burst_groups = _assign_burst_numbers(intervals_df, group_cols, max_gap).groupBy(
        *group_cols, "burst_no"
    )
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _BURST_AGGREGATIONS.items()
    )
    return burst_groups.agg(*agg_exprs).drop("burst_no")
