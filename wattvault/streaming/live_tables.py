"""Streaming jobs that maintain current values and hourly statistics for analog signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattvault.functions.times import days_late, floor_to, utc_day, wall_clock
from wattvault.model.loads import HOUR
from wattvault.model.schemas import ANALOG
from wattvault.operators.readings import is_reading, last_reading, value_aggregates
from wattvault.runtime import run_concurrently
from wattvault.sources.partitioned import FileLayout, PartitionedTable
from wattvault.streaming.buckets import (
    BUCKET_COL,
    READING_DAY_COL,
    build_bucketed_table,
    get_signal_bucket,
)
from wattvault.streaming.daily_log import get_reading_columns
from wattvault.streaming.punctuality import (
    TOLERANCE_DAYS,
    is_on_time,
    write_side_output,
    get_side_output_table,
)
from wattvault.streaming.sinks import start_stream, upsert_rows


def get_current_values_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table maintained by ``start_current_values``."""
    columns = {
        "num_sign": "bigint",
        "time": "int",
        "time_normal": "timestamp_ntz",
        "mcs": "int",
        "data": "float",
        BUCKET_COL: "int",
    }
    return PartitionedTable(
        spark, f"{root}/values", columns, (BUCKET_COL,), FileLayout.COMPACT
    )


def start_current_values(
    events_df: DataFrame, root: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that upserts each signal's latest reading, with one state row per signal.

    Readings more than ``TOLERANCE_DAYS`` ahead of their load day are ignored. Otherwise, a future
    timestamp from a faulty clock would block further updates to that signal.
    """
    table = get_current_values_table(events_df.sparkSession, root)
    bucket = get_signal_bucket(events_df.sparkSession, root)
    latest_df = (
        events_df.where(is_reading() & (days_late() >= -TOLERANCE_DAYS))
        .groupBy("num_sign")
        .agg(last_reading())
        .select("num_sign", "last.*")
        .withColumns({"time_normal": wall_clock("time"), BUCKET_COL: bucket})
    )

    def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
        upsert_rows(table, updates_df, ["num_sign"])

    return [start_stream(latest_df, f"{root}/checkpoint", write_batch, every)]


def get_hourly_statistics_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table maintained by ``start_hourly_statistics``."""
    columns = {
        "num_sign": "bigint",
        "hour_start": "timestamp_ntz",
        "readings": "bigint",
        "min_data": "float",
        "max_data": "float",
        "mean_data": "double",
    }
    return build_bucketed_table(spark, f"{root}/statistics", columns)


def start_hourly_statistics(
    events_df: DataFrame, root: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain each signal's hourly count, min, max and mean over deduplicated readings.

    Readings are stored in a table rather than the state store, so loads may arrive out of order or
    arbitrarily late. Each batch recomputes only the hours it spans in the partitions it appends to.
    """
    spark = events_df.sparkSession
    statistics_table = get_hourly_statistics_table(spark, root)
    side_output = get_side_output_table(spark, root, ANALOG)
    readings_table = build_bucketed_table(
        spark, f"{root}/readings", get_reading_columns(ANALOG)
    )
    partition_cols = {
        READING_DAY_COL: utc_day("time"),
        BUCKET_COL: get_signal_bucket(spark, root),
    }
    hour = floor_to("time", HOUR)

    def update_statistics(incoming_df: DataFrame) -> None:
        hour_ranges = incoming_df.groupBy(*partition_cols).agg(
            F.min(hour).alias("first"), F.max(hour).alias("last")
        )
        if not (hour_ranges := hour_ranges.collect()):
            return
        readings_table.append(incoming_df)
        min_hour = min(row.first for row in hour_ranges)
        max_hour = max(row.last for row in hour_ranges)
        statistics_df = (
            readings_table.read(
                {name: row[name] for name in partition_cols} for row in hour_ranges
            )
            .where(col("time").between(min_hour, max_hour + HOUR - 1))
            .distinct()
            .groupBy("num_sign", wall_clock(hour).alias("hour_start"), *partition_cols)
            .agg(*value_aggregates())
        )
        upsert_rows(statistics_table, statistics_df, ["num_sign", "hour_start"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.where(is_reading() & is_on_time()).withColumns(
            partition_cols
        )
        run_concurrently(
            spark,
            lambda: update_statistics(incoming_df),
            lambda: write_side_output(side_output, batch_df, batch_id),
        )

    return [start_stream(events_df, f"{root}/checkpoint", write_batch, every)]
