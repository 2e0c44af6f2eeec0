"""Pre-merge reports on staged rows that will be rejected, deduplicated or kept despite conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
)

from wattvault.model.loads import TimeWindow
from wattvault.model.schemas import LOAD
from wattvault.operators.admission import time_rejection_reason
from wattvault.operators.crowding import salted_join
from wattvault.operators.merge import (
    EVENT,
    STATE,
    StagedReadings,
    select_comparison_columns,
)
from wattvault.operators.readings import is_reading
from wattvault.runtime import materialize


def outside_window(staged_df: DataFrame, window: TimeWindow) -> DataFrame:
    """Return staged rows whose time is null or outside ``window``, with source table and reason."""
    # Filter on a plain comparison rather than the rejection reason, so predicate pushdown can skip
    # files that are entirely inside the window.
    is_outside = isnull("time") | ~col("time").between(window.start, window.end - 1)
    return staged_df.where(is_outside).select(
        concat_ws("_", "family", "kind").alias("source_table"),
        *LOAD,
        "num_sign",
        "time",
        "mcs",
        time_rejection_reason(window).alias("reason"),
    )


def event_state_overlap_counts(staged: StagedReadings) -> DataFrame:
    """Count each load's distinct event-only, state-only and common rows, and duplicates per kind."""
    event_count = col(EVENT)
    state_count = col(STATE)
    return (
        select_comparison_columns(staged.stacked(), staged.family, "kind")
        .groupBy(*LOAD, *staged.family.reading)
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in (EVENT, STATE)))
        .groupBy(*LOAD)
        .agg(
            count_if(state_count == 0).alias("event_only"),
            count_if(event_count == 0).alias("state_only"),
            count_if((event_count > 0) & (state_count > 0)).alias("in_both"),
            (F.sum(event_count) - count_if(event_count > 0)).alias("event_repeats"),
            (F.sum(state_count) - count_if(state_count > 0)).alias("state_repeats"),
        )
    )


def conflicting_values(staged: StagedReadings) -> DataFrame:
    """Return timestamps at which a signal has multiple distinct finite values, across all loads."""
    reading_keys = ["sub_sys", "num_sign", "time", "mcs"]
    readings_df = staged.stacked().where(is_reading())
    # Distinct counts are expensive and conflicts are rare, so detect them with min/max first.
    ranges_df = readings_df.groupBy(reading_keys).agg(
        F.min("data").alias("min_data"),
        F.max("data").alias("max_data"),
        count("*").alias("row_count"),
    )
    conflicts_df = materialize(
        ranges_df.where(col("min_data") < col("max_data")), "conflicts"
    )
    return (
        salted_join(readings_df, conflicts_df, reading_keys)
        .groupBy(conflicts_df.columns)
        .agg(
            count_distinct("data").alias("value_count"),
            count_distinct("load_day").alias("loads"),
        )
        .select(
            *reading_keys, "value_count", "min_data", "max_data", "row_count", "loads"
        )
    )
