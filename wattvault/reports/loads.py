"""Per-load reports on pipeline status, row counts and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from wattvault.functions.times import days_late
from wattvault.model.loads import Load, days_through
from wattvault.model.schemas import LOAD
from wattvault.model.subsystems import SUBSYSTEMS
from wattvault.operators.loads import (
    SUCCESS,
    count_per_load,
    last_attempts,
    loads_to_dataframe,
)
from wattvault.operators.merge import EVENT, STATE


def readiness(staged_df: DataFrame, run_log_df: DataFrame) -> DataFrame:
    """Flag each staged load as ready if its own subsystem's latest staging attempt succeeded."""
    return (
        staged_df.groupBy(*LOAD)
        .agg(count("*").alias("staged_rows"))
        .join(last_attempts(run_log_df, "stage"), list(LOAD), "left")
        .fillna(0, ["attempts"])
        .withColumn("ready", col("last_outcome").eqNullSafe(SUCCESS))
    )


def calendar(
    staged_df: DataFrame, history_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Classify each expected load in the inclusive date range as archived, staged or missing."""
    expected_loads = [
        Load(sub_sys, day)
        for sub_sys in SUBSYSTEMS
        for day in days_through(first_day, last_day)
    ]
    in_date_range = col("load_day").between(first_day, last_day)
    counts_df = count_per_load(
        loads_to_dataframe(history_df.sparkSession, expected_loads),
        staged_rows=staged_df.where(in_date_range),
        archived_rows=history_df.where(in_date_range),
    )
    status = when(col("archived_rows") > 0, "archived").when(
        col("staged_rows") > 0, "staged"
    )
    return counts_df.withColumn("status", status.otherwise("missing"))


def event_state_counts(staged_df: DataFrame) -> DataFrame:
    """Return row, signal and timestamp counts and the time range of each load's events and states.

    If a load has no events or no states, the counts for that kind are zero.
    """
    load_keys = ["family", *LOAD]
    count_exprs = {
        "row_count": count("*"),
        "signals": count_distinct("num_sign"),
        "ticks": count_distinct("time"),
    }
    range_exprs = {"first_time": F.min("time"), "last_time": F.max("time")}
    metrics = struct(
        *(expr.alias(name) for name, expr in {**count_exprs, **range_exprs}.items())
    )
    return (
        staged_df.groupBy(*load_keys, "kind")
        .agg(metrics.alias("figures"))
        .groupBy(load_keys)
        .agg(map_from_entries(collect_list(struct("kind", "figures"))).alias("sides"))
        .withColumn("kind", explode(lit([EVENT, STATE])))
        .withColumn("figures", try_element_at("sides", "kind"))
        .select(*load_keys, "kind", "figures.*")
        .fillna(0, list(count_exprs))
    )


def lateness(history_df: DataFrame) -> DataFrame:
    """Count each load's rows and signals by the delay in days between reading and load date."""
    load_row_count = F.sum("row_count").over(Window.partitionBy(*LOAD))
    return (
        history_df.groupBy(*LOAD, days_late().cast("int").alias("days_late"))
        .agg(count("*").alias("row_count"), count_distinct("num_sign").alias("signals"))
        .withColumn("load_share", col("row_count") / load_row_count)
    )
