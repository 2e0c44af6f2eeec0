"""Convert between events and state rows, and build page indexes from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from wattvault.functions.times import day_start
from wattvault.model.loads import DAY
from wattvault.model.schemas import LOAD, Family
from wattvault.model.subsystems import (
    PAGE_SECONDS,
    STATE_STRIDE,
    SUBSYSTEMS,
    RecordingMode,
)
from wattvault.operators.catalog import in_subsystem
from wattvault.operators.positions import number_within_loads
from wattvault.runtime import union_all


def on_page_boundary(seconds: int = PAGE_SECONDS) -> Column:
    """Return whether a row's ``time`` is an exact multiple of ``seconds``."""
    return col("time") % seconds == 0


def as_state(events_df: DataFrame) -> DataFrame:
    """Convert events to state rows, using ``time`` as the ``time_page``."""
    return events_df.select(col("time").alias("time_page"), "*")


def as_events(states_df: DataFrame) -> DataFrame:
    """Convert state rows to events. A reading that appears on several pages yields duplicates."""
    return states_df.drop("time_page")


def sample_by_time(events_df: DataFrame, seconds: int = PAGE_SECONDS) -> DataFrame:
    """Build state rows from the events that fall exactly on a page boundary."""
    return as_state(events_df.where(on_page_boundary(seconds)))


def sample_by_position(
    events_df: DataFrame, family: Family, stride: int = STATE_STRIDE
) -> DataFrame:
    """Build state rows with ``row_pos`` from each load's first event and every ``stride``-th after.

    Events are ordered by time, signal and then all other fields, so the sample is deterministic
    regardless of input order.
    """
    order_cols = list(dict.fromkeys(["time", "num_sign", *family.reading]))
    numbered_df = number_within_loads(events_df, order_cols, "row_pos")
    sample_df = as_state(numbered_df.where(col("row_pos") % stride == 0))
    return sample_df.select(*LOAD, "row_pos", "time_page", *family.reading)


def distinct_pages(states_df: DataFrame) -> DataFrame:
    """Return the distinct pages of each load."""
    return states_df.select(*LOAD, "time_page").distinct()


def grid_pages(loads_df: DataFrame, step: int | Column) -> DataFrame:
    """Generate a page every ``step`` seconds of each load's day, including pages with no readings."""
    midnight = day_start("load_day")
    ticks = explode(sequence(midnight, midnight + DAY - 1, lit(step).cast("bigint")))
    pages_df = loads_df.select(*LOAD, ticks.alias("time_page"))
    return pages_df.withColumn("time_page", col("time_page").cast("int"))


def replicate_pages(pages_df: DataFrame, subsystem_ids: Sequence[int]) -> DataFrame:
    """Replicate one subsystem's pages for each ID in ``subsystem_ids``."""
    return pages_df.withColumn("sub_sys", explode(lit(list(subsystem_ids))))


def page_index(analog_events_df: DataFrame, discrete_states_df: DataFrame) -> DataFrame:
    """Return the snapshot timestamps for every staged load of the archived subsystems."""
    index_dfs = []
    for subsystem in SUBSYSTEMS.values():
        subsystem_filter = in_subsystem(subsystem.id)
        if subsystem.recording is RecordingMode.EVENTS:
            pages_df = distinct_pages(
                sample_by_time(analog_events_df.where(subsystem_filter))
            )
            index_dfs.append(replicate_pages(pages_df, subsystem.page_index_of))
        elif subsystem.recording is RecordingMode.POLLS:
            loads_df = (
                discrete_states_df.where(subsystem_filter).select(*LOAD).distinct()
            )
            index_dfs.append(grid_pages(loads_df, subsystem.step))
    return union_all(index_dfs)
