"""Lead/lag, change detection, runs and row numbers over sliced timelines (see ``slices``)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wattvault.operators.readings import READING_ORDER
from wattvault.operators.slices import SLICE, get_partition_sizing

WANTED = "_wanted"


def with_neighbours(
    sliced_df: DataFrame,
    value: Column,
    offsets: Mapping[str, int],
    key: str = "num_sign",
    order: Sequence[str] = READING_ORDER,
    assess: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``lead`` and ``lag`` over each key's whole timeline, across slice boundaries.

    Args:
        sliced_df: The time-sliced input rows.
        value: The expression to read from each neighbouring row.
        offsets: Maps each output column to its row offset: positive for lead, negative for lag.
        key: The column by which the rows were sliced.
        order: Sort columns that start with the time and uniquely order the rows of a key.
        assess: Adds the boolean ``WANTED`` column once the neighbour columns are present. Only
            rows where it is true are returned, and most others are dropped before the next shuffle.
    """
    min_offset = min(0, *offsets.values())
    max_offset = max(0, *offsets.values())
    span = max_offset - min_offset
    slice_window = Window.partitionBy(key, SLICE).orderBy(*order)
    df = sliced_df.withColumns(
        {
            **{
                name: lead(value, offset).over(slice_window)
                for name, offset in offsets.items()
            },
            "_settled": _has_row(min_offset, slice_window)
            & _has_row(max_offset, slice_window),
            "_near_cut": ~(
                _has_row(-span, slice_window) & _has_row(span, slice_window)
            ),
        }
    )
    if assess:
        df = assess(df).where(col(WANTED) | col("_near_cut")).select(df.columns)

    # The rows near a key's slice boundaries include every neighbour that lies in another slice.
    df = df.withColumn("_inside", _boundary_partition_key(col("_near_cut")))
    df = get_partition_sizing(sliced_df).spread(df, key, "_inside")
    boundary_window = Window.partitionBy(key, "_inside").orderBy(*order)
    neighbour_cols = {
        name: when(col("_settled"), col(name)).otherwise(
            lead(value, offset).over(boundary_window)
        )
        for name, offset in offsets.items()
    }
    df = df.withColumns(neighbour_cols).drop("_settled", "_near_cut", "_inside")
    return assess(df).where(WANTED).drop(WANTED) if assess else df


def filter_by_previous(sliced_df: DataFrame, condition: Column) -> DataFrame:
    """Filter readings by a condition on ``previous``, the preceding reading's time and data."""
    return with_neighbours(
        sliced_df,
        struct("time", "data"),
        {"previous": -1},
        assess=lambda df: df.withColumn(WANTED, condition),
    )


def state_changes(sliced_df: DataFrame) -> DataFrame:
    """Return readings whose data differs from ``previous``, excluding each signal's first."""
    return filter_by_previous(sliced_df, col("data") != col("previous.data"))


def find_runs(
    sliced_df: DataFrame, label: Column, wanted: Column | None = None
) -> DataFrame:
    """Find the maximal runs of a signal's consecutive readings with the same non-null ``label``.

    Each run is one row: its first reading, still sliced, with ``label``, ``end_time``,
    ``readings``, ``min_data`` and ``max_data``. ``wanted`` is an optional filter on these columns.
    """
    wanted = lit(True) if wanted is None else wanted
    slice_window = Window.partitionBy("num_sign", SLICE).orderBy(*READING_ORDER)
    single_row_runs = sliced_df.withColumns(
        {
            "label": label,
            "end_time": col("time"),
            "readings": lit(1),
            "min_data": col("data"),
            "max_data": col("data"),
            "_opens_slice": ~_has_row(-1, slice_window),
            "_closes_slice": ~_has_row(1, slice_window),
        }
    )
    at_boundary = col("_opens_slice") | col("_closes_slice")
    slice_runs = (
        _merge_adjacent_runs(single_row_runs, ["num_sign", SLICE], adjoins=lit(True))
        .where(at_boundary | wanted)
        .withColumn("_inside", _boundary_partition_key(at_boundary))
    )
    slice_runs = get_partition_sizing(sliced_df).spread(
        slice_runs, "num_sign", "_inside"
    )
    runs = _merge_adjacent_runs(
        slice_runs, ["num_sign", "_inside"], adjoins=col("_opens_slice")
    )
    return runs.where(wanted).drop("_inside", "_opens_slice", "_closes_slice")


def with_row_number(sliced_df: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``, which numbers each signal's rows from 1."""
    slice_keys = ["num_sign", SLICE]
    running_count = F.sum("count").over(Window.partitionBy("num_sign").orderBy(SLICE))
    slice_counts = sliced_df.groupBy(slice_keys).count()
    slice_offsets = slice_counts.select(
        *slice_keys, (running_count - col("count")).alias(name)
    )
    row_in_slice = row_number().over(
        Window.partitionBy(slice_keys).orderBy(*READING_ORDER)
    )
    return sliced_df.join(slice_offsets, slice_keys).withColumn(
        name, col(name) + row_in_slice
    )


def _has_row(offset: int, window: WindowSpec) -> Column:
    return lead(SLICE, offset).over(window).isNotNull() if offset else lit(True)


def _boundary_partition_key(at_boundary: Column) -> Column:
    """Return a partition key that groups boundary rows together and keeps others in their slice."""
    return when(~at_boundary, col(SLICE))


def _merge_adjacent_runs(
    runs: DataFrame, partition_cols: list[str], adjoins: Column
) -> DataFrame:
    """Merge each run into the previous one if ``adjoins`` is true and their labels match."""
    window = Window.partitionBy(partition_cols).orderBy(*READING_ORDER)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_run_start = ~(adjoins & col("label").eqNullSafe(lag("label").over(window)))
    start_cols = [
        name for name in (SLICE, *READING_ORDER) if name not in partition_cols
    ]
    return (
        runs.withColumn("_starts", is_run_start)
        .withColumn("_run", count_if("_starts").over(running_window))
        .groupBy(*partition_cols, "_run", "label")
        .agg(
            *(
                F.max(when(col("_starts"), col(name))).alias(name)
                for name in start_cols
            ),
            F.max("end_time").alias("end_time"),
            F.sum("readings").alias("readings"),
            F.min("min_data").alias("min_data"),
            F.max("max_data").alias("max_data"),
            bool_or("_opens_slice").alias("_opens_slice"),
            bool_or("_closes_slice").alias("_closes_slice"),
        )
        .drop("_run")
    )
