"""Conform DataFrames to a table schema, and partition and sort them for writing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, floor, lit, pmod

from wattvault.functions.times import floor_to
from wattvault.model.loads import DAY
from wattvault.model.schemas import Columns
from wattvault.operators.crowding import find_skewed_groups
from wattvault.operators.sizing import PartitionSizing

SLOT_SECONDS_SETTING = "spark.wattvault.slotSeconds"
"""Config key for the time slot width of small loads. Each slot is written by a single task."""

_DEFAULT_SLOT_SECONDS = 3600
_LARGE_FILE_TARGET_ROWS = 5_000_000
# Write tasks take a multiple of the usual rows per task to avoid producing small files.
_SHARES_PER_FILE = 3


def conform(df: DataFrame, columns: Columns) -> DataFrame:
    """Select ``columns`` in order and cast each to its type. Values must fit the target types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
    )


def repartition_by_time_slot(
    df: DataFrame,
    group_cols: Sequence[str],
    row_count: int | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Repartition by ``group_cols`` and time slot. A group's rows with equal ``time`` stay together.

    Small inputs use fixed-width slots, which need no sampling. Large inputs are range-partitioned
    into equal row counts, so the rows per task do not grow with the load.

    Args:
        row_count: Approximate number of rows. If omitted, ``df`` is counted.
        distinct: Whether to drop duplicates. With range partitioning this needs no extra shuffle,
            unless a signal has enough rows within one second to skew a task.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    sizing = PartitionSizing.for_rows(spark, row_count / _SHARES_PER_FILE)
    if not sizing.tasks:
        slot_seconds = spark.conf.get(SLOT_SECONDS_SETTING, str(_DEFAULT_SLOT_SECONDS))
        df = df.distinct() if distinct else df
        return df.repartition(*group_cols, floor_to("time", int(slot_seconds)))
    if (
        distinct
        and find_skewed_groups(df, [*group_cols, "time", "num_sign"]) is not None
    ):
        df = df.distinct()
    partitioned_df = sizing.spread_in_ranges(df, *group_cols, "time")
    return partitioned_df.distinct() if distinct else partitioned_df


def cluster_by_time_slot(
    df: DataFrame, group_cols: Sequence[str], *, distinct: bool = False
) -> DataFrame:
    """Apply ``repartition_by_time_slot``, then sort each partition by group and ``time``."""
    return repartition_by_time_slot(
        df, group_cols, distinct=distinct
    ).sortWithinPartitions(*group_cols, "time")


def cluster_by_adaptive_slot(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Like ``cluster_by_time_slot``, but derive the slots per day from each group's row count.

    ``df`` should be cheap to scan twice. The per-group slot counts are broadcast, so ``group_cols``
    should have low cardinality, like a table's partition columns.
    """
    num_slots = ceil(count("*") / _LARGE_FILE_TARGET_ROWS).alias("_slots")
    slot = floor(pmod("time", lit(DAY)) * col("_slots") / DAY)
    return (
        df.join(broadcast(df.groupBy(*group_cols).agg(num_slots)), list(group_cols))
        .repartition(*group_cols, slot)
        .sortWithinPartitions(*group_cols, "time")
        .select(*df.columns)
    )
