"""Copy history into balanced segments, hash-partitioned so that equal times share a segment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wattvault.model.schemas import Family
from wattvault.operators.merge import checksum
from wattvault.runtime import run_concurrently
from wattvault.sources.archive import with_partition_columns
from wattvault.sources.partitioned import (
    COMPRESSION_OPTIONS,
    FileLayout,
    PartitionedTable,
)

SEGMENTS = 16


def with_segment(rows: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Add a ``segment`` column from ``time``, hashed to avoid skew from regular time grids."""
    segment = pmod(xxhash64(col("time").cast("bigint")), lit(segments))
    return rows.withColumn("segment", segment.cast("int"))


def redistribute(
    history: DataFrame, family: Family, root: str, segments: int = SEGMENTS
) -> PartitionedTable:
    """Copy and verify ``history``, partitioned by subsystem, load year, month and segment.

    Segments map to directories rather than tasks, so write parallelism scales with the data.
    """
    spark = history.sparkSession
    table = PartitionedTable(
        spark,
        f"{root}/{family.name}/segments",
        {**family.archived, "load_year": "int", "part_month": "date", "segment": "int"},
        ("sub_sys", "load_year", "part_month", "segment"),
        FileLayout.TIME_SLOTS,
        options=COMPRESSION_OPTIONS,
    )
    expected, _ = run_concurrently(
        spark,
        lambda: checksum(history, family.archived),
        lambda: table.replace(with_segment(with_partition_columns(history), segments)),
    )
    actual = checksum(table.read(), family.archived)
    if actual != expected:
        raise RuntimeError(
            f"{table.path} differs from its source: {actual} against {expected}"
        )
    return table
