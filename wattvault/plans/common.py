"""Shared helpers for writing query output and running queries across both signal families."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattvault.model.schemas import FAMILIES, Family
from wattvault.runtime import map_concurrently, scratch_folder, union_all
from wattvault.sources.archive import Archive
from wattvault.sources.partitioned import FileLayout, PartitionedTable
from wattvault.sources.tables import PlantTables

SEED = 42


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch directory."""
    return output or scratch_folder(spark, "output")


def overwrite_and_read_table(
    df: DataFrame, output: str | None, name: str, day: Column | None = None
) -> DataFrame:
    """Overwrite the table ``name`` under ``output`` with ``df`` and read it back.

    The table is partitioned by ``day``, whose values must not be null, or has a single partition if
    ``day`` is omitted. A rerun overwrites those partitions and leaves the rest of the directory as is.
    """
    partition_col, partition_expr = (
        ("part_no", lit(0)) if day is None else ("part_day", day.cast("date"))
    )
    spark = df.sparkSession
    output_df = df.withColumn(partition_col, partition_expr)
    layout = FileLayout.AS_GIVEN if day is None else FileLayout.COMPACT
    path = f"{output_folder(spark, output)}/{name}"
    table = PartitionedTable(
        spark, path, dict(output_df.dtypes), (partition_col,), layout
    )
    table.replace(output_df)
    return table.read().drop(partition_col)


def namespace_for(root: str) -> str:
    """Return a deterministic, unique SQL database name for the archive under ``root``."""
    return f"archive_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex}"


def create_scratch_archive(tables: PlantTables, family: Family) -> Archive:
    """Create an archive in scratch space containing a copy of the family's history."""
    archive = Archive(tables.spark, scratch_folder(tables.spark, "archive"), family)
    archive.append(tables.history(family))
    return archive


def union_across_families(
    spark: SparkSession, query: Callable[[Family], DataFrame]
) -> DataFrame:
    """Run ``query`` for both families concurrently and union the results.

    Adds a leading ``family`` column. Columns missing from one family are filled with nulls.
    """

    def run_with_label(family: Family) -> DataFrame:
        return query(family).select(lit(family.name).alias("family"), "*")

    return union_all(
        map_concurrently(spark, run_with_label, FAMILIES), fill_missing=True
    )
