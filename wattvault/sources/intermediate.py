"""Temporary tables for materializing a job's intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattvault.runtime import scratch_root, unique_name, write_and_read
from wattvault.sources.files import Folder

MaterializeFn = Callable[[DataFrame], DataFrame]
"""A function that writes a DataFrame to a new table and reads it back."""


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames as tables in shared scratch storage.

    The tables are deleted on exit. If the block raises, they are kept for debugging.
    """
    root = scratch_root(spark)
    with Folder(spark, root).new_subfolder(label) as name:
        yield lambda df: write_and_read(df, f"{root}/{name}/{unique_name('rows')}")


@contextmanager
def intermediate(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a dedicated temporary workspace."""
    with workspace(rows.sparkSession, label) as materialize:
        yield materialize(rows)
