"""Choose shuffle partition counts for large tables based on row count.

Spark sizes a shuffle by compressed bytes, capped at ``spark.sql.shuffle.partitions``. Readings
compress so well that a task can receive millions of rows, and its sorts and hash tables need many
times the input size. Scaling the task count with the row count keeps per-task memory stable.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.wattvault.taskRows"
"""Config key for the target rows per task when sorting or grouping a large table."""

_DEFAULT_TASK_ROWS = 500_000


@dataclass(frozen=True)
class PartitionSizing:
    """Number of shuffle ``tasks`` for a table, or None if it is small enough to leave to Spark."""

    tasks: int | None = None

    @classmethod
    def measure(cls, df: DataFrame) -> Self:
        """Derive the sizing by counting ``df``, which should be cheap to scan twice."""
        return cls.for_rows(df.sparkSession, df.count())

    @classmethod
    def for_rows(cls, spark: SparkSession, row_count: float) -> Self:
        """Return the sizing for ``row_count`` rows, rounded up to a multiple of the core count."""
        required_tasks = row_count / int(
            spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS))
        )
        cores = spark.sparkContext.defaultParallelism
        return cls(
            math.ceil(required_tasks / cores) * cores if required_tasks > 1 else None
        )

    def gather(self, df: DataFrame, *keys: str) -> DataFrame:
        """Hash-partition ``df`` by ``keys``."""
        return (
            df.repartition(self.tasks, *keys) if self.tasks else df.repartition(*keys)
        )

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition a large table by ``keys`` ahead of an aggregation, window or join."""
        return self.gather(df, *keys) if self.tasks else df

    def spread_in_ranges(self, df: DataFrame, *keys: str) -> DataFrame:
        """Like ``spread``, but with range partitioning. Sampling costs an extra scan of ``df``."""
        return df.repartitionByRange(self.tasks, *keys) if self.tasks else df
