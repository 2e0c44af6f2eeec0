"""Convert between lists of loads and DataFrames, and filter, tag and count rows by load."""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by

from wattvault.model.loads import Load
from wattvault.model.schemas import LOAD
from wattvault.runtime import create_small_dataframe

SUCCESS = "success"


def collect_loads(df: DataFrame) -> list[Load]:
    """Collect the distinct loads in ``df`` as a sorted list."""
    return sorted(Load(*row) for row in df.select(*LOAD).distinct().collect())


def loads_to_dataframe(spark: SparkSession, loads: Iterable[Load]) -> DataFrame:
    """Create a DataFrame with one row per load."""
    return create_small_dataframe(spark, LOAD, loads)


def in_loads(loads: Iterable[Load]) -> Column:
    """Build a predicate that matches the rows of ``loads`` and allows partition pruning."""
    days = defaultdict(list)
    for sub_sys, load_day in sorted(loads):
        days[sub_sys].append(load_day)
    predicates = [
        (col("sub_sys") == key) & col("load_day").isin(days[key]) for key in days
    ]
    return reduce(or_, predicates, lit(False))


def with_load(df: DataFrame, load: Load) -> DataFrame:
    """Assign all rows to ``load``. Spark writes constant partition values without sorting."""
    return df.withColumns({name: lit(value) for name, value in load._asdict().items()})


def last_attempts(run_log: DataFrame, task: str) -> DataFrame:
    """Return the number of ``attempts`` at ``task`` and the ``last_outcome`` for each load."""
    return (
        run_log.where(col("task") == task)
        .groupBy("sub_sys", col("interval_start").cast("date").alias("load_day"))
        .agg(
            count("*").alias("attempts"),
            max_by("outcome", "run_id").alias("last_outcome"),
        )
    )


def successful_loads(run_log: DataFrame, task: str) -> list[Load]:
    """Return loads whose last attempt at ``task`` succeeded. A failed rerun overrides a success."""
    return collect_loads(
        last_attempts(run_log, task).where(col("last_outcome") == SUCCESS)
    )


def unsuccessful_loads(run_log: DataFrame, task: str) -> list[Load]:
    """Return loads whose last attempt at ``task`` failed or never finished."""
    return collect_loads(
        last_attempts(run_log, task).where(col("last_outcome") != SUCCESS)
    )


def count_per_load(loads: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a column to ``loads`` for each named table with the load's row count, or 0 if none."""
    for name, df in tables.items():
        loads = loads.join(
            df.groupBy(*LOAD).agg(count("*").alias(name)), list(LOAD), "left"
        )
    return loads.fillna(0, list(tables))
