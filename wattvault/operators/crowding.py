"""Detect data skew and mitigate it with salted joins.

Skew detection only affects partitioning, never results, so an estimate is sufficient. It is
computed from a sample, which keeps the shuffle small even for high-cardinality keys.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wattvault.functions.columns import quoted, unused_column_name
from wattvault.operators.sizing import PartitionSizing
from wattvault.runtime import materialize, shuffle_partitions

GROUP_ROWS_SETTING = "spark.wattvault.groupRows"
"""Config key for the maximum number of rows from one group per task."""

_DEFAULT_GROUP_ROWS = 100_000
# Expected sample count for a group at the skew threshold; estimates its size to about 10%.
_SAMPLED_ROWS_PER_TASK = 100
_BROADCAST_ROWS = 100_000
# Salts are hashed to partitions, so several per partition are needed to even out collisions.
_SALTS_PER_PARTITION = 8


def rows_per_task(spark: SparkSession) -> int:
    """Return the session's ``GROUP_ROWS_SETTING``."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def estimate_skew(
    rows: DataFrame, keys: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Return the skewed groups with their task count (``_parts``) and sampled ``aggregates``.

    The result can differ between evaluations; ``find_skewed_groups`` fixes a single result.
    """
    max_group_rows = rows_per_task(rows.sparkSession)
    sampled_rows = min(max_group_rows, _SAMPLED_ROWS_PER_TASK)
    return (
        rows.sample(sampled_rows / max_group_rows, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / sampled_rows).alias("_parts"), *aggregates)
        .where(col("_parts") > 1)
    )


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str | Column], *aggregates: Column
) -> DataFrame | None:
    """Return the skew estimate to join on: broadcast if small, else materialized; None if empty."""
    estimate = estimate_skew(rows, keys, *aggregates)
    head = estimate.limit(_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > _BROADCAST_ROWS:
        return materialize(estimate, "crowded")
    return broadcast(rows.sparkSession.createDataFrame(head)) if head.num_rows else None


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is small enough."""
    return broadcast(table) if table.count() <= _BROADCAST_ROWS else table


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    *,
    spread_by: Sequence[str] | None = None,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Compute ``rows.join(other, keys, how)``, salting the join keys that are skewed in ``rows``.

    Only the rows of ``other`` with a skewed key are replicated. Spark's own skew join optimization
    is not enough: it does not apply when the other side is an aggregate, or when the next step
    groups by the same key. ``rows`` should be cheap to read twice.

    Args:
        spread_by: The columns hashed to compute the salt, by default all hashable columns. The
            source partition id is hashed too, so rows with equal values are still distributed.
        sizing: The number of join tasks to use if both sides are large.
    """

    def join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        return sizing.spread(left, *on).join(sizing.spread(right, *on), list(on), how)

    skew_df = find_skewed_groups(rows.select(*keys), keys)
    if skew_df is None:
        return join(rows, other, *keys)
    salt_col, parts_col = (
        unused_column_name(stem, rows, other) for stem in ("salt", "parts")
    )
    skew_keys = [unused_column_name(f"crowded_{key}", rows, other) for key in keys]
    skew_df = skew_df.toDF(*skew_keys, parts_col)
    condition = [
        col(key).eqNullSafe(col(skew_key)) for key, skew_key in zip(keys, skew_keys)
    ]
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    num_salts = least(coalesce(parts_col, lit(1)), lit(max_salts))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skew_df, condition, "left")
            .withColumn(salt_col, salt)
            .drop(*skew_df.columns)
        )

    hash_cols = map(quoted, _hashable_columns(rows) if spread_by is None else spread_by)
    salted_df = add_salt(
        rows, pmod(xxhash64(spark_partition_id(), *hash_cols), num_salts)
    )
    replicated_df = add_salt(other, explode(sequence(lit(0), num_salts - 1)))
    return join(salted_df, replicated_df, *keys, salt_col).drop(salt_col)


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], sizing: PartitionSizing
) -> DataFrame:
    """Inner join with ``table``, broadcasting it if small, else using a salted join with ``sizing``.

    Both sides should be cheap to read twice, and ``table`` should be narrow.
    """
    if table.count() <= _BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys))
    return salted_join(rows, table, keys, sizing=sizing)


def _hashable_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
