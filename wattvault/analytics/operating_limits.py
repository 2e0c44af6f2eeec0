"""Estimate normal operating limits by sigma clipping, removing outliers until convergence."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    stddev_samp,
    when,
)

from wattvault.model.schemas import to_ddl
from wattvault.operators.crowding import find_skewed_groups, salted_join
from wattvault.operators.readings import select_valid_readings
from wattvault.runtime import materialize
from wattvault.sources.intermediate import MaterializeFn, workspace

_LIMITS_SCHEMA = {
    "readings": "bigint",
    "kept": "bigint",
    "rounds": "int",
    "mean_data": "double",
    "stddev_data": "double",
    "low": "float",
    "high": "float",
}


def compute_sigma_clipped_limits(
    history: DataFrame, num_sigmas: float = 3
) -> DataFrame:
    """Summarise each signal after iterative clipping at ``num_sigmas`` standard deviations.

    Signals that fit in a single task are clipped in memory. Skewed signals need one distributed
    aggregation per iteration.
    """
    readings = select_valid_readings(history)
    skewed_keys_df = find_skewed_groups(readings, ["num_sign"])
    if skewed_keys_df is None:
        return _sigma_clip_in_task(readings, num_sigmas)
    unskewed_limits_df = _sigma_clip_in_task(
        readings.join(skewed_keys_df, "num_sign", "left_anti"), num_sigmas
    )
    with workspace(history.sparkSession, "clipping") as materialize_fn:
        skewed_limits_df = _sigma_clip_distributed(
            readings.join(skewed_keys_df, "num_sign", "left_semi"),
            num_sigmas,
            materialize_fn,
        )
        return unskewed_limits_df.unionByName(materialize(skewed_limits_df, "limits"))


def _sigma_clip_in_task(readings: DataFrame, num_sigmas: float) -> DataFrame:
    @pandas_udf(to_ddl(_LIMITS_SCHEMA))
    def sigma_clip_udf(signals: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values, num_sigmas) for values in signals],
            columns=[*_LIMITS_SCHEMA],
        )

    return (
        readings.repartition("num_sign")
        .distinct()
        .groupBy("num_sign")
        .agg(sigma_clip_udf(collect_list("data")).alias("limits"))
        .select("num_sign", "limits.*")
    )


def _sigma_clip(values: np.ndarray, num_sigmas: float) -> tuple:
    inliers = np.sort(values).astype(np.float64)
    iterations = 0
    while True:
        mean = inliers.mean()
        stddev = inliers.std(ddof=1) if inliers[0] < inliers[-1] else 0.0
        is_inlier = np.abs(inliers - mean) <= num_sigmas * stddev
        if stddev == 0 or is_inlier.all():
            return (
                len(values),
                len(inliers),
                iterations,
                mean,
                stddev,
                inliers[0],
                inliers[-1],
            )
        inliers = inliers[is_inlier]
        iterations = iterations + 1


def _sigma_clip_distributed(
    readings: DataFrame, num_sigmas: float, materialize_fn: MaterializeFn
) -> DataFrame:
    """Run sigma clipping with one distributed aggregation per iteration.

    Inliers always form a contiguous value range, so iterations track only that range per signal.
    """

    def is_outlier(col_name: str) -> Column:
        stddev = col("stddev_data")
        return (stddev > 0) & (
            F.abs(col(col_name) - col("mean_data")) > num_sigmas * stddev
        )

    values_df = materialize_fn(readings.distinct().select("num_sign", "data"))
    initial_stats_df = values_df.groupBy("num_sign", lit(0).alias("rounds")).agg(
        *_summary_aggregates()
    )
    limits_df = materialize_fn(initial_stats_df.withColumn("readings", col("kept")))
    has_outliers = is_outlier("low") | is_outlier("high")
    while not limits_df.where(has_outliers).isEmpty():
        clipped_stats_df = (
            salted_join(values_df, limits_df.where(has_outliers), ["num_sign"])
            .where(col("data").between(col("low"), col("high")) & ~is_outlier("data"))
            .groupBy("num_sign", "readings", (col("rounds") + 1).alias("rounds"))
            .agg(*_summary_aggregates())
        )
        limits_df = materialize_fn(
            limits_df.where(~has_outliers).unionByName(clipped_stats_df)
        )
    return limits_df


def _summary_aggregates() -> list[Column]:
    stddev = when(F.min("data") < F.max("data"), stddev_samp("data")).otherwise(0.0)
    return [
        count("*").alias("kept"),
        avg("data").alias("mean_data"),
        stddev.alias("stddev_data"),
        F.min("data").alias("low"),
        F.max("data").alias("high"),
    ]
