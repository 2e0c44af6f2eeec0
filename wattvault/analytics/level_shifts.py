"""Detect persistent level shifts by binary segmentation of each signal's hourly means."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, count, inline, pandas_udf

from wattvault.functions.times import wall_clock
from wattvault.operators.series import collect_series, hourly_means

# Splits are tied if their costs differ by less than this fraction of the segment's cost.
_TIE_TOLERANCE = 1e-12


def segment_by_level(
    history: DataFrame, min_hours: int = 24, max_cost_ratio: float = 0.9
) -> DataFrame:
    """Split each signal's history into segments with a stable mean.

    A segment is split at the point that minimises squared error, provided both sides have at least
    ``min_hours`` values and the error falls below ``max_cost_ratio`` times the unsplit error.
    """

    @pandas_udf("array<int>")
    def assign_segments_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda levels: _assign_segment_numbers(levels, min_hours, max_cost_ratio)
        )

    return (
        collect_series(hourly_means(history))
        .withColumn("segment", assign_segments_udf("levels"))
        .select("num_sign", inline(arrays_zip("hours", "levels", "segment")))
        .groupBy("num_sign", "segment")
        .agg(
            wall_clock(F.min("hours")).alias("first_hour"),
            wall_clock(F.max("hours")).alias("last_hour"),
            count("*").alias("hours"),
            avg("levels").alias("mean_level"),
        )
        .drop("segment")
    )


def _assign_segment_numbers(
    levels: np.ndarray, min_hours: int, max_cost_ratio: float
) -> np.ndarray:
    is_change_point = np.zeros(len(levels), dtype=bool)
    pending_segments = [(0, len(levels))]
    while pending_segments:
        start, end = pending_segments.pop()
        if (
            split := _find_best_split(levels[start:end], min_hours, max_cost_ratio)
        ) is not None:
            is_change_point[start + split] = True
            pending_segments += [(start, start + split), (start + split, end)]
    return is_change_point.cumsum(dtype=np.int32)


def _find_best_split(
    levels: np.ndarray, min_hours: int, max_cost_ratio: float
) -> int | None:
    if len(levels) < 2 * min_hours or levels.min() == levels.max():
        return None
    centred = levels - levels.mean()
    base_cost = centred @ centred
    prefix_sums = centred.cumsum()
    splits = np.arange(min_hours, len(levels) - min_hours + 1)
    left_sums = prefix_sums[splits - 1]
    costs = (
        base_cost
        - left_sums**2 / splits
        - (prefix_sums[-1] - left_sums) ** 2 / (len(levels) - splits)
    )
    best_index = np.argmax(costs <= costs.min() + _TIE_TOLERANCE * base_cost)
    return (
        int(splits[best_index])
        if costs[best_index] < max_cost_ratio * base_cost
        else None
    )
