"""Trend compression: downsample each signal to the points that preserve its daily shape."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    inline,
    sort_array,
    struct,
)

from wattvault.functions.times import day_number
from wattvault.operators.series import second_means
from wattvault.operators.sizing import PartitionSizing


def mark_trend_points(history: DataFrame, relative_tolerance: float = 0.1) -> DataFrame:
    """Return each signal's per-second means, with ``kept`` set by the Douglas-Peucker algorithm.

    A dropped point's vertical distance from the line between its kept neighbours is at most
    ``relative_tolerance`` times that day's value range. A signal has at most 86,400 points per day.
    """

    @arrow_udf("array<boolean>")
    def compute_keep_mask(times: pa.Array, values: pa.Array) -> pa.Array:
        lengths = times.value_lengths().to_numpy()
        flat_arrays = (
            array.flatten().to_numpy().astype(np.float64) for array in (times, values)
        )
        keep_mask = _douglas_peucker(*flat_arrays, lengths, relative_tolerance)
        return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), keep_mask)

    points = sort_array(collect_list(struct("time", "data")))
    sizing = PartitionSizing.measure(history)
    means = second_means(history, sizing).withColumn("day", day_number("time"))
    return (
        sizing.spread(means, "num_sign", "day")
        .groupBy("num_sign", "day")
        .agg(points["time"].alias("time"), points["data"].alias("data"))
        .withColumn("kept", compute_keep_mask("time", "data"))
        .select("num_sign", inline(arrays_zip("time", "data", "kept")))
    )


def _douglas_peucker(
    times: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
    relative_tolerance: float,
) -> np.ndarray:
    """Return the keep mask for concatenated daily series, splitting all segments breadth-first."""
    starts = lengths.cumsum() - lengths
    ranges = np.maximum.reduceat(values, starts) - np.minimum.reduceat(values, starts)
    tolerances = np.repeat(ranges * relative_tolerance, lengths)
    keep_mask = np.zeros(len(values), dtype=bool)
    keep_mask[starts] = keep_mask[starts + lengths - 1] = True

    points = np.flatnonzero(~keep_mask)
    left, right = (
        np.repeat(end, lengths)[points] for end in (starts, starts + lengths - 1)
    )
    while points.size:
        slope = (values[right] - values[left]) / (times[right] - times[left])
        errors = np.abs(
            values[points] - values[left] - slope * (times[points] - times[left])
        )
        segment_starts = np.flatnonzero(points == left + 1)
        segment_sizes = np.diff(segment_starts, append=points.size)
        max_errors = np.repeat(
            np.maximum.reduceat(errors, segment_starts), segment_sizes
        )
        candidates = np.where(errors == max_errors, points, right)
        pivot = np.repeat(
            np.minimum.reduceat(candidates, segment_starts), segment_sizes
        )
        needs_split = max_errors > tolerances[points]
        keep_mask[pivot[needs_split]] = True
        left = np.where(points > pivot, pivot, left)
        right = np.where(points < pivot, pivot, right)
        is_pending = needs_split & (points != pivot)
        points, left, right = points[is_pending], left[is_pending], right[is_pending]
    return keep_mask
