"""Test deadband and trend compression against reference implementations."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.builders import MIDNIGHT, history
from tests.comparison import assert_same_rows
from wattvault.analytics.deadband import apply_deadband
from wattvault.analytics.trends import mark_trend_points
from wattvault.plans.history import deadband_compression, trend_compression


def reference_deadband(readings: list[tuple]) -> list[tuple]:
    values = [reading[-1] for reading in readings]
    deadband = (max(values) - min(values)) / 20
    retained = []
    for reading in readings:
        if not retained or abs(reading[-1] - retained[-1][-2]) > deadband:
            retained.append([*reading, 0])
        retained[-1][-1] += 1
    return [tuple(reading) for reading in retained]


def reference_douglas_peucker(
    times: np.ndarray, values: np.ndarray, tolerance: float
) -> int:
    """Return the number of points Douglas-Peucker retains, excluding the two endpoints."""
    errors = np.abs(values - np.interp(times, times[[0, -1]], values[[0, -1]]))
    pivot = errors.argmax()
    if errors[pivot] <= tolerance:
        return 0
    left_count = reference_douglas_peucker(
        times[: pivot + 1], values[: pivot + 1], tolerance
    )
    return (
        left_count
        + 1
        + reference_douglas_peucker(times[pivot:], values[pivot:], tolerance)
    )


def assert_reconstruction_within_tolerance(
    times: np.ndarray, values: np.ndarray, keep_mask: np.ndarray
) -> None:
    assert keep_mask[0] and keep_mask[-1]
    reconstructed = np.interp(times, times[keep_mask], values[keep_mask])
    assert np.abs(reconstructed - values).max() <= np.ptp(values) / 10 + 1e-9


def test_deadband_matches_reference_when_anchors_never_converge(spark):
    rng = random.Random(0)
    waveforms = [
        list(range(900)),
        list(range(900, 0, -1)),
        [-9999, *(rng.randint(0, 9) for _ in range(899))],
        [(-1) ** step * step for step in range(900)],
        list(np.cumsum([rng.choice([-1, 0, 1]) for _ in range(900)])),
        [5] * 900,
    ]
    daily_series = [
        [
            (signal_id, MIDNIGHT + second, 0, float(value))
            for second, value in enumerate(waveform)
        ]
        for signal_id, waveform in enumerate(waveforms)
    ]
    compressed_df = apply_deadband(
        history(spark, [reading for series in daily_series for reading in series])
    )
    assert_same_rows(
        compressed_df,
        [row for series in daily_series for row in reference_deadband(series)],
    )


def test_long_zigzag_is_reconstructed_within_tolerance(spark):
    zigzag = [(1, MIDNIGHT + second, 0, float(second % 2)) for second in range(5000)]
    pdf = mark_trend_points(history(spark, zigzag)).orderBy("time").toPandas()
    assert_reconstruction_within_tolerance(
        pdf.time.to_numpy(float), pdf.data.to_numpy(), pdf.kept.to_numpy()
    )


def test_damped_oscillation_point_count_matches_douglas_peucker(spark):
    times = np.arange(86_400.0)
    waveform = (
        (np.sin(times / 60) * (1 - 0.5 * times / 86_400))
        .astype(np.float32)
        .astype(float)
    )
    columns = {
        "num_sign": 1,
        "time": MIDNIGHT + times.astype(np.int32),
        "mcs": 0,
        "data": waveform,
    }
    readings_df = spark.createDataFrame(pa.Table.from_pandas(pd.DataFrame(columns)))
    retained_count = mark_trend_points(readings_df).where("kept").count()
    expected_count = 2 + reference_douglas_peucker(
        times, waveform, np.ptp(waveform) / 10
    )
    assert retained_count == pytest.approx(expected_count, rel=0.01)
