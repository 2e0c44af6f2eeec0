import math
import random
import statistics

import numpy as np
import pytest

from tests.builders import MIDNIGHT, catalog, history, utc_datetime, values
from tests.comparison import assert_same_rows
from wattvault.analytics import switching_sequences
from wattvault.analytics.joint_anomalies import score_hours
from wattvault.analytics.level_shifts import segment_by_level
from wattvault.model.loads import DAY, HOUR
from wattvault.model.schemas import DISCRETE
from wattvault.plans.diagnostics import clipped_operating_limits, level_shift_segments


def reference_sigma_clipping(all_values: list[float]) -> tuple:
    retained, iterations = all_values, 0
    while True:
        mean = statistics.mean(retained)
        stddev = statistics.stdev(retained) if len(retained) > 1 else 0.0
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            return (
                len(all_values),
                len(retained),
                iterations,
                mean,
                stddev,
                min(retained),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1


def reference_segments(series: list[tuple]) -> list[list[tuple]]:
    def cost(segment):
        return np.var([level for _, level in segment]) * len(segment)

    splits = [
        (cost(series[:i]) + cost(series[i:]), i) for i in range(24, len(series) - 23)
    ]
    is_constant = len({level for _, level in series}) == 1
    if not splits or is_constant or min(splits)[0] >= 0.9 * cost(series):
        return [series]
    _, split_index = min(splits)
    return reference_segments(series[:split_index]) + reference_segments(
        series[split_index:]
    )


def test_segmentation_breaks_ties_by_earliest_split(spark):
    levels = [0.0] * 24 + [1.0] + [2.0] * 24
    df = history(
        spark, [(1, MIDNIGHT + HOUR * i, 0, level) for i, level in enumerate(levels)]
    )
    assert [
        row.hours for row in segment_by_level(df).orderBy("first_hour").collect()
    ] == [24, 25]


def test_anomaly_scoring_flags_diverging_signal_but_not_group_wide_spike(spark):
    rng = random.Random(0)
    gains = {1: 1.0, 2: 5.0, 3: -2.0, 4: 0.5, 5: 3.0}
    anomaly_hour = 78
    group_spike_hour = 140
    readings = []
    for hour in range(200):
        load = 8.0 if hour == group_spike_hour else math.sin(hour * math.pi / 12)
        for signal, gain in gains.items():
            level = -load if (signal, hour) == (2, anomaly_hour) else load
            readings.append(
                (signal, MIDNIGHT + hour * HOUR, 0, gain * (level + rng.gauss(0, 0.04)))
            )
    edge_cases = [(6, MIDNIGHT + hour * HOUR, 0, 7.0) for hour in range(200)] + [
        (1, 0, 0, math.nan)
    ]
    catalog_df = catalog(
        spark, *({"signal_indx": signal} for signal in (*gains, 1, 6, None))
    )
    scores_df = score_hours(history(spark, readings + edge_cases), catalog_df)

    assert values(scores_df, "signals") == [5] * 200
    anomalies_df = scores_df.where("is_anomaly").select("hour_start", "suspect_sign")
    assert_same_rows(anomalies_df, [(utc_datetime(MIDNIGHT + anomaly_hour * HOUR), 2)])


def test_skipped_step_is_flagged_as_pattern_deviation(spark):
    readings = [(signal, MIDNIGHT - DAY, 0, 1) for signal in (1, 2, 3)]
    for day in range(10):
        for step, signal in enumerate((1, 2, 3)):
            delay = 5 * HOUR if (day, signal) == (4, 2) else 10 * step
            readings += [(signal, MIDNIGHT + day * DAY - 15 + delay, 0, day % 2)] * 2
    readings.append((2, MIDNIGHT, None, 3))
    catalog_df = catalog(spark, *({"signal_indx": signal} for signal in (1, 2, 3, 3)))
    checked_df = switching_sequences.find_patterns(
        history(spark, readings, DISCRETE), catalog_df
    ).checked

    starts_df = checked_df.where("num_sign = 1 AND new_state = 0")
    pattern_row = ("1=0 > 2=0 > 3=0", 4, 0.8, 20.0)
    assert_same_rows(
        starts_df.select(starts_df.columns[5:]),
        [(*pattern_row, pattern_row[0], None, "follows")] * 4
        + [(*pattern_row, "1=0", "3=0", "departs")],
    )


def test_finds_full_pattern_despite_interleaved_transitions(spark):
    readings = [(signal, MIDNIGHT - DAY, 0, 1) for signal in range(1, 7)]
    for day in range(8):
        start = MIDNIGHT + day * DAY
        readings += [(step, start + 10 * step, 0, day % 2) for step in range(1, 6)]
        readings.append((6, start + 15 + 10 * (day // 2), 0, day % 2))
    catalog_df = catalog(spark, *({"signal_indx": signal} for signal in range(1, 7)))
    checked_df = switching_sequences.find_patterns(
        history(spark, readings, DISCRETE), catalog_df
    ).checked

    starts_df = checked_df.where("num_sign = 1 AND new_state = 0").select(
        "pattern", "verdict"
    )
    assert_same_rows(starts_df, [("1=0 > 2=0 > 3=0 > 4=0 > 5=0", "follows")] * 4)


def test_finds_pattern_despite_chattering_signal(spark):
    readings = [(signal, MIDNIGHT - DAY, 0, 1) for signal in (1, 2, 3, 4)]
    for day in range(6):
        start = MIDNIGHT + day * DAY
        readings += [(step, start + 100 * step, 0, day % 2) for step in (1, 2, 3)]
        readings += [
            (4, start + 101 + 7 * i, 0, 10 + 2 * day + i % 2) for i in range(14)
        ]
    catalog_df = catalog(spark, *({"signal_indx": signal} for signal in (1, 2, 3, 4)))
    checked_df = switching_sequences.find_patterns(
        history(spark, readings, DISCRETE), catalog_df
    ).checked

    starts_df = checked_df.where("num_sign = 1 AND new_state = 0")
    expected = [("1=0 > 2=0 > 3=0", 3, 200.0, "follows")] * 3
    assert_same_rows(
        starts_df.select("pattern", "support", "mean_seconds", "verdict"), expected
    )


def test_patterns_match_brute_force_search_within_max_pause(spark):
    rng = random.Random(0)
    signals = (1, 2, 3)
    max_pause = 20
    transitions = sorted(
        (MIDNIGHT + second, signal, i % 2)
        for signal, count in zip(signals, (24, 200, 30))
        for i, second in enumerate(sorted(rng.sample(range(900), count)))
    )

    def extend_pattern(pattern: list[tuple], ends_by_start: dict) -> list[tuple]:
        candidates = []
        for step in {
            event[1:] for event in transitions if event[1] != pattern[-1][0]
        } - set(pattern):
            step_events = [event for event in transitions if event[1:] == step]
            next_ends = {
                start: [
                    event
                    for event in step_events
                    if any(end < event <= (end[0] + max_pause, 9) for end in ends)
                ]
                for start, ends in ends_by_start.items()
            }
            durations = [
                ends[0][0] - start for start, ends in next_ends.items() if ends
            ]
            if len(durations) >= 3:
                mean_seconds = statistics.fmean(durations)
                priority = (
                    -mean_seconds
                    if 2 * len(durations) >= len(ends_by_start)
                    else -math.inf
                )
                candidates.append(
                    (
                        priority,
                        len(durations),
                        [*pattern, step],
                        mean_seconds,
                        next_ends,
                    )
                )
        if not candidates:
            return []
        _, support, extended_pattern, mean_seconds, next_ends = max(candidates)
        steps = " ".join(f"{signal}={state}" for signal, state in extended_pattern)
        return [
            (steps, support, mean_seconds),
            *extend_pattern(extended_pattern, next_ends),
        ]

    expected = [
        row
        for step in {event[1:] for event in transitions}
        for row in extend_pattern(
            [step], {event[0]: [event] for event in transitions if event[1:] == step}
        )
    ]
    readings = [(signal, MIDNIGHT - DAY, 0, 1) for signal in signals]
    readings += [(signal, time, 0, state) for time, signal, state in transitions]
    catalog_df = catalog(spark, *({"signal_indx": signal} for signal in signals))
    readings_df = history(spark, readings, DISCRETE)
    patterns_df = switching_sequences.find_patterns(
        readings_df, catalog_df, max_pause=max_pause
    ).patterns
    actual_df = patterns_df.selectExpr(
        "array_join(pattern, ' ') AS steps", "support", "mean_seconds"
    )
    assert_same_rows(actual_df, expected)
