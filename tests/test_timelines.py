"""Test that sliced operators match a sequential per-signal scan for any slice boundaries."""

from itertools import groupby
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from tests.builders import history, values
from tests.comparison import assert_same_rows
from wattvault.model.loads import DAY
from wattvault.model.schemas import DISCRETE
from wattvault.operators import crowding
from wattvault.operators.as_of import join_as_of
from wattvault.operators.readings import READING
from wattvault.operators.sequences import with_row_number, find_runs, with_neighbours
from wattvault.operators.slices import SLICE, sliced_readings

times = st.integers(-9, 9) | st.sampled_from(
    [-(2**31), -DAY, DAY - 1, DAY, 5 * DAY, 2**31 - 1]
)
reading_sets = st.sets(
    st.tuples(st.integers(1, 2), times, st.integers(0, 1), st.integers(0, 2)),
    min_size=15,
    max_size=120,
)
few_examples = settings(max_examples=6)


def slice_by_interval(spark, readings, slice_seconds):
    df = history(spark, readings, DISCRETE).select(*READING)
    return df.withColumn(SLICE, floor(col("time") / slice_seconds))


def group_by_signal(readings):
    return [list(rows) for _, rows in groupby(sorted(readings), key=lambda row: row[0])]


@few_examples
@given(reading_sets, st.integers(1, 12))
def test_neighbours_and_row_numbers_match_sequential_scan(
    spark, readings, slice_seconds
):
    offsets = {"third_last": -3, "last": -1, "second_next": 2}

    def get_time_at(rows, index):
        return rows[index][1] if 0 <= index < len(rows) else None

    expected = [
        (*row, i + 1, *(get_time_at(rows, i + offset) for offset in offsets.values()))
        for rows in group_by_signal(readings)
        for i, row in enumerate(rows)
    ]
    numbered_df = with_row_number(
        slice_by_interval(spark, readings, slice_seconds), "position"
    )
    result_df = with_neighbours(numbered_df, col("time"), offsets)
    assert_same_rows(result_df.select(*READING, "position", *offsets), expected)


@few_examples
@given(reading_sets, st.integers(1, 12))
def test_runs_match_sequential_scan(spark, readings, slice_seconds):
    runs = [
        list(run)
        for rows in group_by_signal(readings)
        for _, run in groupby(rows, key=lambda row: row[3] > 0)
    ]
    expected = [
        (*rows[0], rows[-1][1], len(rows), max(r[3] for r in rows)) for rows in runs
    ]
    result_df = find_runs(
        slice_by_interval(spark, readings, slice_seconds), col("data") > 0
    )
    assert_same_rows(
        result_df.select(*READING, "end_time", "readings", "max_data"), expected
    )


@few_examples
@given(reading_sets, reading_sets)
def test_as_of_join(spark, probes, readings):
    def find_nearest(probe):
        candidates = [reading[1:] for reading in readings if reading[0] == probe[0]]
        before = max((row for row in candidates if row[:2] <= probe[1:3]), default=None)
        return before, min(
            (row for row in candidates if row[:2] > probe[1:3]), default=None
        )

    input_dfs = (
        history(spark, rows, DISCRETE).select(*READING) for rows in (probes, readings)
    )
    actual = {
        row[:4]: (row.before, row.after) for row in join_as_of(*input_dfs).collect()
    }
    assert actual == {probe: find_nearest(probe) for probe in probes}


def slice_sizes(df) -> list[int]:
    return values(sliced_readings(df).groupBy("num_sign", SLICE).count(), "count")


def test_only_skewed_days_are_split_with_or_without_broadcast(spark):
    burst = [(1, 1000 + second, 0, 1.0) for second in range(400)]
    df = history(
        spark, [*burst, (1, DAY, 0, 1.0), (2, 5, 0, 1.0), (2, DAY - 1, 0, 1.0)]
    )

    sizes = slice_sizes(df)
    assert sizes[:2] == [1, 2] and sizes[2:] == pytest.approx([25] * 16, abs=1)
    with patch.object(crowding, "_BROADCAST_ROWS", 0):
        assert slice_sizes(df) == sizes


@pytest.mark.parametrize(
    "instants",
    [
        [(second, 0) for second in range(0, DAY, 18)],
        [(500, mcs) for mcs in range(600)] + [(hour * 3600, 0) for hour in range(24)],
        [(500, 0)] * 600,
    ],
    ids=["steady flood", "stuck clock", "copies"],
)
def test_slice_sizes_stay_within_tolerance_of_task_row_limit(spark, instants):
    sizes = slice_sizes(history(spark, [(1, time, mcs, 1.0) for time, mcs in instants]))
    assert sum(sizes) == len(set(instants)) and sizes[-1] <= 42
