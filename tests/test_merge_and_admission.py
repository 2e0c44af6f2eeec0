import math

import pytest

from tests.builders import DAY_2, staged, values
from wattvault.model.loads import DECLARED_WINDOW
from wattvault.model.schemas import ANALOG, CODE, DISCRETE
from wattvault.operators.admission import validate_readings
from wattvault.operators.snapshots import sample_by_position


@pytest.mark.parametrize(
    ("events", "states", "rows"),
    [
        ([{}], [{}], 1),
        ([{}, {}], [], 1),
        ([], [{"time_page": 1}, {"time_page": 2}], 1),
        ([{"data": None}], [{"data": None}], 1),
        ([{"data": math.nan}], [{"data": math.nan}], 1),
        ([{CODE: "a"}], [{CODE: "a   "}], 1),
        ([{CODE: "a"}], [{CODE: " a"}, {CODE: "A"}], 3),
        ([{"data": 1.0}], [{"data": 2.0}, {"data": 1.0, "mcs": 1}], 3),
        ([{}], [{"load_day": DAY_2}], 2),
    ],
)
def test_merge_deduplicates_only_equal_readings_within_load(
    spark, events, states, rows
):
    assert staged(spark, events, states).merged().count() == rows


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        ({"time": None}, "no_time"),
        ({"time": 1759276799}, "too_early"),
        ({"time": 1759276800}, None),
        ({"time": 1767225598}, None),
        ({"time": 1767225599}, "too_late"),
        ({"data": 32767, "pr": -32768, "mcs": None, "num_sign": 2**40}, None),
        ({"data": 32768}, "data_overflow"),
        ({"mcs": 2**31, "data": 32768}, "mcs_overflow"),
        ({CODE: "x" * 26}, "kks_id_signal_overflow"),
    ],
)
def test_validation_accepts_row_or_rejects_with_reason(spark, row, reason):
    merged_df = staged(spark, [row], family=DISCRETE).merged()
    valid_df, rejected_df = validate_readings(merged_df, DISCRETE, DECLARED_WINDOW)
    assert (valid_df.count(), values(rejected_df, "reason")) == (
        (0, [reason]) if reason else (1, [])
    )


@pytest.mark.parametrize(
    ("signals", "expected"),
    [
        (3, [(0, 0), (1, 2), (3, 1), (5, 0), (6, 2), (8, 1)]),
        (5, [(t, 0) for t in range(10)]),
    ],
)
def test_sampling_selects_every_nth_row_ordered_by_time_and_signal(
    spark, signals, expected
):
    rows = [
        {"time": t, "num_sign": s} for s in range(signals) for t in reversed(range(10))
    ]
    sample_df = sample_by_position(staged(spark, rows).events, ANALOG)
    assert (
        sorted(map(tuple, sample_df.select("time", "num_sign").collect())) == expected
    )


def test_sampling_assigns_unique_positions_to_duplicates_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sample_df = sample_by_position(
        staged(spark, [{}] * 203).events.repartition(8), ANALOG
    )
    assert values(sample_df, "row_pos") == list(range(0, 203, 5))
    assert len(sample_df.inputFiles()) > 1
