import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.builders import utc_datetime
from wattvault.functions import codes, names, numbers, times
from wattvault.model.loads import Load, load_day_of, unix_time
from wattvault.operators.loads import loads_to_dataframe
from wattvault.runtime import create_small_dataframe


def evaluate(spark, sql_type, inputs, expression):
    df = create_small_dataframe(spark, {"x": sql_type}, [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


def test_wall_clock_and_epoch_seconds_round_trip_across_dst(spark):
    seconds = [-(2**31), -1, 2**31 - 1, *range(1704067200, 1767225600, 1800)]
    timestamps = evaluate(spark, "int", seconds, times.wall_clock("x"))
    assert timestamps == [utc_datetime(second) for second in seconds]
    assert (
        evaluate(spark, "timestamp_ntz", timestamps, times.epoch_seconds("x"))
        == seconds
    )


def test_timestamp_conversion_uses_named_time_zone(spark):
    local_time = datetime(2025, 10, 26, 3)
    zone = "Europe/Moscow"
    assert evaluate(spark, "int", [1761436800], times.wall_clock("x", zone)) == [
        local_time
    ]
    assert evaluate(
        spark, "timestamp_ntz", [local_time], times.epoch_seconds("x", zone)
    ) == [1761436800]


def test_times_before_1970_round_down(spark):
    assert evaluate(
        spark, "timestamp_ntz", [utc_datetime(-0.5)], times.epoch_seconds("x")
    ) == [-1]
    assert evaluate(spark, "int", [-151, -150, -1], times.floor_to("x", 150)) == [
        -300,
        -150,
        -150,
    ]
    assert evaluate(spark, "int", [-1], times.utc_day("x")) == [date(1969, 12, 31)]


def test_ceil_to_can_exceed_int32_range(spark):
    assert evaluate(spark, "int", [2**31 - 1, 150], times.ceil_to("x", 150)) == [
        2147483700,
        150,
    ]


def test_load_day_is_utc_date_of_interval():
    assert load_day_of(datetime.fromisoformat("2025-11-03T05:00+03:00")) == date(
        2025, 11, 3
    )
    assert load_day_of(datetime.fromisoformat("2025-11-03T02:59+03:00")) == date(
        2025, 11, 2
    )
    assert unix_time(datetime.fromisoformat("2025-10-26T03:00+03:00")) == 1761436800


@pytest.mark.parametrize(
    ("pattern", "case_sensitive", "expected"),
    [
        ("%EN6%", False, [True, True, False, False, False]),
        ("%en6", False, [True, True, False, False, False]),
        ("%EN6%", True, [True, False, False, False, False]),
        ("%%", False, [True, True, True, True, False]),
        ("", False, [False, False, False, True, False]),
    ],
)
def test_code_patterns(spark, pattern, case_sensitive, expected):
    with_cyrillic_letter = "xЕN6"
    predicate = codes.code_like(pattern, "x", case_sensitive=case_sensitive)
    matches = evaluate(
        spark, "string", ["xEN6", "xen6", with_cyrillic_letter, "", None], predicate
    )
    assert [bool(match) for match in matches] == expected


def test_code_length_counts_code_points_excluding_trailing_spaces(spark):
    inputs = ["𝔸" * 25 + "  ", " " + "x" * 25, "x" * 25 + "\t", None]
    assert evaluate(spark, "string", inputs, codes.is_overlong("x")) == [
        False,
        True,
        True,
        False,
    ]


def test_pad_code_raises_instead_of_truncating(spark):
    assert evaluate(spark, "string", ["ab ", None], codes.pad_code("x")) == [
        "ab".ljust(25),
        None,
    ]
    with pytest.raises(PySparkException, match="longer than 25"):
        evaluate(spark, "string", ["x" * 26], codes.pad_code("x"))


@pytest.mark.parametrize("ansi", [True, False])
def test_state_codes_round_half_to_even_and_are_null_on_overflow(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    inputs = [2.5, 2.7, 3.5, 32768.0, math.nan]
    assert evaluate(spark, "float", inputs, numbers.to_state_code("x")) == [
        2,
        3,
        4,
        None,
        None,
    ]


def test_table_names_match_between_python_and_spark(spark):
    load = Load(10, date(2026, 1, 2))
    tables = [
        names.STATE_TABLE,
        names.MERGED_TABLE,
        names.EXTERNAL_TABLE,
        names.ARCHIVE_TABLE,
    ]
    expected = [
        "tmp_10_2026_01_02_state",
        "data_10_2026_01_02",
        "ext_data_10",
        "data_10_2026",
    ]
    assert [table.of(load) for table in tables] == expected
    assert (
        list(
            loads_to_dataframe(spark, [load])
            .select([t.per_row() for t in tables])
            .first()
        )
        == expected
    )
