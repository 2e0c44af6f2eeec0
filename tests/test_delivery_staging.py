"""Tests for staging producer deliveries. All malformed lines and rows are synthetic test data."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import DAY_1, DAY_2, data_files, staged, values
from tests.comparison import assert_same_rows
from wattvault.jobs.csv_staging import (
    bad_line_quarantine,
    delivery_area,
    stage_delivery,
)
from wattvault.jobs.narrowing import narrowing_quarantine, narrow_staged
from wattvault.model.loads import LoadsRefused
from wattvault.model.schemas import ANALOG, CODE, DELIVERED_LINE, DISCRETE
from wattvault.model.subsystems import FAST_ANALOG, SLOW_ANALOG
from wattvault.operators.csv_lines import parse_lines
from wattvault.runtime import create_small_dataframe
from wattvault.sources.csv_files import csv_table, read_delivered_files
from wattvault.sources.staging import StagingArea


def make_delivery_df(spark, lines, sub_sys=10, day=DAY_1):
    rows = [(line_id, sub_sys, day, line) for line_id, line in enumerate(lines)]
    return create_small_dataframe(spark, DELIVERED_LINE, rows)


def test_parse_lines_reports_first_error_per_malformed_line(spark):
    expected_errors = {
        None: ("empty", None),
        "": ("empty", None),
        '5,0,1,1.5,0,1,1,0,"open': ("quoting", None),
        '5,0,a"b': ("quoting", None),
        "5,0,1,1.5,0,1,1,0,a\n": ("quoting", None),
        "5;0;1;1.5;0;1;1;0;a": ("field_count", None),
        "x,0,1,1.5,0,1,1,0,a,": ("field_count", None),
        " 5,x,1,1.5,0,1,1,0,a": ("value", "time"),
        '5,"",1,1.5,0,1,1,0,a': ("value", "mcs"),
        '5,0,1,"1,5",0,1,1,0,a': ("value", "data"),
        "5,0,1,1e39,0,1,1,0,a": ("value", "data"),
        "5,0,1,nan,0,1,1,0,a": ("value", "data"),
        "5,0,1,1.5,32768,1,1,0,a": ("value", "bzone"),
        "5,0,1,1.5,0,1,1,0," + "a" * 26: ("value", CODE),
    }
    parsed_df = (
        parse_lines(make_delivery_df(spark, expected_errors))
        .orderBy("line_id")
        .select("reason", "bad_field")
    )
    assert parsed_df.collect() == list(expected_errors.values())


def test_parse_lines_casts_valid_fields(spark):
    lines = [
        '+5,"007",4294967296,-1.5e1,,1,1,0,"a,""b""  "',
        ',,,-Infinity,,,,,""',
        ",,,,,,,,",
    ]
    expected = [
        (5, 7, 2**32, -15.0, None, 1, 1, 0, 'a,"b"'),
        (None, None, None, -math.inf, None, None, None, None, ""),
        (None,) * 9,
    ]
    parsed_df = parse_lines(make_delivery_df(spark, lines)).where("reason IS NULL")
    assert_same_rows(parsed_df.select(*ANALOG.reading), expected)


def test_event_delivery_writes_state_pages_and_quarantine_and_overwrites_on_rerun(
    spark, root
):
    lines = [f"{time},0,1,1.5,0,1,1,0,a" for time in (5, 5, 7, -10)]
    area = stage_delivery(
        make_delivery_df(spark, [*lines, "broken"]), root, FAST_ANALOG
    )
    assert values(area.read().events, "time") == [-10, 5, 5, 7]
    assert values(area.read().states, "time_page") == [-10, 5, 5]
    assert_same_rows(
        area.pages.read(), [(s, DAY_1, page) for s in (10, 80) for page in (-10, 5)]
    )
    assert_same_rows(
        bad_line_quarantine(area).read(),
        [(10, DAY_1, 4, "broken", "field_count", None)],
    )

    stage_delivery(make_delivery_df(spark, lines[2:3]), root, FAST_ANALOG)
    assert values(area.read().stacked(), "time") == [7]
    assert area.pages.read().isEmpty() and bad_line_quarantine(area).read().isEmpty()


def test_state_delivery_writes_readable_empty_event_table(spark, root):
    area = stage_delivery(
        make_delivery_df(spark, ["150,7,0,1,1.5,0,1,1,0,a"], 80), root, SLOW_ANALOG
    )
    assert_same_rows(area.read().states.select("time_page", "time"), [(150, 7)])
    events_df = spark.read.parquet(area.events.path)
    assert events_df.isEmpty() and set(ANALOG.reading) <= set(events_df.columns)


def test_narrowing_quarantines_overflowing_rows_with_column_name(spark, root):
    source_tables = staged(
        spark, [{}, {}, {"pr": 2**15}], [{"time_page": 2**31}, {"time": None}], DISCRETE
    )
    area = narrow_staged(source_tables, root)
    assert (area.read().events.count(), area.read().states.count()) == (2, 1)
    quarantined_df = (
        narrowing_quarantine(area)
        .read()
        .select("kind", "bad_column", "pr", "time_page")
    )
    assert_same_rows(
        quarantined_df, [("event", "pr", 2**15, None), ("state", "time_page", 0, 2**31)]
    )


def test_strict_narrowing_publishes_no_tables_for_rejected_load(spark, root):
    with pytest.raises(LoadsRefused):
        narrow_staged(
            staged(spark, [{}], [{"data": 2**15}], DISCRETE), root, strict=True
        )
    area = StagingArea(spark, root, DISCRETE)
    assert area.events.read().isEmpty() and area.staged_loads() == set()


def test_export_writes_plain_csv_and_overwrites_on_rerun(spark, root):
    export = csv_table(spark, root, ANALOG.reading)
    export.replace(staged(spark, [{"load_day": DAY_2}]).events)
    rows = [
        {"time": 1, "data": math.inf, CODE: ""},
        {"time": 2, "data": None, CODE: None},
    ]
    export.replace(staged(spark, rows).events)

    lines = sorted(
        line for file in data_files(root) for line in file.read_text().splitlines()
    )
    assert lines == ['1,0,1,Infinity,0,0,0,0,""', "2,0,1,,0,0,0,0,"]


def write_delivery_file(root, lines) -> str:
    partition_dir = root / "sub_sys=10" / f"load_day={DAY_1}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(root)


@pytest.mark.parametrize("line", ["word,0,1,1.5,0,1,1,0,a", "5,0,1"])
def test_export_read_raises_on_malformed_row(spark, tmp_path, line):
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        csv_table(
            spark, write_delivery_file(tmp_path, [line]), ANALOG.reading
        ).read().collect()


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ('5,0,1,1.5,0,1,1,0,"open', "quoting"),
        ("5,0,1", "field_count"),
        ("5,0,1,1e99,0,1,1,0,a", "value of data"),
        ("5,0,1,1.5f,0,1,1,0,a", "value of data"),
        ("5,0,1,1.5,0,1,1,0," + "a" * 40, f"value of {CODE}"),
    ],
)
def test_read_delivered_files_raises_on_malformed_line_even_for_count(
    spark, tmp_path, line, fault
):
    valid_line = "5,0,1,1.5,0,1,1,0,a"
    with pytest.raises(Exception, match=rf"load 10/{DAY_1} \({fault}\)"):
        read_delivered_files(
            spark,
            write_delivery_file(tmp_path, [valid_line, line, valid_line]),
            "event",
        ).count()


def test_large_delivered_file_is_split_into_multiple_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    lines = [f'{time},0,1,1.5,0,1,1,0,"a,b"\r' for time in range(2000)]
    df = read_delivered_files(spark, write_delivery_file(tmp_path, lines), "event")
    assert_same_rows(df.select("time", CODE), [(time, "a,b") for time in range(2000)])
    assert df.select(spark_partition_id()).distinct().count() > 4
