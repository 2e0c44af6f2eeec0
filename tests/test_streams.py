"""Test that streams match batch results regardless of micro-batching, restarts and replays."""

import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import DAY_1, DAY_2, MIDNIGHT, data_files, values
from tests.comparison import assert_same_rows
from tests.hostile_plant import arrow_table
from wattvault.cli import main
from wattvault.jobs.csv_staging import delivery_area
from wattvault.model.loads import DAY, Load
from wattvault.model.schemas import ANALOG, DISCRETE
from wattvault.plans import streams
from wattvault.runtime import unique_name
from wattvault.sources.archive import Archive
from wattvault.sources.tables import StreamingPlantTables
from wattvault.streaming.buckets import NUM_BUCKETS_CONF_KEY
from wattvault.streaming.event_logs import build_burst_log, build_change_log
from wattvault.streaming.live_tables import (
    get_current_values_table,
    start_current_values,
)
from wattvault.streaming.sinks import await_all


def write_stream_file(source_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    temp_file = table_dir / ".arriving"
    pq.write_table(arrow_table(table, rows), temp_file)
    temp_file.rename(table_dir / f"{unique_name('part')}.parquet")


def shuffled_batches(rows: list[dict]) -> list[list[dict]]:
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def load_ordered_batches(rows: list[dict]) -> list[list[dict]]:
    ordered = sorted(rows, key=lambda row: row["load_day"])
    first_split = len(rows) * 2 // 5
    second_split = len(rows) * 9 // 10
    return [
        ordered[:first_split],
        ordered[first_split:second_split],
        ordered[second_split:],
    ]


def delete_last_commit(root: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between write and commit."""
    for commits_dir in Path(root).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def events(day: date, times: list[int], data: float = 1) -> list[dict]:
    row = {"sub_sys": 10, "load_day": day, "num_sign": 1, "mcs": 0, "data": data}
    return [row | {"time": time} for time in times]


def test_late_reading_merges_two_bursts_across_midnight(spark, tmp_path, root):
    def run_bursts_stream():
        bursts_df = streams.stream_event_bursts(spark, str(tmp_path), root)
        return bursts_df.select("start_time", "end_time", "readings")

    day_end = MIDNIGHT + DAY
    before = range(day_end - 5, day_end)
    after = range(day_end + 50, day_end + 55)
    write_stream_file(tmp_path, "analog_event", events(DAY_1, [*before, *after]))
    assert_same_rows(
        run_bursts_stream(), [(before[0], before[-1], 5), (after[0], after[-1], 5)]
    )
    write_stream_file(tmp_path, "analog_event", events(DAY_2, [day_end + 25]))
    assert_same_rows(run_bursts_stream(), [(before[0], after[-1], 11)])


def test_late_reading_retracts_change_without_rewriting_closed_days(
    spark, tmp_path, root
):
    def run_changes_stream():
        return streams.stream_discrete_changes(spark, str(tmp_path), root)

    week_later = date(2025, 11, 2)
    write_stream_file(tmp_path, "discrete_event", events(DAY_1, [MIDNIGHT], data=0))
    write_stream_file(
        tmp_path, "discrete_event", events(week_later, [MIDNIGHT + 7 * DAY + 9], data=1)
    )
    assert values(run_changes_stream(), "quiet_seconds") == [7 * DAY + 9]
    closed_day_files = data_files(root, f"reading_day={DAY_1}")

    write_stream_file(
        tmp_path, "discrete_event", events(week_later, [MIDNIGHT + 6 * DAY], data=1)
    )
    assert values(run_changes_stream(), "quiet_seconds") == [6 * DAY]
    assert data_files(root, f"reading_day={DAY_1}") == closed_day_files


def test_out_of_order_rows_within_load_are_accepted(spark, tmp_path, root):
    latest = MIDNIGHT + 2 * DAY - 1
    earliest = MIDNIGHT - DAY
    for time in (latest, latest, earliest):
        write_stream_file(tmp_path, "analog_event", events(DAY_1, [time]))
        stats_df = streams.stream_window_stats(spark, str(tmp_path), root)
    assert values(stats_df, "readings") == [1, 1]


def test_out_of_order_load_is_merged(spark, tmp_path, root):
    week_later = events(date(2025, 11, 2), [MIDNIGHT + 7 * DAY])
    for rows in (
        events(DAY_1, [MIDNIGHT]),
        week_later,
        events(DAY_1, [MIDNIGHT, MIDNIGHT + 1]),
    ):
        write_stream_file(tmp_path, "analog_event", rows)
        stats_df = streams.stream_window_stats(spark, str(tmp_path), root)
    assert values(stats_df, "readings") == [1, 2]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_latest_values,
        streams.stream_window_stats,
        streams.stream_event_bursts,
    ],
)
def test_single_signal_batch_rewrites_only_its_bucket(
    spark, tmp_path, root, configure, query
):
    burst = events(DAY_1, [MIDNIGHT + second for second in range(5)])
    write_stream_file(
        tmp_path,
        "analog_event",
        [row | {"num_sign": s} for row in burst for s in range(20)],
    )
    configure(NUM_BUCKETS_CONF_KEY, 4)
    query(spark, str(tmp_path), root)
    files_before = data_files(root, "bucket=")

    configure(NUM_BUCKETS_CONF_KEY, 7)
    write_stream_file(tmp_path, "analog_event", events(DAY_1, [MIDNIGHT + 9]))
    assert query(spark, str(tmp_path), root).count() == 20
    assert len({file.parent.name for file in files_before}) == 4
    assert (
        len({file.parent.name for file in files_before ^ data_files(root, "bucket=")})
        == 1
    )


def test_batch_reads_only_last_closed_day_of_history(spark, tmp_path, root):
    def make_state_event(day_offset: int, signal: int, state: int) -> dict:
        (row,) = events(
            DAY_1 + timedelta(day_offset), [MIDNIGHT + day_offset * DAY], state
        )
        return row | {"num_sign": signal}

    def derive_spy(readings, prior_state_df, days):
        state_sizes.append((len(prior_state_df.inputFiles()), prior_state_df.count()))
        return build_change_log().derive(readings, prior_state_df, days)

    log = replace(build_change_log(), derive=derive_spy)
    state_sizes = []
    history = [make_state_event(day, 1, 0) for day in range(9)]
    for rows in (
        [*history, make_state_event(0, 2, 0)],
        [make_state_event(9, 1, 1)],
        [make_state_event(10, 2, 1)],
    ):
        write_stream_file(tmp_path, "discrete_event", rows)
        await_all(
            log.start(StreamingPlantTables(spark, str(tmp_path)).events(DISCRETE), root)
        )
    assert all(
        file_count == 1 and row_count <= 2 for file_count, row_count in state_sizes[1:]
    )
    assert values(log.read(spark, root), "quiet_seconds") == [DAY, 10 * DAY]


def test_multi_day_burst_is_merged_across_batches(spark, tmp_path, root):
    log = build_burst_log(max_gap=DAY // 2)
    for day in range(4):
        times = [MIDNIGHT + day * DAY + i * DAY // 3 for i in range(3)]
        write_stream_file(
            tmp_path, "analog_event", events(DAY_1 + timedelta(day), times)
        )
        await_all(
            log.start(StreamingPlantTables(spark, str(tmp_path)).events(ANALOG), root)
        )
    assert_same_rows(
        log.read(spark, root).select("start_time", "readings"), [(MIDNIGHT, 12)]
    )


def test_backfill_archives_only_closed_days(spark, tmp_path, root):
    line = {"sub_sys": 10, "csv_line": f"{MIDNIGHT},0,1,1.5,0,1,1,0,a"}
    lines = [
        line | {"line_id": i, "load_day": day} for i, day in enumerate([DAY_1, DAY_2])
    ]
    write_stream_file(tmp_path, "analog_csv", lines)
    streams.stream_csv_staging(spark, str(tmp_path), root)
    main(["close-day", "--staging", root, "--day", str(DAY_1)], spark)
    main(
        [
            "backfill",
            "--staging",
            root,
            "--archive",
            f"{root}_2",
            "--since",
            str(DAY_1),
        ],
        spark,
    )

    assert Archive(spark, f"{root}_2", ANALOG).loads() == {Load(10, DAY_1)}
    pages = delivery_area(spark, root).pages.read()
    assert_same_rows(pages, [(10, DAY_1, MIDNIGHT), (80, DAY_1, MIDNIGHT)])


def test_stream_with_trigger_interval_stays_active_and_limits_batch_size(
    spark, tmp_path, root
):
    write_stream_file(tmp_path, "analog_event", events(DAY_1, [MIDNIGHT]))
    stream_df = StreamingPlantTables(spark, str(tmp_path), bytes_per_batch=1).events(
        ANALOG
    )
    (query,) = start_current_values(stream_df, root, every="1 second")
    try:
        for time in (MIDNIGHT + 9, MIDNIGHT + 5):
            write_stream_file(tmp_path, "analog_event", events(DAY_1, [time]))
        query.processAllAvailable()
        assert query.isActive and query.lastProgress.batchId >= 2
    finally:
        query.stop()
    assert values(get_current_values_table(spark, root).read(), "time") == [
        MIDNIGHT + 9
    ]
