"""Tests that task count scales with table size, keeping tasks bounded and results unchanged."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from tests.builders import MIDNIGHT, catalog, make_df, history, staged, utc_datetime
from tests.comparison import assert_same_rows
from wattvault.analytics.forecast import forecast_day
from wattvault.analytics.level_shifts import segment_by_level
from wattvault.analytics.profiles import compute_daily_profiles
from wattvault.analytics.sensor_faults import find_range_excursions
from wattvault.jobs.retention import expire
from wattvault.jobs.upsert import upsert
from wattvault.model.loads import DAY, HOUR
from wattvault.model.schemas import ANALOG
from wattvault.operators import crowding
from wattvault.operators.catalog import parameter_members
from wattvault.operators.peers import correlate_peers
from wattvault.operators.series import collect_series, hourly_means
from wattvault.operators.sizing import TASK_ROWS_SETTING
from wattvault.runtime import unique_name
from wattvault.sources.archive import Archive

SIZED_STAGES = {
    "stuck_signals": 2,
    "resample_linear": 3,
    "trend_compression": 2,
    "analog_at_switch": 3,
    "rolling_statistics": 2,
    "joint_anomaly_scores": 3,
    "level_shift_segments": 2,
    "parameter_wide_table": 3,
    "peer_regression": 5,
    "range_excursions": 2,
    "analog_rollups": 1,
    "spike_detection": 2,
    "signal_correlation": 2,
    "hourly_forecast": 2,
    "daily_profile_clusters": 1,
}


def collect_stages(spark, action) -> list:
    sc = spark.sparkContext
    job_group = unique_name("watched")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [stage for stage in stages if stage]


def tasks_per_stage(spark, action) -> list[int]:
    return [stage.numCompletedTasks for stage in collect_stages(spark, action)]


def max_shuffle_rows_per_task(spark, action) -> int:
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in collect_stages(spark, action):
        tasks = status_store.taskList(
            stage.stageId, stage.currentAttemptId, stage.numTasks
        ).iterator()
        while tasks.hasNext():
            max_rows = max(
                max_rows,
                tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead(),
            )
    return max_rows


@pytest.mark.parametrize("copies", [3, 100])
def test_expire_distributes_row_comparison_across_tasks(spark, root, configure, copies):
    expired_rows = [(1, MIDNIGHT - 1, 0, -0.0)] * copies + [
        (2, MIDNIGHT - 2, m, 1.0) for m in range(200)
    ]
    archive, cold_archive = (
        Archive(spark, f"{root}/{name}", ANALOG) for name in ("hot", "cold")
    )
    archive.append(history(spark, [*expired_rows, (1, MIDNIGHT, 0, 1.0)]))
    cold_archive.append(history(spark, [expired_rows[0], (1, MIDNIGHT - 1, 0, 0.0)]))
    configure(TASK_ROWS_SETTING, len(expired_rows) // 15)

    assert (
        max(tasks_per_stage(spark, lambda: expire(archive, cold_archive, MIDNIGHT)))
        >= 30
    )
    cold_counts_df = cold_archive.read().groupBy(col("data").cast("string")).count()
    assert dict(cold_counts_df.collect()) == {"-0.0": copies, "0.0": 1, "1.0": 200}
    assert archive.read().count() == 1


def shuffled_bytes(spark) -> int:
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    return jvm_sc.statusStore().executorList(True).head().totalShuffleWrite()


def test_upsert_shuffles_rows_once_for_merge_and_once_for_write(spark, root, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [{"time": MIDNIGHT + i, "mcs": i, "data": i / 7} for i in range(20_000)]
    archive = Archive(spark, root, ANALOG)
    initial_bytes = shuffled_bytes(spark)
    archive.append(make_df(spark, ANALOG.archived, rows))
    single_shuffle_bytes = shuffled_bytes(spark) - initial_bytes
    actions = (
        upsert(staged(spark, rows[::1000]), archive).toArrow()["action"].to_pylist()
    )
    assert (actions.count("updated"), actions.count("kept")) == (20, 19_980)
    assert (
        shuffled_bytes(spark) - initial_bytes - single_shuffle_bytes
        < 3 * single_shuffle_bytes
    )


@pytest.mark.parametrize("copies", [2, 200])
def test_upsert_handles_rare_and_hot_keys_consistently(spark, root, configure, copies):
    existing_rows = [{"mcs": mcs, "data": -1.0} for mcs in (1, 2, None)] * copies
    incoming_rows = [
        {"mcs": mcs, "data": float(i)} for mcs in (2, 3) for i in range(1, copies + 1)
    ]
    archive = Archive(spark, root, ANALOG)
    archive.append(make_df(spark, ANALOG.archived, existing_rows))
    configure(TASK_ROWS_SETTING, copies)
    result_df = upsert(staged(spark, incoming_rows), archive).select(
        "action", "mcs", "data"
    )

    expected = [("kept", 1, -1.0), ("kept", None, -1.0)] * copies
    expected += [("updated", 2, float(copies)), ("inserted", 3, float(copies))]
    assert_same_rows(result_df, expected)
    assert_same_rows(
        archive.read().select("mcs", "data"), [row[1:] for row in expected]
    )


def hourly_readings(num_signals: int, num_hours: int, value_fn) -> list[tuple]:
    return [
        (signal, MIDNIGHT + hour * HOUR, 0, value_fn(hour))
        for signal in range(num_signals)
        for hour in range(num_hours)
    ]


@pytest.mark.parametrize(
    "broadcast_rows", [20, 1000], ids=["long catalog", "short catalog"]
)
def test_unit_lookup_join_bounds_shuffle_rows_per_task(
    spark, configure, broadcast_rows
):
    readings = hourly_readings(200, 30, lambda hour: 51.0 if 20 <= hour < 26 else 50.0)
    readings += [
        (signal, MIDNIGHT + second, 0, 49.0)
        for signal in (-1, -2)
        for second in range(100)
    ]
    catalog_df = catalog(
        spark,
        *({"signal_indx": signal, "dimension": "Гц"} for signal in range(-1, 190)),
    )
    start = MIDNIGHT + 20 * HOUR
    end = MIDNIGHT + 25 * HOUR
    expected = [(signal, "high", start, 0, end, 6, 51.0) for signal in range(190)]
    expected += [(-1, "low", MIDNIGHT, 0, MIDNIGHT + 99, 100, 49.0)]
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(TASK_ROWS_SETTING, 400)

    def run() -> None:
        assert_same_rows(
            find_range_excursions(history(spark, readings), catalog_df), expected
        )

    with patch.object(crowding, "_BROADCAST_ROWS", broadcast_rows):
        assert 0 < max_shuffle_rows_per_task(spark, run) <= 1200


@pytest.mark.parametrize("instants", [3, 6000], ids=["copies", "flood"])
def test_skewed_day_aggregation_bounds_shuffle_rows_per_task(
    spark, configure, instants
):
    micros = [min(i, instants - 1) for i in range(6000)]
    df = history(spark, [(1, MIDNIGHT, mcs, float(mcs)) for mcs in micros]).repartition(
        40
    )
    expected = [
        (1, utc_datetime(MIDNIGHT), utc_datetime(MIDNIGHT), 1, (instants - 1) / 2)
    ]
    configure(TASK_ROWS_SETTING, 400)

    def run() -> None:
        assert_same_rows(segment_by_level(df), expected)

    assert 0 < max_shuffle_rows_per_task(spark, run) <= 1200


def test_peer_correlation_scales_task_count_with_series_points(spark, configure):
    series = collect_series(
        hourly_means(history(spark, hourly_readings(200, 30, float)))
    )
    catalog_rows = (
        {"signal_indx": signal, "kks_id_param": f"P{signal // 2}"}
        for signal in range(200)
    )
    configure(TASK_ROWS_SETTING, 400)
    pairs_df = correlate_peers(
        series, parameter_members(catalog(spark, *catalog_rows)), 24
    )

    expected = [(signal, signal + 1, 30, 1.0) for signal in range(0, 200, 2)]
    task_counts = tasks_per_stage(spark, lambda: assert_same_rows(pairs_df, expected))
    assert sum(num_tasks >= 15 for num_tasks in task_counts) >= 2


def test_forecast_sorts_twice_and_uses_most_recent_values(spark, capsys):
    levels = [100.0, 100.0, 1.0, 2.0, 9.0, 50.0]
    readings = [
        (1, MIDNIGHT + (day - 5) * DAY, 0, level) for day, level in enumerate(levels)
    ]
    forecast_df = forecast_day(history(spark, readings), MIDNIGHT, min_hours=3)
    forecast_df.explain()
    assert capsys.readouterr().out.count("- Sort ") == 2

    remaining_hours = [
        (1, utc_datetime(MIDNIGHT + hour * HOUR), None, 42.4, 2.0)
        for hour in range(1, 24)
    ]
    assert_same_rows(
        forecast_df, [(1, utc_datetime(MIDNIGHT), 50.0, 42.4, 2.0), *remaining_hours]
    )


def test_compute_daily_profiles_bounds_shuffle_rows_per_task(spark, configure):
    df = history(spark, hourly_readings(200, 30, lambda hour: 5.0 + hour % 2))
    expected = [(signal, 30, [-1.0, 1.0] * 12) for signal in range(200)]
    rounded_profile = transform("profile", lambda z: F.round(z, 9))
    configure(TASK_ROWS_SETTING, 400)

    def run() -> None:
        assert_same_rows(
            compute_daily_profiles(df).withColumn("profile", rounded_profile), expected
        )

    assert 0 < max_shuffle_rows_per_task(spark, run) <= 1200
