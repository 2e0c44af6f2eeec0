"""Tests for model reproducibility and accuracy on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.builders import MIDNIGHT, catalog, group_sql_rows, history, values
from tests.comparison import assert_matches_sql, assert_same_rows
from wattvault.analytics import forecast, profiles, unit_guessing
from wattvault.model.loads import DAY, HOUR
from wattvault.operators.catalog import known_units
from wattvault.plans.models import (
    daily_profile_clusters,
    hourly_forecast,
    unit_classifier,
)
from wattvault.plans.sql import with_shared_ctes


def reference_profiles(plant: str) -> dict[int, np.ndarray]:
    sql = "SELECT num_sign, time // 3600 % 24, avg(data::DOUBLE) FROM analog_readings GROUP BY ALL"
    means = {
        key[0]: np.array(rows)[:, 1] for key, rows in group_sql_rows(sql, plant).items()
    }
    return {
        s: (m - m.mean()) / m.std()
        for s, m in means.items()
        if len(m) == 24 and np.ptp(m)
    }


def test_clusters_are_compact_converged_and_reproducible(
    spark, medium_plant, root, configure
):
    result = daily_profile_clusters(spark, medium_plant, root).collect()
    expected_profiles = reference_profiles(medium_plant)
    assert sorted(row.num_sign for row in result) == sorted(expected_profiles)

    points = np.array([expected_profiles[row.num_sign] for row in result])
    labels = np.array([row.cluster_no for row in result])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [row.distance for row in result] == pytest.approx(assigned_distances)
    assert np.array_equal(distances.argmin(axis=1), labels)
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    stored_centroids = (
        spark.read.parquet(f"{root}/cluster_centres").orderBy("cluster_no").collect()
    )
    assert np.allclose([row.centre for row in stored_centroids], centroids)

    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(daily_profile_clusters(spark, medium_plant), result)


def test_constant_and_incomplete_signals_have_no_profile(spark):
    readings = [(1, hour * HOUR, 0, float(hour)) for hour in range(-24, 0)]
    readings += [(2, hour * HOUR, 0, 0.1) for hour in range(24)]
    readings += [(3, hour * HOUR, 0, hour or math.nan) for hour in range(24)]
    assignments_df = profiles.assign_clusters(
        profiles.compute_daily_profiles(history(spark, readings))
    )
    assert_same_rows(
        assignments_df.select("num_sign", "readings", "cluster_no"), [(1, 24, 0)]
    )


@pytest.mark.parametrize("peaks", [[3, 3, 3], [3, 9], [3, 3, 9, 9, 15]])
def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark, peaks):
    readings = [
        (signal, hour * HOUR, 0, float(hour == peak))
        for signal, peak in enumerate(peaks)
        for hour in range(24)
    ]
    assignments_df = profiles.assign_clusters(
        profiles.compute_daily_profiles(history(spark, readings))
    )
    assert len(set(values(assignments_df, "cluster_no"))) == len(set(peaks))


def test_unit_classifier_is_accurate_on_held_out_readings(spark, medium_plant, root):
    result_df = unit_classifier(spark, medium_plant, root)
    is_correct = col("known_unit") == col("predicted_unit")
    assert result_df.select(avg(is_correct.cast("int"))).first()[0] >= 0.8
    assert not spark.read.parquet(f"{root}/unit_model").isEmpty()
    sql = """
        SELECT num_sign, count(*) AS readings, dimension AS known_unit FROM analog_readings
        LEFT JOIN (FROM signal_units JOIN unit_ranges USING (dimension)) USING (num_sign)
        WHERE time >= 1761609600 GROUP BY ALL HAVING readings >= 10
    """
    assert_matches_sql(
        result_df.drop("predicted_unit"), with_shared_ctes(sql), medium_plant
    )


@pytest.mark.parametrize(("unit", "expected"), [("Гц", "Гц"), ("Hz", None)])
def test_predicted_unit_is_null_only_without_training_data(spark, unit, expected):
    units_df = known_units(catalog(spark, {"signal_indx": 1, "dimension": unit}))
    model = unit_guessing.train_unit_model(history(spark, [(1, 0, 0, 50.0)]), units_df)
    unseen_df = history(spark, [(2, second, 0, -3e38) for second in range(10)])
    assert values(unit_guessing.predict_units(unseen_df, model), "predicted_unit") == [
        expected
    ]


def test_forecasts_outperform_mean_baseline_for_most_signals(spark, medium_plant, root):
    result_df = hourly_forecast(spark, medium_plant, root)
    beats_baseline = col("forecast_error") < col("baseline_error")
    errors_df = spark.read.parquet(f"{root}/forecast_errors")
    assert errors_df.select(avg(beats_baseline.cast("int"))).first()[0] >= 0.8
    assert all(math.isfinite(value) for value in values(result_df, "forecast"))
    sql = """
        SELECT num_sign, make_timestamp(hour * 1000000) AS hour_start, level AS actual, baseline
        FROM (SELECT num_sign, avg(level) AS baseline, 1761782400 + unnest(range(24)) * 3600 AS hour
              FROM hourly_means h WHERE h.hour < 1761782400 GROUP BY num_sign HAVING count(*) >= 48)
        LEFT JOIN hourly_means USING (num_sign, hour)
    """
    assert_matches_sql(result_df.drop("forecast"), with_shared_ctes(sql), medium_plant)


def test_forecast_follows_daily_seasonality_and_ignores_outliers_and_future_data(spark):
    past = [(1, MIDNIGHT + hour * HOUR, 0, float(hour % 24)) for hour in range(-120, 0)]
    outliers = [(1, MIDNIGHT - 3 * DAY, 1, -9999.0), (1, MIDNIGHT - 5, 0, math.inf)]
    future = [(1, MIDNIGHT + hour * HOUR, 0, 1e6) for hour in range(100)]
    forecast_df = forecast.forecast_day(
        history(spark, past + outliers + future), MIDNIGHT
    )
    assert [
        row.forecast for row in forecast_df.orderBy("hour_start").collect()
    ] == list(range(24))


def test_clustering_raises_when_not_converged(spark, medium_plant, monkeypatch):
    monkeypatch.setattr(profiles, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        daily_profile_clusters(spark, medium_plant)
