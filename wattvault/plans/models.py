"""Queries that analyse relationships between signals and fit models to them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattvault.analytics import forecast, profiles, related_signals, unit_guessing
from wattvault.model.loads import unix_time
from wattvault.model.schemas import ANALOG
from wattvault.operators.catalog import known_units
from wattvault.plans.common import output_folder, overwrite_and_read_table
from wattvault.sources.tables import PlantTables

FIRST_TEST_DAY = date(2025, 10, 28)
FORECAST_DAY = date(2025, 10, 30)


def signal_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog signals into connected components linked by shared parameters.

    Each group can be loaded or analysed independently.
    """
    return related_signals.group_connected_signals(
        PlantTables(spark, data_dir).catalog()
    )


def signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the hourly means of analog signals that share a parameter."""
    tables = PlantTables(spark, data_dir)
    return related_signals.compute_peer_correlations(
        tables.history(ANALOG), tables.catalog()
    )


def peer_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Fit and write a model per analog sensor for imputing its values when it fails.

    Each model is a linear regression on the best related signal. ``test_rmse`` is its error on
    held-out hours.
    """
    tables = PlantTables(spark, data_dir)
    history_df = tables.history(ANALOG)
    catalog_df = tables.catalog()
    regressions_df = related_signals.fit_peer_regressions(
        history_df, catalog_df, unix_time(test_from)
    )
    return overwrite_and_read_table(regressions_df, output, "substitute_lines")


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group analog signals into up to eight clusters by daily profile.

    Profiles are normalised for level and scale. The cluster centroids are written to a table.
    """
    history_df = PlantTables(spark, data_dir).history(ANALOG)
    assignments_df = profiles.assign_clusters(
        profiles.compute_daily_profiles(history_df)
    )
    centroids_df = overwrite_and_read_table(
        profiles.cluster_centres(assignments_df), output, "cluster_centres"
    )
    return profiles.compute_centroid_distances(assignments_df, centroids_df)


def unit_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Predict each analog signal's unit from its values.

    Useful for completing and validating the catalog. The model is trained on data before
    ``test_from`` and written to a table.
    """
    tables = PlantTables(spark, data_dir)
    history_df = tables.history(ANALOG)
    units_df = known_units(tables.catalog())
    is_train = col("time") < unix_time(test_from)
    model_df = unit_guessing.train_unit_model(history_df.where(is_train), units_df)
    return (
        unit_guessing.predict_units(
            history_df.where(~is_train),
            overwrite_and_read_table(model_df, output, "unit_model"),
        )
        .join(units_df, "num_sign", "left")
        .select(
            "num_sign",
            "readings",
            col("dimension").alias("known_unit"),
            "predicted_unit",
        )
    )


def hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = FORECAST_DAY,
) -> DataFrame:
    """Forecast each analog signal's 24 hourly means for ``day`` from the preceding days.

    Writes per-signal errors for the forecast and a mean baseline, to show where the forecast helps.
    """
    history_df = PlantTables(spark, data_dir).history(ANALOG)
    root = output_folder(spark, output)
    forecasts_df = overwrite_and_read_table(
        forecast.forecast_day(history_df, unix_time(day)), root, "forecasts"
    )
    overwrite_and_read_table(
        forecast.compute_forecast_errors(forecasts_df), root, "forecast_errors"
    )
    return forecasts_df
