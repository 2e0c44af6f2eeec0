"""Infer a signal's unit with a naive Bayes classifier over a log-scale histogram of its values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    log2,
    signum,
    struct,
)

from wattvault.model.units import UNIT_SYMBOLS
from wattvault.operators.slices import sliced_readings

# Bins are about 9% wide; roughly 2,000 of them cover the full float range.
_BINS_PER_OCTAVE = 8
# Smoothing probability for bins in which a unit has no training data.
_UNSEEN_PROBABILITY = 1e-5


def build_value_histograms(history: DataFrame) -> DataFrame:
    """Count each signal's readings per ``bin`` on a signed logarithmic scale."""
    value = col("data").cast("double")
    log_value = signum(value) * log2(1 + F.abs(value)) * _BINS_PER_OCTAVE
    return (
        sliced_readings(history)
        .groupBy("num_sign", floor(log_value).alias("bin"))
        .count()
    )


def train_unit_model(history: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the ``evidence`` for each unit and bin observed in the training data.

    Evidence is the log-likelihood ratio relative to an unseen bin. All signals in ``units`` are
    weighted equally, regardless of their reading count.
    """
    frequency = col("count") / F.sum("count").over(Window.partitionBy("num_sign"))
    likelihood = col("weight") / F.sum("weight").over(Window.partitionBy("dimension"))
    return (
        build_value_histograms(history)
        .withColumn("weight", frequency)
        .join(units, "num_sign")
        .groupBy("dimension", "bin")
        .agg(F.sum("weight").alias("weight"))
        .select(
            "dimension",
            "bin",
            log1p(likelihood / _UNSEEN_PROBABILITY).alias("evidence"),
        )
    )


def predict_units(
    history: DataFrame, model: DataFrame, min_readings: int = 10
) -> DataFrame:
    """Predict the most likely trained unit for signals with at least ``min_readings`` readings."""
    trained_units = {
        row.dimension for row in model.select("dimension").distinct().collect()
    }
    units = [unit for unit in UNIT_SYMBOLS if unit in trained_units]
    evidence_by_bin = (
        model.groupBy("bin").pivot("dimension", list(UNIT_SYMBOLS)).sum("evidence")
    )
    candidates = [
        struct(
            F.sum(col("count") * coalesce(unit, lit(0.0))).alias("evidence"),
            lit(unit).alias("unit"),
        )
        for unit in units
    ]
    prediction = (
        array_max(array(*candidates))["unit"] if units else lit(None).cast("string")
    )
    return (
        build_value_histograms(history)
        .join(broadcast(evidence_by_bin), "bin", "left")
        .groupBy("num_sign")
        .agg(F.sum("count").alias("readings"), prediction.alias("predicted_unit"))
        .where(col("readings") >= min_readings)
    )
