"""Deadband compression: keep only readings that differ enough from the last retained value.

Each decision depends on the last retained value (the anchor), so processing a signal-day is
naturally sequential. Skewed days can still be split into slices: for any incoming anchor, the first
retained reading is a running minimum or maximum of the slice, and it determines all later ones.
Each slice therefore computes the final anchor for its few candidate starts, and these small lookup
tables are chained in order to resolve every slice's incoming anchor.
"""

import math
from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
)

from wattvault.operators.readings import READING_ORDER, select_valid_readings
from wattvault.operators.slices import SLICE, TimeSlicing, day_of_slice
from wattvault.runtime import materialize

_SIGNAL_DAY = ["num_sign", "day"]
_SLICE_CONTEXT_SCHEMA = (
    f"num_sign bigint, {SLICE} bigint, band double, anchor double, tail bigint"
)
# Every value is outside the band around this sentinel, so a day's first reading is always retained.
_NO_ANCHOR = math.inf


def apply_deadband(history: DataFrame, num_bands: int = 20) -> DataFrame:
    """Keep each signal's first reading per UTC day and every reading outside the current deadband.

    The deadband extends either side of the last retained value by the day's value range divided by
    ``num_bands``. ``stands_for`` counts a retained reading plus those dropped after it.
    """

    @pandas_udf("array<bigint>")
    def count_readings_udf(
        values: pd.Series, band: pd.Series, anchor: pd.Series, tail: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(map(_count_represented_readings, values, band, anchor, tail)),
            dtype=object,
        )

    readings = select_valid_readings(history)
    slicing = TimeSlicing.measure(readings)
    sorted_readings = sort_array(collect_list(struct(*READING_ORDER)))
    slices_df = (
        slicing.apply(readings)
        .groupBy("num_sign", SLICE)
        .agg(
            *(sorted_readings[name].alias(name) for name in READING_ORDER),
            F.min("data").cast("double").alias("low"),
            F.max("data").cast("double").alias("high"),
        )
    )
    context_cols = {
        "band": (col("high") - col("low")) / num_bands,
        "anchor": lit(_NO_ANCHOR),
        "tail": lit(0),
    }
    if slicing.crowded_days is not None:
        slices_df = materialize(slices_df, "slices")
        slices_df = slices_df.join(
            _compute_slice_context(slices_df, num_bands), ["num_sign", SLICE], "left"
        )
        context_cols = {
            name: coalesce(name, default) for name, default in context_cols.items()
        }
    return (
        slices_df.withColumn(
            "stands_for", count_readings_udf("data", *context_cols.values())
        )
        .select("num_sign", inline(arrays_zip(*READING_ORDER, "stands_for")))
        .where(col("stands_for") > 0)
    )


def _count_represented_readings(
    values: np.ndarray, band: float, anchor: float, tail: int
) -> np.ndarray:
    """Return how many readings each value represents, or 0 if it is dropped.

    The last retained reading also represents ``tail`` readings dropped from later slices.
    """
    retained_indices = []
    for index, value in enumerate(values.tolist()):
        if abs(value - anchor) > band:
            retained_indices.append(index)
            anchor = value
    counts = np.zeros(len(values), dtype=np.int64)
    counts[retained_indices] = np.diff([*retained_indices, len(values) + tail])
    return counts


def _compute_slice_context(slices_df: DataFrame, num_bands: int) -> DataFrame:
    """Compute ``band``, ``anchor`` and ``tail`` for each slice of a multi-slice day."""

    @pandas_udf("positions array<int>, starts array<double>, ends array<double>")
    def trace_anchors_udf(values: pd.Series, band: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_trace_candidate_anchors, values, band),
            columns=["positions", "starts", "ends"],
        )

    slices_df = slices_df.withColumn("day", day_of_slice())
    split_days_df = (
        slices_df.groupBy(_SIGNAL_DAY)
        .agg(
            ((F.max("high") - F.min("low")) / num_bands).alias("band"),
            count("*").alias("parts"),
        )
        .where(col("parts") > 1)
    )
    # Join only the keys by day, so the readings stay partitioned by slice.
    return (
        slices_df.select(*_SIGNAL_DAY, SLICE)
        .join(split_days_df, _SIGNAL_DAY)
        .join(slices_df.drop("day"), ["num_sign", SLICE])
        .withColumn("outcomes", trace_anchors_udf("data", "band"))
        .select(*_SIGNAL_DAY, SLICE, "band", size("data").alias("length"), "outcomes.*")
        .groupBy(_SIGNAL_DAY)
        .applyInPandas(_propagate_anchors, _SLICE_CONTEXT_SCHEMA)
    )


def _trace_candidate_anchors(
    values: np.ndarray, band: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index, value and final anchor of each possible first retained reading in a slice.

    All candidates are traced in a single pass. Paths merge when they retain the same reading, and
    a new value only ever replaces anchors at either end of the sorted anchor list.
    """
    is_candidate = np.ones(len(values), dtype=bool)
    is_candidate[1:] = values[1:] > np.maximum.accumulate(values)[:-1]
    is_candidate[1:] |= values[1:] < np.minimum.accumulate(values)[:-1]
    anchors, successors = [], np.arange(len(values))
    for index, (value, is_retained) in enumerate(
        zip(values.tolist(), is_candidate.tolist())
    ):
        for side in (0, -1):
            while anchors and abs(value - anchors[side][0]) > band:
                successors[anchors.pop(side)[1]], is_retained = index, True
        if is_retained:
            insort(anchors, (value, index))
    while not np.array_equal(successors, next_successors := successors[successors]):
        successors = next_successors
    values_f64 = values.astype(np.float64)
    return (
        np.flatnonzero(is_candidate),
        values_f64[is_candidate],
        values_f64[successors[is_candidate]],
    )


def _propagate_anchors(day: pd.DataFrame) -> pd.DataFrame:
    day = day.sort_values(SLICE)
    anchors = []
    tails = [0] * len(day)
    anchor = _NO_ANCHOR
    anchor_slice_index = 0
    for slice_index, row in enumerate(day.itertuples()):
        anchors.append(anchor)
        outside_band = np.flatnonzero(np.abs(row.starts - anchor) > row.band)
        tails[anchor_slice_index] += int(
            row.positions[outside_band[0]] if outside_band.size else row.length
        )
        if outside_band.size:
            anchor = row.ends[outside_band[0]]
            anchor_slice_index = slice_index
    return day[["num_sign", SLICE, "band"]].assign(anchor=anchors, tail=tails)
