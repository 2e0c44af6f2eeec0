"""Compute archive-wide statistics from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from wattvault.functions.numbers import is_finite
from wattvault.model.schemas import LOAD
from wattvault.runtime import union_all

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Quantile rank error is at most 1/500 of the row count; distinct count error is about 0.8%.
_QUANTILE_ACCURACY = 500
_SKETCH_BITS = 14


def compute_value_quantiles(
    history: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each signal's finite values.

    Every estimate is an observed value. Rows are not deduplicated.
    """
    estimates = percentile_approx(
        "data", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        history.where(col("num_sign").isNotNull() & is_finite("data"))
        .groupBy("num_sign")
        .agg(count("*").alias("row_count"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select("num_sign", "row_count", inline(arrays_zip("pct", "estimate")))
        .select("num_sign", "pct", "row_count", "estimate")
    )


def build_load_sketches(history: DataFrame) -> DataFrame:
    """Compute each load's row count and HyperLogLog sketches of ``signals`` and ``instants``."""
    return (
        history.dropna(subset=["num_sign", "mcs"])
        .groupBy(*LOAD)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("num_sign", _SKETCH_BITS).alias("signals"),
            hll_sketch_agg(xxhash64("num_sign", "time", "mcs"), _SKETCH_BITS).alias(
                "instants"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct signals and instants per load, per subsystem and overall from sketches."""
    aggs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("signals")).alias("approx_signals"),
        hll_sketch_estimate(hll_union_agg("instants")).alias("approx_instants"),
    ]

    def aggregate_scope(scope: str, keys: Sequence[str]) -> DataFrame:
        null_keys = {
            name: lit(None).cast(LOAD[name]) for name in LOAD if name not in keys
        }
        df = (
            sketches.groupBy(*keys)
            .agg(*aggs)
            .withColumns({"scope": lit(scope), **null_keys})
        )
        return df.select(
            "scope", *LOAD, "row_count", "approx_signals", "approx_instants"
        )

    scopes = {"load": list(LOAD), "subsystem": ["sub_sys"], "total": []}
    return union_all(aggregate_scope(scope, keys) for scope, keys in scopes.items())


def rank_signals_by_row_count(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the ``top_n`` signals by row count.

    Per-signal counts are small and are partially aggregated before the shuffle, so exact counts
    cost about the same as a frequent-items sketch.
    """
    counts = history.dropna(subset=["num_sign"]).groupBy("num_sign").count()
    sort_order = [desc("count"), asc("num_sign")]
    return (
        counts.orderBy(sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(sort_order)).alias("busy_rank"),
            "num_sign",
            col("count").alias("approx_rows"),
            history.select(count("num_sign")).scalar().alias("total_rows"),
        )
    )
