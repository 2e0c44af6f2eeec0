"""Multivariate anomaly detection: score the hours in which a parameter's signals diverge.

The model has one common factor per parameter. Each signal is predicted from the leave-one-out
weighted mean of its peers, derived from a single sum per parameter and hour. The cost is therefore
linear in the number of signals, and a shift shared by all of them is not flagged, however large.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    median,
    nullif,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
)

from wattvault.functions.times import wall_clock
from wattvault.operators.catalog import parameter_members
from wattvault.operators.crowding import salted_join
from wattvault.operators.peers import PARAMETER
from wattvault.operators.series import hourly_means
from wattvault.operators.sizing import PartitionSizing
from wattvault.runtime import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Z-scores are clipped to this limit before fitting so outliers do not distort the model.
_TRAINING_Z_LIMIT = 3.0
# Lower bound on a fit's residual scale, in z-score units.
_NOISE_FLOOR = 0.05


def score_hours(
    history: DataFrame, catalog: DataFrame, min_hours: int = 24, threshold: float = 6.0
) -> DataFrame:
    """Return an anomaly score for each parameter and hour with at least two reporting signals.

    ``score`` is the root mean square of the signals' residuals, each normalised by that signal's
    residual scale. ``suspect_sign`` has the largest normalised residual, ``suspect_score``, and
    ``is_anomaly`` is true if that exceeds ``threshold``. Signals that are constant, or overlap with
    their peers for fewer than ``min_hours`` hours, are excluded.
    """
    member_window = Window.partitionBy(PARAMETER, "num_sign")
    sizing = PartitionSizing.measure(history)
    hourly_df = _standardise(hourly_means(history, sizing))
    members_df = salted_join(
        parameter_members(catalog), hourly_df, ["num_sign"], sizing=sizing
    )
    # An equal-weight first pass estimates each signal's signed correlation with its peers.
    unweighted_df = _with_consensus(members_df.withColumn("weight", lit(1.0)))
    correlation = try_divide(
        covar_pop("tame", "consensus").over(member_window),
        stddev_pop("tame").over(member_window)
        * stddev_pop("consensus").over(member_window),
    )
    weighted_df = _with_consensus(
        unweighted_df.withColumn("weight", coalesce(correlation, lit(0.0)))
    )

    slope, intercept = (
        coalesce(regr_fn("tame", "consensus").over(member_window), lit(0.0))
        for regr_fn in (regr_slope, regr_intercept)
    )
    predictions = (
        intercept + slope * col(name) for name in ("consensus", "raw_consensus")
    )
    residuals = (F.abs(col("z") - prediction) for prediction in predictions)
    residual_scale = greatest(
        _MAD_TO_SIGMA * median("miss").over(member_window), lit(_NOISE_FLOOR)
    )
    top_outlier = F.max(struct("departure", "num_sign"))
    return (
        weighted_df.withColumns(
            {"miss": least(*residuals), "hours": count("*").over(member_window)}
        )
        .where(col("hours") >= min_hours)
        .withColumn("departure", col("miss") / residual_scale)
        .withColumn("hour_start", wall_clock("hour"))
        .transform(sizing.spread, PARAMETER, "hour_start")
        .groupBy(PARAMETER, "hour_start")
        .agg(
            count("*").alias("signals"),
            sqrt(avg(col("departure") ** 2)).alias("score"),
            top_outlier["num_sign"].alias("suspect_sign"),
            top_outlier["departure"].alias("suspect_score"),
        )
        .withColumn("is_anomaly", col("suspect_score") > threshold)
    )


def _standardise(hourly_df: DataFrame) -> DataFrame:
    """Convert each signal's levels to robust z-scores (``z``) and clipped z-scores (``tame``)."""
    signal_window = Window.partitionBy("num_sign")
    abs_deviation = F.abs("centred")
    mad = nullif(median(abs_deviation).over(signal_window), lit(0.0))
    scale = _MAD_TO_SIGMA * coalesce(mad, avg(abs_deviation).over(signal_window))
    clipped_z = greatest(least("z", lit(_TRAINING_Z_LIMIT)), lit(-_TRAINING_Z_LIMIT))
    return (
        hourly_df.withColumn(
            "centred", col("level") - median("level").over(signal_window)
        )
        .withColumn("z", try_divide("centred", scale))
        .dropna(subset=["z"])
        .select("num_sign", "hour", "z", clipped_z.alias("tame"))
    )


def _with_consensus(df: DataFrame) -> DataFrame:
    """Add the leave-one-out weighted mean of the signals in each row's parameter and hour.

    ``consensus`` uses clipped z-scores, so a single outlier does not cause its peers to be flagged.
    ``raw_consensus`` uses unclipped z-scores, so a large shift shared by all is not flagged either.
    """
    df = materialize(
        df.select(PARAMETER, "num_sign", "hour", "z", "tame", "weight"), "members"
    )
    weight = col("weight")
    terms = {"tame": weight * col("tame"), "z": weight * col("z"), "weight": weight**2}
    sizing = PartitionSizing.measure(df)
    hourly_groups = sizing.spread(df, PARAMETER, "hour").groupBy(PARAMETER, "hour")
    totals_df = hourly_groups.agg(
        *(F.sum(term).alias(f"all_{name}") for name, term in terms.items())
    )

    def sum_over_peers(name: str) -> Column:
        return col(f"all_{name}") - terms[name]

    return (
        salted_join(df, totals_df, [PARAMETER, "hour"], sizing=sizing)
        .where(sum_over_peers("weight") > 1e-9)
        .withColumn("consensus", sum_over_peers("tame") / sum_over_peers("weight"))
        .withColumn("raw_consensus", sum_over_peers("z") / sum_over_peers("weight"))
        .transform(sizing.spread, PARAMETER, "num_sign")
    )
