"""Connected components, correlations and peer regressions for signals that share parameters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    regr_intercept,
    regr_slope,
    size,
    sqrt,
    when,
)

from wattvault.operators.catalog import parameter_members
from wattvault.operators.components import connected_components
from wattvault.operators.crowding import salted_join
from wattvault.operators.peers import PARAMETER, best_peers, correlate_peers
from wattvault.operators.series import collect_series, hourly_means
from wattvault.operators.sizing import PartitionSizing
from wattvault.runtime import materialize
from wattvault.sources.intermediate import MaterializeFn, workspace

MIN_SHARED_HOURS = 24


def group_connected_signals(catalog: DataFrame) -> DataFrame:
    """Group signals linked by shared parameters into components, labelled by minimum signal ID.

    Each parameter is represented by its minimum signal ID, its hub. Only signals with multiple hubs
    add edges, so the graph used for iteration is much smaller than the catalog.
    """
    with workspace(catalog.sparkSession, "components") as materialize_fn:
        grouped_df = materialize(_with_group_ids(catalog, materialize_fn), "groups")
    sizes_df = grouped_df.groupBy("group_id").agg(
        count("*").alias("group_signals"),
        coalesce(F.sum("params_led"), lit(0)).alias("group_params"),
    )
    return salted_join(grouped_df, sizes_df, ["group_id"]).select(
        "signal_indx", *sizes_df.columns
    )


def _with_group_ids(catalog: DataFrame, materialize_fn: MaterializeFn) -> DataFrame:
    """Return each signal's ``group_id`` and the number of parameters for which it is the hub."""
    members_df = parameter_members(catalog)
    hubs_df = members_df.groupBy(PARAMETER).agg(F.min("num_sign").alias("hub"))
    signal_hubs_df = materialize_fn(
        salted_join(members_df, hubs_df, [PARAMETER]).drop(PARAMETER)
    )
    min_hubs_df = signal_hubs_df.groupBy("num_sign").agg(
        F.min("hub").alias("least_hub"),
        count_if(col("hub") == col("num_sign")).alias("params_led"),
    )
    edges_df = (
        salted_join(signal_hubs_df, min_hubs_df, ["num_sign"])
        .where(col("hub") > col("least_hub"))
        .select(col("hub").alias("node"), col("least_hub").alias("root"))
        .distinct()
    )
    signals_df = catalog.select("signal_indx").dropna().distinct()
    nodes_df = signals_df.join(
        min_hubs_df, col("signal_indx") == col("num_sign"), "left"
    ).select(
        "signal_indx", coalesce("least_hub", "signal_indx").alias("node"), "params_led"
    )
    components_df = salted_join(
        nodes_df, connected_components(edges_df, materialize_fn), ["node"], "left"
    )
    return components_df.withColumn("group_id", coalesce("root", "node"))


def compute_peer_correlations(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Correlate the hourly means of each pair of signals that share a parameter."""
    series_df = collect_series(hourly_means(history)).where(
        size("hours") >= MIN_SHARED_HOURS
    )
    return correlate_peers(series_df, parameter_members(catalog), MIN_SHARED_HOURS)


def fit_peer_regressions(
    history: DataFrame, catalog: DataFrame, test_from: int
) -> DataFrame:
    """Fit a linear regression of each signal's hourly means on those of its most correlated peer.

    Hours before Unix time ``test_from`` are used to select the peer and fit the model. The
    remaining hours form the test set.
    """
    sizing = PartitionSizing.measure(history)
    materialized_df = materialize(hourly_means(history, sizing), "hourly")
    hourly_df = sizing.spread(materialized_df, "num_sign")
    is_train = col("hour") < test_from
    series_df = collect_series(hourly_df.where(is_train)).where(
        size("hours") >= MIN_SHARED_HOURS
    )
    best_peers_df = best_peers(series_df, parameter_members(catalog), MIN_SHARED_HOURS)
    peer_hourly_df = materialized_df.withColumnsRenamed(
        {"num_sign": "peer_sign", "level": "peer_level"}
    )

    signal_window = Window.partitionBy("num_sign")
    train_target = when(is_train, col("level"))
    predictor = col("peer_level")
    coefficients = {
        "slope": regr_slope(train_target, predictor).over(signal_window),
        "intercept": regr_intercept(train_target, predictor).over(signal_window),
    }
    residual = col("level") - (col("intercept") + col("slope") * predictor)
    return (
        hourly_df.join(sizing.spread(best_peers_df, "num_sign"), "num_sign")
        .transform(sizing.spread, "peer_sign", "hour")
        .join(sizing.spread(peer_hourly_df, "peer_sign", "hour"), ["peer_sign", "hour"])
        .transform(sizing.spread, "num_sign")
        .withColumns(coefficients)
        .groupBy("num_sign", "peer_sign")
        .agg(
            count_if(is_train).alias("train_hours"),
            *(first(name).alias(name) for name in coefficients),
            count_if(~is_train).alias("test_hours"),
            sqrt(avg(when(~is_train, residual**2))).alias("test_rmse"),
        )
    )
