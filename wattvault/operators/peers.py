"""Pairwise operations on peers (signals that share a parameter), in tiles of bounded size.

One parameter may link a large part of the plant. Its signals are hashed into blocks, and each
pair of blocks (a tile) is processed independently, so no task holds the whole parameter.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from wattvault.operators.crowding import salted_join
from wattvault.operators.sizing import PartitionSizing
from wattvault.runtime import materialize, shuffle_partitions

PARAMETER = "kks_id_param"
SIGNALS_PER_BLOCK = 128

_CORRELATION_SCHEMA = "sign_a bigint, sign_b bigint, hours bigint, correlation double"
# Correlations that agree to this many decimals differ only by floating-point noise.
_TIE_DECIMALS = 12


def switch_analog_pairs(
    members: DataFrame,
    switches: DataFrame,
    analogs: DataFrame,
    block_size: int = SIGNALS_PER_BLOCK,
) -> DataFrame:
    """Return the distinct (``switch_sign``, ``analog_sign``) pairs that share a parameter.

    Only signals with rows in ``switches`` and ``analogs``, respectively, are included.
    """
    blocked_df = _with_blocks(_filter_members_with_data(members, analogs), block_size)
    keys = [PARAMETER, "block"]
    num_partitions = shuffle_partitions(members.sparkSession)
    analog_df = blocked_df.select(*keys, col("num_sign").alias("analog_sign"))
    block_counts = blocked_df.select(PARAMETER, "blocks").distinct()
    switch_df = salted_join(
        _filter_members_with_data(members, switches), block_counts, [PARAMETER]
    ).select(
        PARAMETER,
        _explode_blocks().alias("block"),
        col("num_sign").alias("switch_sign"),
    )
    pairs = switch_df.repartition(num_partitions, *keys).join(
        analog_df.repartition(num_partitions, *keys), keys
    )
    return pairs.select("switch_sign", "analog_sign").distinct()


def correlate_peers(
    series: DataFrame,
    members: DataFrame,
    min_hours: int,
    block_size: int = SIGNALS_PER_BLOCK,
) -> DataFrame:
    """Compute the Pearson ``correlation`` of peers ``sign_a < sign_b`` over their shared ``hours``.

    The correlation is null if either series is constant over those hours. Pairs with fewer than
    ``min_hours`` shared hours are excluded.
    """

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(tile, min_hours)

    return (
        _tiles(series, members, block_size)
        .applyInPandas(correlate, _CORRELATION_SCHEMA)
        .groupBy("sign_a", "sign_b", "hours")
        .agg(F.max("correlation").alias("correlation"))
    )


def best_peers(
    series: DataFrame,
    members: DataFrame,
    min_hours: int,
    block_size: int = SIGNALS_PER_BLOCK,
) -> DataFrame:
    """Return the ``peer_sign`` with the highest absolute correlation for each ``num_sign``.

    Ties go to the smallest ``peer_sign``. Each tile returns one candidate per signal, so the full
    set of pairs is never emitted as Spark rows.
    """

    def select_candidates(tile: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_tile(tile, min_hours).dropna()
        swapped_pairs = pairs.rename(columns={"sign_a": "sign_b", "sign_b": "sign_a"})
        all_pairs = pd.concat([pairs, swapped_pairs])
        all_pairs["correlation"] = all_pairs["correlation"].abs().round(_TIE_DECIMALS)
        ranked_pairs = all_pairs.sort_values(
            ["correlation", "sign_b"], ascending=[False, True]
        )
        return ranked_pairs.drop_duplicates("sign_a")

    return (
        _tiles(series, members, block_size)
        .applyInPandas(select_candidates, _CORRELATION_SCHEMA)
        .groupBy(col("sign_a").alias("num_sign"))
        .agg(min_by("sign_b", struct(-col("correlation"), "sign_b")).alias("peer_sign"))
    )


def _filter_members_with_data(members: DataFrame, df: DataFrame) -> DataFrame:
    signals = df.select("num_sign").distinct()
    return materialize(salted_join(members, signals, ["num_sign"]), "members")


def _with_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add the parameter's block count (``blocks``) and each member's hash bucket (``block``)."""
    counts = members.groupBy(PARAMETER).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block = pmod(xxhash64("num_sign"), col("blocks"))
    return salted_join(members, counts, [PARAMETER]).withColumn("block", block)


def _explode_blocks() -> Column:
    return explode(sequence(lit(0).cast("bigint"), col("blocks") - 1))


def _tiles(series: DataFrame, members: DataFrame, block_size: int) -> GroupedData:
    """Group the series by tile, replicating each to every tile that includes its block.

    Each row holds a whole series, so shuffles are sized by data points rather than row count.
    """
    spark = series.sparkSession
    series = materialize(series, "series")
    blocked_df = _with_blocks(_filter_members_with_data(members, series), block_size)
    num_points, avg_length = series.select(
        F.sum(size("hours")), avg(size("hours"))
    ).first()
    num_replicas = blocked_df.select(F.sum("blocks")).first()[0]
    tile_sizing = PartitionSizing.for_rows(
        spark, num_replicas * avg_length if num_replicas else 0
    )
    tile_keys = [PARAMETER, "low_block", "high_block"]
    block_pair = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return (
        salted_join(
            blocked_df,
            series,
            ["num_sign"],
            sizing=PartitionSizing.for_rows(spark, num_points or 0),
        )
        .withColumn("other", _explode_blocks())
        .withColumns(block_pair)
        .select(*tile_keys, "block", "num_sign", "hours", "levels")
        # Tiles are small but compute-heavy, so Spark must not coalesce partitions by size.
        .repartition(max(shuffle_partitions(spark), tile_sizing.tasks or 1), *tile_keys)
        .groupBy(tile_keys)
    )


def _correlate_tile(tile: pd.DataFrame, min_hours: int) -> pd.DataFrame:
    signal_ids = tile["num_sign"].to_numpy()
    levels = _level_matrix(tile)
    shared_hours = np.zeros((len(tile), len(tile)), dtype=np.int64)
    correlations = np.zeros(shared_hours.shape)
    for row, peer_rows in _tile_partners(tile):
        shared_hours[row, peer_rows], correlations[row, peer_rows] = _pearson(
            levels[row], levels[peer_rows]
        )
    rows, peer_rows = np.nonzero(shared_hours >= max(min_hours, 1))
    return pd.DataFrame(
        {
            "sign_a": np.minimum(signal_ids[rows], signal_ids[peer_rows]),
            "sign_b": np.maximum(signal_ids[rows], signal_ids[peer_rows]),
            "hours": shared_hours[rows, peer_rows],
            "correlation": correlations[rows, peer_rows],
        }
    )


def _level_matrix(tile: pd.DataFrame) -> np.ndarray:
    """Pivot levels to one row per signal and one column per observed hour, with NaN for gaps."""
    hours, columns = np.unique(
        np.concatenate(tile["hours"].to_numpy()), return_inverse=True
    )
    rows = np.repeat(np.arange(len(tile)), tile["hours"].map(len))
    matrix = np.full((len(tile), len(hours)), np.nan)
    matrix[rows, columns] = np.concatenate(tile["levels"].to_numpy())
    return matrix


def _tile_partners(tile: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each low-block row index with its high-block peer indices, visiting each pair once."""
    low_rows = np.flatnonzero(tile["block"] == tile["low_block"])
    high_rows = np.flatnonzero(tile["block"] == tile["high_block"])
    on_diagonal = tile["low_block"].iat[0] == tile["high_block"].iat[0]
    for row in low_rows:
        yield row, high_rows[high_rows > row] if on_diagonal else high_rows


def _pearson(
    series: np.ndarray, peer_series: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared hour count and correlation (NaN if constant) with each peer series."""
    is_shared = ~np.isnan(series) & ~np.isnan(peer_series)
    hours = is_shared.sum(axis=1)
    # Shift by the first shared value to avoid cancellation and make a constant series exactly 0.
    first_idx = is_shared.argmax(axis=1)[:, None]
    x = np.where(is_shared, series - series[first_idx], 0.0)
    y = np.where(
        is_shared, peer_series - np.take_along_axis(peer_series, first_idx, axis=1), 0.0
    )
    sum_x, sum_y = x.sum(axis=1), y.sum(axis=1)
    covariance = hours * (x * y).sum(axis=1) - sum_x * sum_y
    variance_x = hours * (x * x).sum(axis=1) - sum_x**2
    variance_y = hours * (y * y).sum(axis=1) - sum_y**2
    with np.errstate(invalid="ignore", divide="ignore"):
        return hours, np.clip(covariance / np.sqrt(variance_x * variance_y), -1.0, 1.0)
