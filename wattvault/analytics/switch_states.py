"""Aggregate analog signals by the state of related switches.

Each reading counts once for every switch of its parameter, but these pairs are never materialised
as rows. A parameter's readings and switch state intervals (spells) are split into blocks per
period. Each tile, a reading block paired with an interval block, is aggregated locally, and only
the partial aggregates per signal pair and state are shuffled afterwards.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
)

from wattvault.functions.times import floor_to
from wattvault.model.loads import DAY
from wattvault.operators.catalog import parameter_members
from wattvault.operators.crowding import rows_per_task, salted_join
from wattvault.operators.peers import PARAMETER
from wattvault.operators.sequences import filter_by_previous, with_neighbours
from wattvault.operators.slices import SLICE, day_of_slice, sliced_readings
from wattvault.runtime import materialize, run_concurrently
from wattvault.sources.intermediate import workspace

_PERIOD = 30 * DAY
_MAX_INSTANT = 2**63 - 1
_CELL_KEY = [PARAMETER, "period"]
_TILE_KEY = [*_CELL_KEY, "spell_block", "reading_block"]
_RESULT_KEY = ["switch_sign", "analog_sign", "switch_state"]
_PARTIAL_AGG_SCHEMA = (
    f"{PARAMETER} string, switch_sign bigint, analog_sign bigint, switch_state smallint, "
    "readings bigint, min_data float, max_data float, total double"
)
# Approximate limit on signals per block, which bounds the number of pairs a tile returns.
_SIGNALS_PER_BLOCK = 500


def summarise_by_switch_state(
    discrete: DataFrame, analog: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each analog signal's count, min, max and mean per related switch and state."""
    spark = catalog.sparkSession
    members = parameter_members(catalog)
    num_blocks = ceil(
        greatest(
            count("*") / rows_per_task(spark),
            count_distinct("num_sign") / _SIGNALS_PER_BLOCK,
        )
    )
    with workspace(spark, "switch_states") as persist:
        readings, intervals = run_concurrently(
            spark,
            lambda: persist(
                salted_join(persist(_prepare_readings(analog)), members, ["num_sign"])
            ),
            lambda: persist(
                salted_join(
                    persist(_build_switch_intervals(discrete)), members, ["num_sign"]
                )
            ),
        )
        block_counts = persist(
            readings.groupBy(_CELL_KEY).agg(num_blocks.alias("reading_blocks"))
        )
        overlaps_period = col("period").between(
            _period(col("first")), _period(col("last"))
        )
        intervals = persist(
            salted_join(intervals, block_counts, [PARAMETER]).where(overlaps_period)
        )
        block_counts = persist(
            intervals.groupBy(*_CELL_KEY, "reading_blocks").agg(
                num_blocks.alias("spell_blocks")
            )
        )
        partials = (
            _replicate_to_tiles(
                intervals.drop("reading_blocks"), block_counts, "spell", "reading"
            )
            .groupBy(_TILE_KEY)
            .cogroup(
                _replicate_to_tiles(readings, block_counts, "reading", "spell").groupBy(
                    _TILE_KEY
                )
            )
            .applyInPandas(_aggregate_tile, _PARTIAL_AGG_SCHEMA)
        )
        per_parameter = partials.groupBy(PARAMETER, *_RESULT_KEY).agg(
            F.sum("readings").alias("readings"),
            F.min("min_data").alias("min_data"),
            F.max("max_data").alias("max_data"),
            (F.sum("total") / F.sum("readings")).alias("mean_data"),
        )
        return materialize(
            per_parameter.drop(PARAMETER).dropDuplicates(_RESULT_KEY), "by_state"
        )


def _prepare_readings(analog: DataFrame) -> DataFrame:
    return sliced_readings(analog).select(
        "num_sign",
        SLICE,
        _period(_instant()).alias("period"),
        _instant().alias("instant"),
        "data",
    )


def _build_switch_intervals(discrete: DataFrame) -> DataFrame:
    """Build each switch's state intervals, with inclusive ``first`` and ``last`` instants."""
    is_start = ~col("data").eqNullSafe(col("previous.data"))
    starts = filter_by_previous(sliced_readings(discrete), is_start)
    interval_end = coalesce(col("next") - 1, lit(_MAX_INSTANT))
    return (
        with_neighbours(starts, _instant(), {"next": 1})
        .where(~col("next").eqNullSafe(_instant()))
        .select(
            "num_sign",
            SLICE,
            _instant().alias("first"),
            interval_end.alias("last"),
            "data",
        )
    )


def _replicate_to_tiles(
    df: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each row to a block of ``side`` and replicate it to every block of ``other_side``.

    A signal's rows share one block, except for the time slices of its high-volume days.
    """
    block_hash = xxhash64("num_sign", col(SLICE) - day_of_slice())
    return (
        salted_join(df, block_counts, _CELL_KEY)
        .withColumn(f"{side}_block", pmod(block_hash, col(f"{side}_blocks")))
        .withColumn(
            f"{other_side}_block",
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
        )
        .drop(SLICE, "reading_blocks", "spell_blocks")
    )


def _aggregate_tile(
    tile: tuple, spells: pd.DataFrame, readings: pd.DataFrame
) -> pd.DataFrame:
    readings = readings.sort_values(["num_sign", "instant"])
    signals = readings["num_sign"].to_numpy()
    values = readings["data"].to_numpy()
    instants = readings["instant"].to_numpy()
    partials = []
    for (switch, state), intervals in spells.groupby(["num_sign", "data"]):
        num_started = np.searchsorted(
            np.sort(intervals["first"]), instants, side="right"
        )
        in_state = num_started > np.searchsorted(
            np.sort(intervals["last"]), instants, side="left"
        )
        signal_ids, offsets, counts = np.unique(
            signals[in_state], return_index=True, return_counts=True
        )
        aggs = {
            "readings": counts,
            "min_data": np.minimum.reduceat(values[in_state], offsets),
            "max_data": np.maximum.reduceat(values[in_state], offsets),
            "total": np.add.reduceat(values[in_state], offsets, dtype=np.float64),
        }
        keys = dict(
            zip([PARAMETER, *_RESULT_KEY], [tile[0], switch, signal_ids, state])
        )
        partials.append(pd.DataFrame(keys | aggs))
    return pd.concat(partials) if partials else pd.DataFrame()


def _instant() -> Column:
    """Pack ``time`` and ``mcs`` into one order-preserving bigint, even for out-of-range ``mcs``."""
    return shiftleft(col("time").cast("bigint"), 32) + (
        col("mcs").cast("bigint") + 2**31
    )


def _period(instant: Column) -> Column:
    return floor_to(shiftright(instant, 32), _PERIOD)
