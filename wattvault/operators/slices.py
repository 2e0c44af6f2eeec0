"""Split each signal's time series into slices small enough for one task.

A window partitioned only by signal would send the largest signal to a single task. Order-dependent
operators therefore work within slices, then resolve cross-slice results from the few boundary
rows. The results do not depend on where the boundaries fall.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
)

from wattvault.functions.times import floor_to
from wattvault.model.loads import DAY
from wattvault.operators.crowding import find_skewed_groups, broadcast_or_salted_join
from wattvault.operators.readings import select_valid_readings
from wattvault.operators.sizing import PartitionSizing

SLICE = "_slice"
"""Name of the slice ID column, which holds the slice's start time in epoch microseconds."""

_MICROS_PER_SECOND = 1_000_000
_QUANTILES = 16


@dataclass(frozen=True)
class TimeSlicing:
    """Assigns rows to one slice per key and UTC day, subdividing days too large for one task.

    A skewed day is split at its timestamp quantiles, then into equal intervals between them. This
    handles bursts, even within one second, as well as sustained high volume.

    Attributes:
        key: The column that identifies each time series.
        crowded_days: The ``_quantiles`` and number of ``_parts`` per skewed key and ``_day``, if any.
        sizing: The partition sizing for the sliced rows.
    """

    key: str
    crowded_days: DataFrame | None
    sizing: PartitionSizing

    @classmethod
    def measure(
        cls, df: DataFrame, key: str = "num_sign", sizing: PartitionSizing | None = None
    ) -> Self:
        """Detect skewed days from a sample of ``df``. Counts the rows if ``sizing`` is omitted."""
        probabilities = [i / _QUANTILES for i in range(1, _QUANTILES)]
        quantiles = percentile_approx(_epoch_micros(), probabilities).alias(
            "_quantiles"
        )
        skewed_days_df = find_skewed_groups(
            df, [key, _day_start_micros().alias("_day")], quantiles
        )
        return cls(key, skewed_days_df, sizing or PartitionSizing.measure(df))

    def apply(self, df: DataFrame, lookup_df: DataFrame | None = None) -> DataFrame:
        """Return the distinct rows with a ``SLICE`` column, partitioned by key and slice.

        A single shuffle both deduplicates and co-locates each slice. Only skewed days, where
        duplicates may be the cause of the skew, are also deduplicated before it.

        If given, ``lookup_df`` must have one row per key and is inner-joined to filter the keys and
        add its columns. The join runs after regular and skewed days are separated; otherwise each
        branch would recompute the entire join.
        """
        regular_df = self._whole_days(df)
        if lookup_df is not None:
            regular_df = broadcast_or_salted_join(
                regular_df, lookup_df, [self.key], self.sizing
            )
        if self.crowded_days is None:
            return self._gather(regular_df)
        skewed_df = self._cut_days(df)
        if lookup_df is not None:
            skewed_lookup_df = lookup_df.join(self.crowded_days, self.key, "left_semi")
            skewed_df = broadcast_or_salted_join(
                skewed_df, skewed_lookup_df, [self.key], self.sizing
            )
        return self._gather(regular_df.union(self._fold(skewed_df)))

    def per_second(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate the distinct rows by key and ``time``. Only skewed days are shuffled twice."""
        regular_groups = self._gather(self._whole_days(df)).groupBy(
            self.key, SLICE, "time"
        )
        aggregated_df = regular_groups.agg(*agg_exprs).drop(SLICE)
        if self.crowded_days is None:
            return aggregated_df
        skewed_df = self._cut_days(df).drop(SLICE).distinct()
        return aggregated_df.union(skewed_df.groupBy(self.key, "time").agg(*agg_exprs))

    def _whole_days(self, df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("_day", _day_start_micros())
        if self.crowded_days is not None:
            dated_df = dated_df.join(self.crowded_days, [self.key, "_day"], "left_anti")
        return dated_df.select(*df.columns, col("_day").alias(SLICE))

    def _cut_days(self, df: DataFrame) -> DataFrame:
        timestamp = col("_instant")
        start = col("_start")
        prev_quantile = array_max(
            F.filter("_quantiles", lambda quantile: quantile <= timestamp)
        )
        next_quantile = array_min(
            F.filter("_quantiles", lambda quantile: quantile > timestamp)
        )
        end = coalesce(next_quantile, col("_day") + DAY * _MICROS_PER_SECOND)
        width = ceil((end - start) / ceil(col("_parts") / _QUANTILES))
        return (
            df.withColumns({"_day": _day_start_micros(), "_instant": _epoch_micros()})
            .join(self.crowded_days, [self.key, "_day"])
            .withColumn("_start", coalesce(prev_quantile, "_day"))
            .select(
                *df.columns, (start + floor_to(timestamp - start, width)).alias(SLICE)
            )
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        """Partially deduplicate, keeping at most one copy of a row per source partition.

        The source partition ID salts the shuffle, so even duplicates of one row spread across tasks.
        """
        if not self.sizing.tasks:
            return df.distinct()
        salted_df = df.withColumn("_origin", spark_partition_id())
        return (
            self.sizing.gather(salted_df, *salted_df.columns).distinct().drop("_origin")
        )

    def _gather(self, sliced_df: DataFrame) -> DataFrame:
        # Make the slice column non-nullable. Otherwise a later join would push a filter below the
        # shuffle in only one branch of the plan, preventing exchange reuse between the branches.
        sliced_df = sliced_df.withColumn(SLICE, coalesce(SLICE, lit(0)))
        if self.sizing.tasks:
            sliced_df = sliced_df.withMetadata(SLICE, {"tasks": self.sizing.tasks})
        return self.sizing.gather(sliced_df, self.key, SLICE).distinct()


def get_partition_sizing(sliced_df: DataFrame) -> PartitionSizing:
    """Return the sizing stored in the ``SLICE`` column metadata for downstream shuffles."""
    return PartitionSizing(sliced_df.schema[SLICE].metadata.get("tasks"))


def day_of_slice() -> Column:
    """Return the start of the slice's UTC day in epoch microseconds."""
    return floor_to(SLICE, DAY * _MICROS_PER_SECOND)


def slice_timeline(df: DataFrame, key: str = "num_sign") -> DataFrame:
    """Detect skew in ``df`` and slice it. ``df`` should be cheap to scan more than once."""
    return TimeSlicing.measure(df, key).apply(df)


def sliced_readings(
    df: DataFrame,
    signals_df: DataFrame | None = None,
    sizing: PartitionSizing | None = None,
) -> DataFrame:
    """Return the valid readings in ``df``, deduplicated and sliced.

    If given, ``signals_df`` (one row per ``num_sign``) filters the signals and adds its columns.
    """
    valid_df = select_valid_readings(df)
    return TimeSlicing.measure(
        valid_df, sizing=sizing or PartitionSizing.measure(df)
    ).apply(valid_df, signals_df)


def _day_start_micros() -> Column:
    return floor_to("time", DAY) * _MICROS_PER_SECOND


def _epoch_micros() -> Column:
    """Return epoch microseconds, clamping an out-of-range ``mcs`` to preserve ordering."""
    clamped_micros = greatest(lit(0), least("mcs", lit(_MICROS_PER_SECOND - 1)))
    return col("time").cast("bigint") * _MICROS_PER_SECOND + clamped_micros
