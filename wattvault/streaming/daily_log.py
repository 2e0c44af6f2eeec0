"""Incrementally maintain logs that depend on event-time order when rows arrive out of order.

A late reading can insert, update or delete entries, which an append-only stream cannot express, and
buffering a high-volume signal in the state store would put all its readings in one task. Instead,
readings are partitioned by day and signal bucket, and the partitions affected by a micro-batch are
recomputed with the batch operators. Earlier history is summarized by a few carry-over rows per
signal from the last unaffected day, so the cost of a batch does not grow with the age of the log.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattvault.functions.times import utc_day
from wattvault.model.schemas import Columns, Family
from wattvault.operators.readings import READING, is_reading
from wattvault.runtime import run_concurrently
from wattvault.sources.partitioned import build_partition_filter
from wattvault.streaming.buckets import (
    BUCKET_COL,
    READING_DAY_COL,
    build_bucketed_table,
    get_signal_bucket,
)
from wattvault.streaming.punctuality import (
    is_on_time,
    write_side_output,
    get_side_output_table,
)
from wattvault.streaming.sinks import start_stream


class DailyLogResult(NamedTuple):
    """Output for the recomputed days. Every row includes its ``reading_day`` partition value."""

    entries: DataFrame
    carried: DataFrame


def get_reading_columns(family: Family) -> Columns:
    """Return the signal, timestamp and value columns, typed as in the raw event schema."""
    return {name: family.raw_reading[name] for name in READING}


@dataclass(frozen=True)
class DailyLog:
    """Definition of an incrementally maintained log, partitioned by day and signal bucket.

    Attributes:
        family: Signal family of the source events.
        entry: Schema of the log entries.
        carry: Schema of the carry-over rows, which summarize a day and all previous days.
        derive: Computes entries and carry-over rows from the affected days' readings (which may
            contain duplicates), the last unaffected day's carry-over rows, and the affected days.
        days_back: Number of preceding days that a new reading can affect.
    """

    family: Family
    entry: Columns
    carry: Columns
    derive: Callable[[DataFrame, DataFrame, Sequence[date]], DailyLogResult]
    days_back: int = 0

    def start(
        self, events_df: DataFrame, root: str, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start a stream that maintains the log under ``root``. Events may arrive in any order."""
        spark = events_df.sparkSession
        side_output = get_side_output_table(spark, root, self.family)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                spark,
                lambda: self._absorb(
                    spark, root, batch_df.where(is_reading() & is_on_time())
                ),
                lambda: write_side_output(side_output, batch_df, batch_id),
            )

        return [start_stream(events_df, f"{root}/checkpoint", write_batch, every)]

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the log as of the last completed micro-batch."""
        return (
            build_bucketed_table(spark, f"{root}/log", self.entry)
            .read()
            .drop(READING_DAY_COL, BUCKET_COL)
        )

    def _absorb(self, spark: SparkSession, root: str, incoming_df: DataFrame) -> None:
        bucket = get_signal_bucket(spark, root)
        incoming_df = incoming_df.withColumns(
            {READING_DAY_COL: utc_day("time"), BUCKET_COL: bucket}
        )
        min_day_by_bucket = dict(
            incoming_df.groupBy(BUCKET_COL).agg(F.min(READING_DAY_COL)).collect()
        )
        if not min_day_by_bucket:
            return
        readings_table = build_bucketed_table(
            spark, f"{root}/readings", get_reading_columns(self.family)
        )
        log_table = build_bucketed_table(spark, f"{root}/log", self.entry)
        carryover_table = build_bucketed_table(spark, f"{root}/carried", self.carry)
        readings_table.append(incoming_df)

        affected_partitions, last_unaffected = [], {}
        for partition in readings_table.partitions(
            {BUCKET_COL: bucket_id} for bucket_id in min_day_by_bucket
        ):
            if partition[READING_DAY_COL] >= min_day_by_bucket[
                partition[BUCKET_COL]
            ] - timedelta(self.days_back):
                affected_partitions.append(partition)
            else:
                last_unaffected[partition[BUCKET_COL]] = partition
        result = self.derive(
            readings_table.read(affected_partitions).drop(READING_DAY_COL, BUCKET_COL),
            carryover_table.read(last_unaffected.values()).drop(
                READING_DAY_COL, BUCKET_COL
            ),
            sorted({partition[READING_DAY_COL] for partition in affected_partitions}),
        )
        is_affected = build_partition_filter(affected_partitions)
        entries_df, carryover_df = (
            df.withColumn(BUCKET_COL, bucket).where(is_affected) for df in result
        )
        run_concurrently(
            spark,
            lambda: log_table.replace(entries_df, affected_partitions),
            lambda: carryover_table.replace(carryover_df, affected_partitions),
        )
