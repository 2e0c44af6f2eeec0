"""Union and deduplicate the event and state rows of staged loads."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from wattvault.functions.codes import trim_code
from wattvault.model.loads import Load
from wattvault.model.schemas import CODE, LOAD, Family
from wattvault.operators.loads import in_loads, collect_loads

EVENT = "event"
STATE = "state"


def select_comparison_columns(
    df: DataFrame, family: Family, *extra_cols: str | Column
) -> DataFrame:
    """Project staged or archived rows to the columns that identify a reading of a load."""
    fields = [
        trim_code().alias(CODE) if name == CODE else name for name in family.reading
    ]
    return df.select(*LOAD, *fields, *extra_cols)


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """Return rows whose ``keys`` are not in ``existing_df``, using a null-safe anti join."""
    condition = [
        col(f"arrived.{name}").eqNullSafe(col(f"stored.{name}")) for name in keys
    ]
    return df.alias("arrived").join(existing_df.alias("stored"), condition, "left_anti")


def checksum(df: DataFrame, columns: Collection[str]) -> Row:
    """Return the row count and an order-independent checksum of ``columns``."""
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")
    return df.agg(count("*").alias("rows"), F.sum(row_hash).alias("checksum")).first()


@dataclass(frozen=True)
class StagedReadings:
    """Event and state rows for any number of loads of one family, batch or streaming."""

    family: Family
    events: DataFrame
    states: DataFrame

    @classmethod
    def unstack(cls, family: Family, df: DataFrame) -> Self:
        """Split rows into events and states by ``kind``; the inverse of ``stacked``."""
        events = df.where(col("kind") == EVENT).drop("kind", "time_page")
        return cls(family, events, df.where(col("kind") == STATE).drop("kind"))

    def where(self, condition: Column) -> Self:
        """Filter both events and states by ``condition``."""
        return type(self)(
            self.family, self.events.where(condition), self.states.where(condition)
        )

    def only(self, loads: Iterable[Load]) -> Self:
        """Filter to ``loads``. Files of other loads are not read."""
        return self.where(in_loads(loads))

    def loads(self) -> list[Load]:
        """Return the loads that have at least one event or state row."""
        return collect_loads(self.stacked())

    def load_sizes(self) -> dict[Load, int]:
        """Return the combined event and state row count for each load."""
        counts = self.stacked().groupBy(*LOAD).count().collect()
        return {
            Load(sub_sys, load_day): row_count
            for sub_sys, load_day, row_count in counts
        }

    def stacked(self) -> DataFrame:
        """Union events and states, tagged with their ``kind``. Events have a null ``time_page``."""
        states = self.states.withColumn("kind", lit(STATE))
        events = self.events.withColumn("kind", lit(EVENT))
        return states.unionByName(events, allowMissingColumns=True)

    def readings(self) -> DataFrame:
        """Return the comparison columns of all event and state rows, keeping duplicates."""
        return select_comparison_columns(self.stacked(), self.family)

    def merged(self) -> DataFrame:
        """Return each load's readings, deduplicated across events and states.

        ``time_page`` and code padding are ignored; rows that differ in any other field are kept.
        Map-side deduplication runs before the shuffle, so heavily repeated rows cause no skew.
        """
        return self.readings().distinct()
