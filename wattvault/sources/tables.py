"""Plant input tables, each read from a Parquet file or directory with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattvault.model.schemas import (
    CATALOG,
    DELIVERED_LINE,
    FAMILIES,
    LOAD,
    RUN_LOG,
    Columns,
    Family,
    to_ddl,
    with_page,
)
from wattvault.operators.merge import StagedReadings
from wattvault.sources.files import escape_glob


@dataclass(frozen=True)
class PlantTables:
    """Batch reader for the tables stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def catalog(self) -> DataFrame:
        """Read the signal catalog, with one row per signal-to-parameter link."""
        return self._read("link_signals", CATALOG)

    def delivered_lines(self) -> DataFrame:
        """Read the raw analog readings, with one row per CSV line."""
        return self._read("analog_csv", DELIVERED_LINE)

    def run_log(self) -> DataFrame:
        """Read the scheduler log, with one row per attempt to stage or archive a load."""
        return self._read("load_runs", RUN_LOG)

    def events(self, family: Family) -> DataFrame:
        """Read a family's staged event readings, each with its own event time."""
        return self._read(f"{family.name}_event", {**LOAD, **family.raw_reading})

    def states(self, family: Family) -> DataFrame:
        """Read a family's staged state snapshots."""
        return self._read(
            f"{family.name}_state", {**LOAD, **with_page(family.raw_reading)}
        )

    def staged(self, family: Family) -> StagedReadings:
        """Read a family's staged event and state tables."""
        return StagedReadings(family, self.events(family), self.states(family))

    def history(self, family: Family) -> DataFrame:
        """Read a family's archived rows from previous loads."""
        return self._read(f"{family.name}_archive", family.archived)

    def all_staged(self) -> DataFrame:
        """Union all four staged tables, adding ``family`` and ``kind`` columns."""
        return _union_families([self.staged(family).stacked() for family in FAMILIES])

    def all_history(self) -> DataFrame:
        """Union both archives, adding a ``family`` column."""
        return _union_families([self.history(family) for family in FAMILIES])

    def _read(self, name: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{name}.parquet"
        )


@dataclass(frozen=True)
class StreamingPlantTables(PlantTables):
    """Streaming reader for the plant tables that processes each file once.

    Attributes:
        bytes_per_batch: Size limit per micro-batch (``maxBytesPerTrigger``). Unlimited by default,
            because backlog files may be out of order, making every batch recompute every day.
    """

    bytes_per_batch: int | None = None

    def _read(self, name: str, columns: Columns) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(columns))
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        # The file stream source rejects a single file path, but accepts a glob that matches one.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")


def _union_families(dfs: list[DataFrame]) -> DataFrame:
    analog_df, discrete_df = (
        df.withColumn("family", lit(family.name))
        for family, df in zip(FAMILIES, dfs, strict=True)
    )
    common_cols = [name for name in analog_df.columns if name in discrete_df.columns]
    return analog_df.select(common_cols).unionByName(discrete_df.select(common_cols))
