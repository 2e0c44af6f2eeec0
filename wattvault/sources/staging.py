"""Staging area for a family's event, state and page-index tables, with one partition per load."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wattvault.model.loads import Load
from wattvault.model.schemas import LOAD, PAGE, Columns, Family, with_page
from wattvault.model.subsystems import Subsystem
from wattvault.operators.merge import StagedReadings
from wattvault.operators.snapshots import replicate_pages
from wattvault.runtime import run_concurrently, scratch_folder
from wattvault.sources.ledger import LoadLedger, LoadState
from wattvault.sources.partitioned import PartitionedTable, get_load_partitions


class StagingArea:
    """Staged loads for one family, stored under ``<root>/<family>``.

    Args:
        spark: The Spark session.
        root: The root directory shared by both families.
        family: The signal family to stage.
        reading_schema: The event schema. Defaults to ``family.reading``, as in the archive.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        family: Family,
        reading_schema: Columns | None = None,
    ):
        self.spark = spark
        self.family = family
        self.path = f"{root}/{family.name}"
        reading_schema = reading_schema or family.reading
        self.events = self.table("event", reading_schema)
        self.states = self.table("state", with_page(reading_schema))
        self.pages = self.table("pages", PAGE)
        self.ledger = LoadLedger(spark, f"{self.path}/ledger")

    def table(self, name: str, columns: Columns) -> PartitionedTable:
        """Return a table in this staging area, such as a quarantine, partitioned by load."""
        return PartitionedTable(
            self.spark, f"{self.path}/{name}", {**LOAD, **columns}, tuple(LOAD)
        )

    def staged_loads(self) -> set[Load]:
        """Return the loads whose tables are all fully written."""
        return self.ledger.loads(LoadState.COMPLETE)

    def settled_loads(self) -> set[Load]:
        """Return the loads that need no staging because they are already staged or withdrawn."""
        return self.ledger.loads(LoadState.COMPLETE, LoadState.WITHDRAWN)

    def read(self, loads: Collection[Load] | None = None) -> StagedReadings:
        """Read event and state rows of fully staged loads, optionally restricted to ``loads``."""
        scope = get_load_partitions(self.ledger.loads(LoadState.COMPLETE, among=loads))
        return StagedReadings(
            self.family, self.events.read(scope), self.states.read(scope)
        )

    def replace_readings(self, staged: StagedReadings, loads: Collection[Load]) -> None:
        """Overwrite the event and state partitions of ``loads``. Call within ``ledger.writing``."""
        run_concurrently(
            self.spark,
            lambda: self.events.replace(staged.events, get_load_partitions(loads)),
            lambda: self.states.replace(staged.states, get_load_partitions(loads)),
        )

    def replace_pages(
        self, pages_df: DataFrame, subsystem: Subsystem, loads: Collection[Load]
    ) -> None:
        """Overwrite the pages of ``loads`` in every page index that ``subsystem`` maintains."""
        target_subsystems = subsystem.page_index_of
        target_loads = [
            Load(sub_sys, load.load_day)
            for sub_sys in target_subsystems
            for load in loads
        ]
        if target_loads:
            self.pages.replace(
                replicate_pages(pages_df, target_subsystems),
                get_load_partitions(target_loads),
            )

    def create_missing_sides(self, loads: Collection[Load]) -> None:
        """Create missing event and state partitions as schema-only files for any Parquet reader."""
        for partition in get_load_partitions(loads):
            self.events.create_empty(partition)
            self.states.create_empty(partition)

    def publish(self, staged: StagedReadings) -> list[Load]:
        """Stage the readings unchanged, overwriting their loads, and return those loads."""
        loads = staged.loads()
        with self.ledger.writing(loads):
            self.replace_readings(staged, loads)
        return loads

    def withdraw(self, loads: Collection[Load]) -> None:
        """Mark ``loads`` as withdrawn. File cleanup is left to the staging area's owner."""
        self.ledger.mark(loads, LoadState.WITHDRAWN)


class StagingCopy(StagingArea):
    """A working copy of staged readings in a new scratch directory."""

    def __init__(self, staged: StagedReadings):
        spark = staged.events.sparkSession
        family = staged.family
        super().__init__(
            spark, scratch_folder(spark, "staging"), family, family.raw_reading
        )
        self.publish(staged)

    def withdraw(self, loads: Collection[Load]) -> None:
        """Withdraw ``loads`` and clear their event and state partitions, which this copy owns."""
        super().withdraw(loads)
        run_concurrently(
            self.spark,
            lambda: self.events.clear(get_load_partitions(loads)),
            lambda: self.states.clear(get_load_partitions(loads)),
        )
