"""Archive of historical readings: one compressed columnar table per subsystem and load year."""

import re
from collections.abc import Collection
from dataclasses import replace
from itertools import chain, groupby
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from wattvault.functions.names import ARCHIVE_TABLE
from wattvault.functions.times import month_of
from wattvault.model.loads import Load
from wattvault.model.schemas import LOAD, Family
from wattvault.operators.admission import to_archive_rows
from wattvault.operators.loads import in_loads
from wattvault.operators.merge import filter_new_rows
from wattvault.operators.shaping import repartition_by_time_slot
from wattvault.runtime import run_concurrently
from wattvault.sources.files import Folder
from wattvault.sources.ledger import LoadLedger, LoadState
from wattvault.sources.partitioned import (
    COMPRESSION_OPTIONS,
    FileLayout,
    Partition,
    PartitionedTable,
    build_partition_filter,
    format_partition_clause,
    get_load_partitions,
    quote_sql_string,
)
from wattvault.sources.rewriting import (
    complete_pending_rewrites,
    rewrite,
    read_rewrite_rows,
    get_pending_rewrites,
)

WriteMode = Literal["replace", "append"]

# Partition by load day last, so replacing a load does not rewrite other loads in the same month.
PARTITION_BY = ("sub_sys", "load_year", "part_month", "load_day")


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add ``load_year``, derived from the load day, and ``part_month``, from the reading time."""
    partition_columns = {
        "load_year": year("load_day"),
        "part_month": month_of("time_normal"),
    }
    return df.withColumns(partition_columns)


class Archive:
    """Historical readings for one family, stored under ``<root>/<family>``.

    Each file contains complete time slots of a load, sorted by time. This co-locates signals with
    the same timestamp and lets time-range scans skip data using file statistics.

    Args:
        spark: The Spark session.
        root: The root directory shared by both families.
        family: The signal family to store.
        namespace: If given, the yearly tables are also registered in this SQL database.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        family: Family,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.family = family
        self.namespace = namespace
        self.path = f"{root}/{family.name}"
        self.readings = PartitionedTable(
            spark,
            f"{self.path}/readings",
            {**family.archived, "load_year": "int", "part_month": "date"},
            PARTITION_BY,
            FileLayout.TIME_SLOTS,
            options=COMPRESSION_OPTIONS,
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{self.path}/quarantine",
            {**LOAD, **family.raw_reading, "reason": "string"},
            tuple(LOAD),
            FileLayout.COMPACT,
        )
        self.ledger = LoadLedger(spark, f"{self.path}/ledger")

    @property
    def location(self) -> str:
        """The fully qualified path of the family's directory."""
        return Folder(self.spark, self.path).location

    def read(self, loads: Collection[Load] | None = None) -> DataFrame:
        """Read ``loads`` (all by default), excluding partially written loads.

        Partitions with a pending rewrite are read from that rewrite's saved copy.
        """
        stored_df = self.readings.read(
            None if loads is None else get_load_partitions(loads)
        )
        for name, scope in get_pending_rewrites(self.readings).items():
            rewrite_df = read_rewrite_rows(self.readings, name)
            rewrite_df = (
                rewrite_df if loads is None else rewrite_df.where(in_loads(loads))
            )
            stored_df = stored_df.where(~build_partition_filter(scope)).unionByName(
                rewrite_df
            )
        return stored_df.where(~in_loads(self.half_written(loads)))

    def loads(self) -> set[Load]:
        """Return the fully written loads."""
        partitions = chain(
            self.readings.partitions(), *get_pending_rewrites(self.readings).values()
        )
        return set(map(_partition_to_load, partitions)) - self.half_written()

    def half_written(self, among: Collection[Load] | None = None) -> set[Load]:
        """Return loads with an unfinished publish, optionally restricted to ``among``."""
        return self.ledger.loads(LoadState.WRITING, among=among)

    def append(self, df: DataFrame, *, distinct: bool = False) -> None:
        """Append archive rows, such as a backfill from another store, optionally deduplicated."""
        self.readings.append(with_partition_columns(df), distinct=distinct)

    def add_to_quarantine(
        self, rejected_df: DataFrame, loads: Collection[Load]
    ) -> None:
        """Append the distinct rejected rows of ``loads`` that are not already quarantined."""
        existing_df = self.quarantine.read(get_load_partitions(loads))
        key_columns = [*LOAD, *self.family.reading]
        self.quarantine.append(
            filter_new_rows(rejected_df.distinct(), existing_df, key_columns)
        )

    def publish(
        self,
        admitted_df: DataFrame,
        rejected_df: DataFrame,
        loads: Collection[Load],
        mode: WriteMode = "replace",
        row_count: int | None = None,
    ) -> None:
        """Deduplicate and write the admitted and rejected rows, publishing each load atomically.

        ``time_normal`` is derived from ``time`` after deduplication. Pass an approximate
        ``row_count`` to avoid counting the admitted rows.
        """
        if mode not in get_args(WriteMode):
            raise ValueError(f"unknown write mode {mode!r}")
        if not loads:
            return

        def write_table(table: PartitionedTable, df: DataFrame, distinct: bool) -> None:
            if mode == "append":
                table.append(df, distinct=distinct)
            else:
                table.replace(df, get_load_partitions(loads), distinct=distinct)

        readings_df = admitted_df.drop("time_normal")
        deduplicated_df = repartition_by_time_slot(
            readings_df, list(LOAD), row_count, distinct=True
        )
        archive_df = with_partition_columns(
            to_archive_rows(deduplicated_df, self.family)
        )
        readings_table = replace(self.readings, layout=FileLayout.GATHERED_SLOTS)
        self.recover()
        with self.ledger.writing(loads):
            run_concurrently(
                self.spark,
                lambda: write_table(readings_table, archive_df, distinct=False),
                lambda: write_table(self.quarantine, rejected_df, distinct=True),
            )
            self.declare_tables(loads)

    def rewrite(self, df: DataFrame, scope: Collection[Partition]) -> None:
        """Overwrite ``scope`` with rows derived from the archive itself.

        Call ``recover`` before reading the source rows.
        """
        if scope:
            rewrite(self.readings, with_partition_columns(df), scope)
            self.declare_tables({_partition_to_load(partition) for partition in scope})

    def recover(self) -> None:
        """Complete any rewrites left pending by an earlier job."""
        complete_pending_rewrites(self.quarantine)
        if scope := complete_pending_rewrites(self.readings):
            self.declare_tables({_partition_to_load(partition) for partition in scope})

    def declare_tables(self, loads: Collection[Load]) -> list[str]:
        """Register the yearly tables and partitions of ``loads`` and return the table names.

        Partitions of these loads that no longer have files are dropped from the catalog. This is
        a no-op if no namespace is set.
        """
        if not self.namespace:
            return []
        database = f"`{self.namespace.replace('`', '``')}`"
        location = quote_sql_string(Folder(self.spark, self.root).location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        table_names = []
        for table, table_loads in groupby(sorted(loads), key=ARCHIVE_TABLE.of):
            table_names.append(f"{database}.{table.replace('-', 'minus')}")
            self._declare_year(table_names[-1], list(table_loads))
        return table_names

    def _declare_year(self, table_name: str, loads: list[Load]) -> None:
        table_keys = PARTITION_BY[:2]
        partition_keys = PARTITION_BY[2:]
        base_table = self.readings
        replace(
            base_table,
            path=f"{base_table.path}/sub_sys={loads[0].sub_sys}/load_year={loads[0].load_day.year}",
            columns={
                name: sql_type
                for name, sql_type in base_table.columns.items()
                if name not in table_keys
            },
            partition_by=partition_keys,
        ).declare(table_name)
        stored_partitions = {
            tuple(str(partition[key]) for key in partition_keys)
            for partition in base_table.partitions(get_load_partitions(loads))
        }
        load_days = {str(load.load_day) for load in loads}
        catalog_rows = self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        catalog_partitions = {
            tuple(re.findall("=([^/]*)", path)) for (path,) in catalog_rows
        }
        stale_partitions = {
            (month, day)
            for month, day in catalog_partitions - stored_partitions
            if day in load_days
        }
        for action, partitions, separator in [
            ("ADD IF NOT EXISTS", stored_partitions - catalog_partitions, " "),
            ("DROP IF EXISTS", stale_partitions, ", "),
        ]:
            clauses = [
                format_partition_clause(dict(zip(partition_keys, values)))
                for values in sorted(partitions)
            ]
            if clauses:
                self.spark.sql(
                    f"ALTER TABLE {table_name} {action} {separator.join(clauses)}"
                )
        self.spark.catalog.refreshTable(table_name)


def _partition_to_load(partition: Partition) -> Load:
    return Load(partition["sub_sys"], partition["load_day"])
