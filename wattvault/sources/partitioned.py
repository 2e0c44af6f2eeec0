"""A partitioned, file-based table with an explicit schema and partition-level overwrites."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from enum import Enum, auto
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, lit

from wattvault.model.loads import Load
from wattvault.model.schemas import Columns, to_ddl
from wattvault.operators.shaping import (
    conform,
    cluster_by_adaptive_slot,
    cluster_by_time_slot,
)
from wattvault.runtime import map_concurrently, create_small_dataframe, unique_name
from wattvault.sources.files import Folder

Partition = Mapping[str, int | date]
"""A partition spec that maps partition columns to values. Omitted columns match any value."""

FULL_TABLE_SCOPE: tuple[Partition, ...] = ({},)

COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "5",
}

_PARTITION_VALUE_PARSERS = {"int": int, "bigint": int, "date": date.fromisoformat}


class FileLayout(Enum):
    """How a table's rows are distributed across output files."""

    AS_GIVEN = auto()
    """No shuffle: each task writes a file for every partition it has rows for."""
    COMPACT = auto()
    """Few files per partition; Spark coalesces small partitions and splits large ones."""
    TIME_SLOTS = auto()
    """Each file contains complete, sorted time slots, so time-range scans skip most data."""
    GATHERED_SLOTS = auto()
    """Like ``TIME_SLOTS`` without a shuffle, for rows already repartitioned by time slot."""
    LARGE_FILES = auto()
    """Like ``TIME_SLOTS`` with as few files as needed, at the cost of counting the rows first."""


def get_load_partitions(loads: Iterable[Load]) -> list[Partition]:
    """Return partition specs for ``loads`` in any table partitioned by subsystem and load day."""
    return [load._asdict() for load in loads]


def build_partition_filter(scope: Iterable[Partition]) -> Column:
    """Build a predicate that matches rows in any of the partitions in ``scope``."""
    values_by_columns = defaultdict(list)
    for partition in scope:
        values_by_columns[tuple(partition)].append(
            "/".join(map(str, partition.values()))
        )
    predicates = (
        concat_ws("/", *columns).isin(values)
        for columns, values in values_by_columns.items()
    )
    return reduce(or_, predicates, lit(False))


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def format_partition_clause(partition: Partition) -> str:
    """Format a partition spec as a SQL ``PARTITION`` clause."""
    values = ", ".join(f"{name} = '{value}'" for name, value in partition.items())
    return f"PARTITION ({values})"


@dataclass(frozen=True)
class PartitionedTable:
    """A file-based table at ``path`` with an explicit schema. It reads as empty if it has no files.

    Attributes:
        spark: The Spark session used for reads and writes.
        path: The table's root directory.
        columns: The full schema, including partition columns.
        partition_by: The partition columns, which must be integers or dates.
        layout: How rows are distributed and sorted before writing.
        options: Options for both the reader and the writer.
        read_options: Additional options for the reader only.
        file_format: The Spark data source format.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: Sequence[str]
    layout: FileLayout = FileLayout.AS_GIVEN
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"

    def read(self, scope: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table's current files. If ``scope`` is given, list only those partitions."""
        if scope is None:
            paths = [self.path] if self._folder.exists() else []
        else:
            paths = [
                f"{self.path}/{folder}" for folder in self._partition_folders(scope)
            ]
        if not paths:
            return create_small_dataframe(self.spark, self.columns)
        options = {**self.options, **self.read_options, "basePath": self.path}
        reader = self.spark.read.format(self.file_format).options(**options)
        return reader.schema(to_ddl(self.columns)).load(paths).select(*self.columns)

    def partitions(
        self, scope: Iterable[Partition] = FULL_TABLE_SCOPE
    ) -> list[Partition]:
        """Return the partitions in ``scope`` that contain data files, sorted by path."""
        return list(self._file_per_partition(scope).values())

    def append(self, df: DataFrame, *, distinct: bool = False) -> None:
        """Append ``df`` to the table, deduplicating the input if ``distinct`` is set."""
        self._writer(df, distinct).mode("append").save(self.path)

    def replace(
        self,
        df: DataFrame,
        scope: Iterable[Partition] = FULL_TABLE_SCOPE,
        *,
        distinct: bool = False,
    ) -> None:
        """Overwrite the partitions in ``scope`` with ``df``, leaving other partitions unchanged.

        Dynamic overwrite only replaces partitions that receive rows. Stale partitions are detected
        by checking whether an old file still exists after the write, and are then cleared.
        """
        old_files = self._file_per_partition(scope)
        writer = self._writer(df, distinct).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)
        self.clear(
            [
                partition
                for file, partition in old_files.items()
                if self._folder.exists(file)
            ]
        )

    def clear(self, scope: Iterable[Partition]) -> None:
        """Truncate the partitions in ``scope``, ignoring any that do not exist.

        Partitions under different parent directories are cleared concurrently. Those under the
        same parent are cleared sequentially, since their jobs would share its temporary files.
        """
        partitions_by_parent = defaultdict(list)
        for partition in self.partitions(scope):
            parent, _, _ = f"{self.path}/{self._folder_pattern(partition)}".rpartition(
                "/"
            )
            partitions_by_parent[parent].append(partition)
        map_concurrently(
            self.spark,
            lambda parent: self._clear_in(parent, partitions_by_parent[parent]),
            partitions_by_parent,
        )

    def create_empty(self, partition: Partition) -> None:
        """Write a zero-row file for a missing partition so other tools can read its schema."""
        if not self.partitions([partition]):
            empty_df = create_small_dataframe(self.spark, self.columns).drop(
                *self.partition_by
            )
            writer = empty_df.write.format(self.file_format).options(**self.options)
            writer.mode("append").save(f"{self.path}/{self._folder_pattern(partition)}")

    def declare(self, name: str) -> None:
        """Register the directory as the external SQL table ``name``, unless it already exists."""
        self._folder.create()
        options = ", ".join(
            f"'{key}' {quote_sql_string(value)}" for key, value in self.options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self.columns)}) USING {self.file_format} "
            + (f"OPTIONS ({options}) " if options else "")
            + f"PARTITIONED BY ({', '.join(self.partition_by)}) "
            + f"LOCATION {quote_sql_string(self._folder.location)}"
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _writer(self, df: DataFrame, distinct: bool) -> DataFrameWriter:
        df = conform(df, self.columns)
        if distinct and self.layout is not FileLayout.TIME_SLOTS:
            df = df.distinct()
        if self.layout is FileLayout.TIME_SLOTS:
            df = cluster_by_time_slot(df, self.partition_by, distinct=distinct)
        elif self.layout is FileLayout.GATHERED_SLOTS:
            df = df.sortWithinPartitions(*self.partition_by, "time")
        elif self.layout is FileLayout.LARGE_FILES:
            df = cluster_by_adaptive_slot(df, self.partition_by)
        elif self.layout is FileLayout.COMPACT:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.format(self.file_format).options(**self.options)
        return writer.partitionBy(*self.partition_by)

    def _clear_in(self, parent: str, partitions: Iterable[Partition]) -> None:
        *parent_keys, leaf_key = self.partition_by
        columns = {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in parent_keys
        }
        empty_df = create_small_dataframe(self.spark, columns).drop(leaf_key)
        view = unique_name("wattvault")
        self.spark.read.load(parent, self.file_format, to_ddl(columns)).createTempView(
            view
        )
        try:
            for partition in partitions:
                target = (
                    f"{view} {format_partition_clause({leaf_key: partition[leaf_key]})}"
                )
                self.spark.sql(
                    f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=empty_df
                )
        finally:
            self.spark.catalog.dropTempView(view)

    def _folder_pattern(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={partition.get(name, '*')}" for name in self.partition_by
        )

    def _partition_folders(self, scope: Iterable[Partition]) -> list[str]:
        if not self._folder.exists():
            return []
        patterns = map(self._folder_pattern, scope)
        return sorted(
            {folder for pattern in patterns for folder in self._folder.matches(pattern)}
        )

    def _file_per_partition(self, scope: Iterable[Partition]) -> dict[str, Partition]:
        folders = self._partition_folders(scope)
        patterns = [f"{folder}/part-*" for folder in folders]
        files = map_concurrently(self.spark, self._folder.any_match, patterns)
        return {
            file: self._parse(folder) for folder, file in zip(folders, files) if file
        }

    def _parse(self, folder: str) -> Partition:
        raw_values = dict(segment.split("=", 1) for segment in folder.split("/"))
        return {
            name: _PARTITION_VALUE_PARSERS[self.columns[name]](value)
            for name, value in raw_values.items()
        }
