"""Safely overwrite partitions with rows derived from those same partitions.

Overwriting a partition is not atomic. That is harmless when the output can be recomputed from its
source, but here the partition is the source. The new rows are therefore saved next to the table
first, so that an interrupted rewrite can be recovered from that copy.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from wattvault.model.schemas import to_ddl
from wattvault.operators.merge import checksum
from wattvault.operators.shaping import conform
from wattvault.runtime import create_small_dataframe
from wattvault.sources.files import Folder
from wattvault.sources.partitioned import Partition, PartitionedTable


def rewrite(
    table: PartitionedTable,
    rows: DataFrame,
    scope: Collection[Partition],
    *,
    verify: bool = False,
) -> None:
    """Overwrite ``scope`` like ``table.replace``, for ``rows`` read from ``table`` itself.

    Call ``complete_pending_rewrites`` before reading the source rows. With ``verify``, the existing
    files are replaced only if the checksum of the saved copy matches that of ``rows``.
    """
    if not table.partitions(scope):
        table.replace(rows, scope=[])
        return
    rewrites_dir = _copies(table)
    with rewrites_dir.new_subfolder("rewrite") as name:
        partition_schema = {key: table.columns[key] for key in table.partition_by}
        scope_df = create_small_dataframe(
            table.spark,
            partition_schema,
            [[*map(spec.get, partition_schema)] for spec in scope],
        )
        conform(rows, table.columns).write.parquet(
            f"{rewrites_dir.path}/{name}/rows", compression="zstd"
        )
        saved_df = read_rewrite_rows(table, name)
        if verify and checksum(saved_df, table.columns) != checksum(
            rows, table.columns
        ):
            raise RuntimeError(
                f"{table.path} is left as it was: its rows were not saved intact"
            )
        scope_df.coalesce(1).write.parquet(f"{rewrites_dir.path}/{name}/scope")
        rewrites_dir.create(f"{name}/saved")
        _apply_rewrite(table, name, scope)


def get_pending_rewrites(table: PartitionedTable) -> dict[str, list[Partition]]:
    """Return the scope of each rewrite that is saved but not marked as applied, keyed by name."""
    rewrites_dir, scopes = _copies(table), {}
    for name in (
        marker.removesuffix("/saved") for marker in rewrites_dir.matches("*/saved")
    ):
        if not rewrites_dir.exists(f"{name}/applied"):
            scope_rows = table.spark.read.parquet(
                f"{rewrites_dir.path}/{name}/scope"
            ).collect()
            scopes[name] = [
                {key: value for key, value in row.asDict().items() if value is not None}
                for row in scope_rows
            ]
    return scopes


def read_rewrite_rows(table: PartitionedTable, name: str) -> DataFrame:
    """Read the rows saved by the rewrite ``name``."""
    return table.spark.read.schema(to_ddl(table.columns)).parquet(
        f"{_copies(table).path}/{name}/rows"
    )


def complete_pending_rewrites(table: PartitionedTable) -> list[Partition]:
    """Apply all rewrites interrupted after saving their rows and return the affected partitions."""
    pending_rewrites = get_pending_rewrites(table)
    for name, scope in pending_rewrites.items():
        _apply_rewrite(table, name, scope)
    return [partition for scope in pending_rewrites.values() for partition in scope]


def _apply_rewrite(
    table: PartitionedTable, name: str, scope: Collection[Partition]
) -> None:
    table.replace(read_rewrite_rows(table, name), scope)
    _copies(table).create(f"{name}/applied")


def _copies(table: PartitionedTable) -> Folder:
    return Folder(table.spark, f"{table.path}_rewrites")
