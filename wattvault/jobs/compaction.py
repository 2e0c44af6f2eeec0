"""Compact the small files left by streaming writes, keeping all rows unchanged and visible."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_distinct, input_file_name

from wattvault.model.loads import Load
from wattvault.runtime import materialize
from wattvault.sources.archive import PARTITION_BY, Archive
from wattvault.sources.intermediate import intermediate
from wattvault.sources.partitioned import FileLayout, get_load_partitions
from wattvault.sources.rewriting import rewrite

_SMALL_FILE_ROWS = 100_000


def compact(archive: Archive, loads: Collection[Load] | None = None) -> DataFrame:
    """Rewrite the fragmented partitions of ``loads`` (default: all) into fewer, sorted files.

    A partition is fragmented if it has more files than it needs at 100,000 rows per file. The
    original files are deleted only after a copy of their rows is verified. If a stream writes to
    the same loads, run this between micro-batches. Returns ``files_before`` and ``files_after``
    for each partition.
    """
    archive.recover()
    archived_loads = archive.loads()
    partitions = get_load_partitions(
        archived_loads if loads is None else archived_loads.intersection(loads)
    )

    def get_partition_stats(file_count_col: str) -> DataFrame:
        readings = archive.readings.read(partitions).withColumn(
            "file", input_file_name()
        )
        counts = count("*").alias("rows"), count_distinct("file").alias(file_count_col)
        return readings.groupBy(*PARTITION_BY).agg(*counts)

    with intermediate(get_partition_stats("files_before"), "file_counts") as stats:
        is_fragmented = col("files_before") > ceil(col("rows") / _SMALL_FILE_ROWS)
        fragmented = stats.where(is_fragmented).select(*PARTITION_BY).collect()
        if fragmented := [partition.asDict() for partition in fragmented]:
            table = replace(archive.readings, layout=FileLayout.LARGE_FILES)
            rewrite(table, table.read(fragmented), fragmented, verify=True)
        report = stats.join(
            get_partition_stats("files_after"), list(PARTITION_BY)
        ).drop("rows")
        return materialize(report, "compaction")
