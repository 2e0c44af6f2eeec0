"""Reprocess quarantined rows after the archive's time window has been widened."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from wattvault.model.loads import TimeWindow
from wattvault.model.schemas import LOAD
from wattvault.operators.admission import rejection_reason, to_archive_rows
from wattvault.operators.loads import in_loads, collect_loads
from wattvault.operators.merge import filter_new_rows
from wattvault.runtime import materialize
from wattvault.sources.archive import Archive
from wattvault.sources.intermediate import intermediate
from wattvault.sources.partitioned import get_load_partitions
from wattvault.sources.rewriting import rewrite


def release_quarantine(archive: Archive, window: TimeWindow | None = None) -> DataFrame:
    """Archive rows quarantined as too early or too late that are now valid under ``window``.

    No staged data is needed, so this also works after staging cleanup. Rows are removed from
    quarantine only after they are archived, and are never appended twice. Returns
    ``rows_released`` and ``rows_held`` for each published load that had quarantined rows.
    """
    family = archive.family
    was_outside_window = col("reason").isin("too_early", "too_late")
    is_valid = was_outside_window & rejection_reason(family, window).isNull()

    archive.recover()
    counts = count_if(is_valid).alias("rows_released"), count_if(~is_valid).alias(
        "rows_held"
    )
    published_rejects = archive.quarantine.read().where(
        ~in_loads(archive.half_written())
    )
    report = materialize(published_rejects.groupBy(*LOAD).agg(*counts), "released")
    loads = collect_loads(report.where(col("rows_released") > 0))
    if loads:
        quarantined = archive.quarantine.read(get_load_partitions(loads))
        released = to_archive_rows(quarantined.where(is_valid), family)
        new_rows = filter_new_rows(
            released, archive.readings.read(get_load_partitions(loads)), family.archived
        )
        with intermediate(new_rows, "freed") as materialized:
            archive.append(materialized)
        archive.declare_tables(loads)
        rewrite(
            archive.quarantine, quarantined.where(~is_valid), get_load_partitions(loads)
        )
    return report
