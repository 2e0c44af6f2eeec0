"""Repair an archive in place. Only affected loads are rewritten; interruptions lose no data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wattvault.functions.times import epoch_seconds, month_of, wall_clock
from wattvault.model.schemas import LOAD, Family
from wattvault.operators.loads import collect_loads
from wattvault.operators.merge import select_comparison_columns
from wattvault.runtime import materialize
from wattvault.sources.archive import Archive
from wattvault.sources.partitioned import get_load_partitions


def deduplicate(archive: Archive) -> DataFrame:
    """Deduplicate readings within each load, keeping the earliest ``time_normal``.

    Returns every load with ``rows_before``, ``rows_after`` and ``max_copies``.
    """
    archive.recover()
    grouped_by_load = _count_copies(archive.read(), archive.family).groupBy(*LOAD)
    report = materialize(
        grouped_by_load.agg(
            F.sum("copies").alias("rows_before"),
            count("*").alias("rows_after"),
            F.max("copies").alias("max_copies"),
        ),
        "copies",
    )
    loads = collect_loads(report.where(col("max_copies") > 1))
    archive.rewrite(
        _count_copies(archive.read(loads), archive.family), get_load_partitions(loads)
    )
    return report


def repair_wall_clock(archive: Archive) -> DataFrame:
    """Normalize ``time_normal`` to UTC where a loader wrote it in another time zone.

    A row whose month changes moves to that month's partition. Returns the corrected rows with
    their ``old_normal`` and ``offset_seconds``.
    """
    archive.recover()
    mismatches = materialize(find_wall_clock_mismatches(archive.read()), "findings")
    loads = collect_loads(mismatches)
    corrected = archive.read(loads).withColumn("time_normal", wall_clock("time"))
    archive.rewrite(corrected, get_load_partitions(loads))
    return mismatches


def find_wall_clock_mismatches(history: DataFrame) -> DataFrame:
    """Return the archive rows whose ``time_normal`` does not match ``time`` in UTC."""
    actual = col("time_normal")
    expected = wall_clock("time")
    return history.where(actual != expected).select(
        *LOAD,
        "num_sign",
        "time",
        "mcs",
        actual.alias("old_normal"),
        expected.alias("time_normal"),
        (epoch_seconds(actual) - col("time")).alias("offset_seconds"),
        (month_of(actual) != month_of(expected)).alias("month_changes"),
    )


def _count_copies(history: DataFrame, family: Family) -> DataFrame:
    return (
        select_comparison_columns(history, family, "time_normal")
        .groupBy(*LOAD, *family.reading)
        .agg(F.min("time_normal").alias("time_normal"), count("*").alias("copies"))
    )
