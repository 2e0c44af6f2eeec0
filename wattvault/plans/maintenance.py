"""Queries that repair, compact and clean up stored data. Each runs on a working copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from wattvault.jobs.archiving import archive_staged
from wattvault.jobs.cleanup import clean_up_staging
from wattvault.jobs.redistribution import redistribute
from wattvault.jobs.release import release_quarantine
from wattvault.jobs.repairs import deduplicate, repair_wall_clock
from wattvault.jobs.retention import expire
from wattvault.jobs.upsert import upsert
from wattvault.model.loads import DAY, DECLARED_WINDOW, unix_time
from wattvault.model.schemas import ANALOG, Family
from wattvault.plans.common import (
    union_across_families,
    output_folder,
    create_scratch_archive,
)
from wattvault.sources.archive import Archive
from wattvault.sources.staging import StagingCopy
from wattvault.sources.tables import PlantTables

RETAINED_FROM = unix_time(date(2025, 10, 22))


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged analog readings so that resent readings replace their earlier versions.

    A regular load would keep both. Returns the working copy with the action taken for each row.
    """
    tables = PlantTables(spark, data_dir)
    return upsert(
        tables.staged(ANALOG), create_scratch_archive(tables, ANALOG), DECLARED_WINDOW
    )


def archive_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loads that were appended more than once.

    Runs on a copy and returns each load's row count before and after.
    """
    tables = PlantTables(spark, data_dir)
    return union_across_families(
        spark, lambda family: deduplicate(create_scratch_archive(tables, family))
    )


def time_normal_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct ``time_normal`` values that a loader wrote in its local time zone.

    Such rows may be stored under the wrong month. Runs on a copy and returns the changed rows.
    """
    tables = PlantTables(spark, data_dir)
    return union_across_families(
        spark, lambda family: repair_wall_clock(create_scratch_archive(tables, family))
    )


def archive_redistribute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the analog history into 16 segments, hash-partitioned by time.

    Readers can then divide the timestamps without coordination. Returns each timestamp's segment.
    """
    history_df = PlantTables(spark, data_dir).history(ANALOG)
    return (
        redistribute(history_df, ANALOG, output_folder(spark, output))
        .read()
        .groupBy("sub_sys", "time", "segment")
        .agg(count("*").alias("row_count"), count_distinct("num_sign").alias("signals"))
    )


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: int = RETAINED_FROM,
) -> DataFrame:
    """Move readings older than ``cutoff`` to a cold archive under ``output``.

    Runs on a copy and returns the retained and expired counts for each load.
    """
    tables = PlantTables(spark, data_dir)
    cold_root = output_folder(spark, output)

    def apply_retention(family: Family) -> DataFrame:
        return expire(
            create_scratch_archive(tables, family),
            Archive(spark, cold_root, family),
            cutoff,
        )

    return union_across_families(spark, apply_retention)


def quarantine_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive within the declared window, then extend it by a year and release quarantined rows."""
    tables = PlantTables(spark, data_dir)
    root = output_folder(spark, output)
    extended_window = DECLARED_WINDOW._replace(end=DECLARED_WINDOW.end + 365 * DAY)

    def archive_and_release(family: Family) -> DataFrame:
        archive = Archive(spark, root, family)
        archive_staged(tables.staged(family), archive, DECLARED_WINDOW)
        return release_quarantine(archive, extended_window)

    return union_across_families(spark, archive_and_release)


def staging_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete fully archived loads from staging.

    Loads are verified row by row rather than from a log. Runs on a copy and returns the outcome for
    each load.
    """
    tables = PlantTables(spark, data_dir)

    def clean_up_family(family: Family) -> DataFrame:
        staging_copy = StagingCopy(tables.staged(family))
        return clean_up_staging(staging_copy, tables.history(family), DECLARED_WINDOW)

    return union_across_families(spark, clean_up_family)
