"""Read-only data quality checks on the catalog, staged loads and archives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattvault.model.loads import DECLARED_WINDOW, FIRST_LOAD_DAY
from wattvault.model.schemas import ANALOG
from wattvault.plans.common import union_across_families, overwrite_and_read_table
from wattvault.reports import availability, catalog, loads, reconciliation, staged_rows
from wattvault.sources.tables import PlantTables

CALENDAR_THROUGH = date(2026, 1, 1)


def staged_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged load is ready to archive.

    The latest attempt must have succeeded. The presence of rows is not enough, since a rerun may be
    overwriting them.
    """
    tables = PlantTables(spark, data_dir)
    return loads.readiness(tables.all_staged(), tables.run_log())


def load_calendar(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_LOAD_DAY,
    last: date = CALENDAR_THROUGH,
) -> DataFrame:
    """List the expected loads in a date range with the status of each.

    Days without data are included so that missing loads are visible.
    """
    tables = PlantTables(spark, data_dir)
    return loads.calendar(tables.all_staged(), tables.all_history(), first, last)


def load_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write counts for each staged load, separately for events and state.

    A sudden change in row, signal or tick counts is an early sign of a broken delivery.
    """
    counts_df = loads.event_state_counts(PlantTables(spark, data_dir).all_staged())
    return overwrite_and_read_table(counts_df, output, "load_counts", col("load_day"))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each archived load by how late its rows arrived.

    Shows how many days to wait for late-arriving data before treating daily metrics as final.
    """
    return loads.lateness(PlantTables(spark, data_dir).all_history())


def partition_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged rows that fall outside the archive's time window.

    In strict mode, a single such row would fail its load.
    """
    return staged_rows.outside_window(
        PlantTables(spark, data_dir).all_staged(), DECLARED_WINDOW
    )


def event_state_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows as present in both events and state, in only one, or as duplicates.

    Explains why a load has fewer rows in the archive than in staging.
    """
    tables = PlantTables(spark, data_dir)
    return union_across_families(
        spark,
        lambda family: staged_rows.event_state_overlap_counts(tables.staged(family)),
    )


def reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamps at which an analog signal has conflicting staged values.

    The merge cannot tell which value is correct, so it archives all of them.
    """
    return staged_rows.conflicting_values(PlantTables(spark, data_dir).staged(ANALOG))


def archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the analog archive with staging for the loads present in both.

    Returns only the differences, so an empty result means they match.
    """
    tables = PlantTables(spark, data_dir)
    return reconciliation.reconcile(
        tables.staged(ANALOG), tables.history(ANALOG), DECLARED_WINDOW
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each catalog signal's index, codes, parameters and units.

    Staging uses the catalog as is, so these errors otherwise surface only as anomalous data.
    """
    return catalog.audit(PlantTables(spark, data_dir).catalog())


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the signals in the catalog with those in the archives.

    Detects both dead sensors and unregistered signals.
    """
    tables = PlantTables(spark, data_dir)
    return catalog.coverage(tables.catalog(), tables.all_history())


def signal_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each signal's codes over time.

    After a rename, searching by the current code alone would miss the older history.
    """
    tables = PlantTables(spark, data_dir)
    return catalog.code_history(tables.catalog(), tables.all_history())


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of scan ticks that have a row, per signal and day.

    Days with no data between a signal's first and last day count as 0.
    """
    return availability.completeness(PlantTables(spark, data_dir).all_history())


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of more than two hours in each signal's data.

    Any row counts as activity, even one without a valid value.
    """
    return availability.outages(PlantTables(spark, data_dir).all_history())
