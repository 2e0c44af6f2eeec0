"""Remove loads from the staging area after verifying that they are archived."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattvault.model.loads import TimeWindow
from wattvault.operators.admission import validate_readings
from wattvault.operators.loads import collect_loads
from wattvault.reports.reconciliation import archive_completeness
from wattvault.runtime import materialize
from wattvault.sources.partitioned import PartitionedTable, get_load_partitions
from wattvault.sources.staging import StagingArea


def unarchived_quarantine(area: StagingArea) -> PartitionedTable:
    """Return the quarantine table that preserves archive-rejected rows after staging cleanup."""
    return area.table(
        "unarchived_rows", {**area.family.raw_reading, "reason": "string"}
    )


def clean_up_staging(
    area: StagingArea, history: DataFrame, window: TimeWindow | None = None
) -> DataFrame:
    """Remove each staged load whose valid rows are all present in ``history``.

    Returns every staged load with its ``expected_rows``, ``missing_rows`` and ``dropped`` flag.
    A load with no valid rows is retained, as there is no evidence that it was archived.
    """
    staged = area.read()
    is_verified = (col("expected_rows") > 0) & (col("missing_rows") == 0)
    report = archive_completeness(staged, history, window).withColumn(
        "dropped", is_verified
    )
    report = materialize(report, "verified")
    verified_loads = collect_loads(report.where("dropped"))
    if verified_loads:
        rejected = validate_readings(
            staged.only(verified_loads).merged(), area.family, window
        ).rejected
        unarchived_quarantine(area).replace(
            rejected, get_load_partitions(verified_loads)
        )
        area.withdraw(verified_loads)
    return report
