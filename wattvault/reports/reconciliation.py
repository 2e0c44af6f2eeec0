"""Row-level reconciliation of staged loads against the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from wattvault.model.loads import TimeWindow
from wattvault.model.schemas import LOAD
from wattvault.operators.admission import rejection_reason
from wattvault.operators.loads import in_loads, collect_loads
from wattvault.operators.merge import StagedReadings, select_comparison_columns


def reconcile(
    staged: StagedReadings, history_df: DataFrame, window: TimeWindow | None
) -> DataFrame:
    """Return the readings that are ``missing``, ``extra`` or ``repeated`` in the archive.

    Only loads that are both staged and archived are compared.
    """
    common_loads = collect_loads(history_df.where(in_loads(staged.loads())))
    is_expected = col("expected")
    archived_count = col("archived_copies")
    finding = (
        when(is_expected & (archived_count == 0), "missing")
        .when(is_expected & (archived_count > 1), "repeated")
        .when(~is_expected & (archived_count > 0), "extra")
    )
    return (
        _compare_with_archive(
            staged.only(common_loads), history_df.where(in_loads(common_loads)), window
        )
        .select(finding.alias("finding"), *LOAD, *staged.family.reading, archived_count)
        .where(col("finding").isNotNull())
    )


def archive_completeness(
    staged: StagedReadings, history_df: DataFrame, window: TimeWindow | None
) -> DataFrame:
    """Count each staged load's distinct valid readings and those missing from the archive."""
    comparison_df = _compare_with_archive(
        staged, history_df.where(in_loads(staged.loads())), window
    )
    return comparison_df.groupBy(*LOAD).agg(
        count_if("expected").alias("expected_rows"),
        count_if(col("expected") & (col("archived_copies") == 0)).alias("missing_rows"),
    )


def _compare_with_archive(
    staged: StagedReadings, history_df: DataFrame, window: TimeWindow | None
) -> DataFrame:
    """Return each distinct reading with an ``expected`` flag and its ``archived_copies`` count.

    Uses a single aggregation instead of a full outer join because it treats nulls as equal and
    combines duplicates before the shuffle.
    """
    family = staged.family
    staged_df = select_comparison_columns(
        staged.stacked(), family, lit(True).alias("staged")
    )
    archived_df = select_comparison_columns(
        history_df, family, lit(False).alias("staged")
    )
    return (
        staged_df.unionByName(archived_df)
        .groupBy(*LOAD, *family.reading)
        .agg(
            bool_or("staged").alias("staged"), count_if(~col("staged")).alias("copies")
        )
        .withColumn(
            "expected", col("staged") & rejection_reason(family, window).isNull()
        )
        .withColumnRenamed("copies", "archived_copies")
    )
