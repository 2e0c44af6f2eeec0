"""Downcast the 64-bit integer columns of staged tables to the archive's types."""

from wattvault.jobs.strict import publishable
from wattvault.model.schemas import with_page
from wattvault.operators.admission import narrow_to_schema
from wattvault.operators.loads import in_loads
from wattvault.operators.merge import StagedReadings
from wattvault.runtime import run_concurrently
from wattvault.sources.partitioned import PartitionedTable, get_load_partitions
from wattvault.sources.staging import StagingArea


def narrowing_quarantine(area: StagingArea) -> PartitionedTable:
    """Return the quarantine table for rows that fail downcasting, with the first failing column."""
    raw_schema = with_page(area.family.raw_reading)
    return area.table(
        "misfit_rows", {"kind": "string", **raw_schema, "bad_column": "string"}
    )


def narrow_staged(
    staged: StagedReadings, root: str, *, strict: bool = False
) -> StagingArea:
    """Downcast and stage valid rows under ``root``, publishing each load's two tables together."""
    area = StagingArea(staged.events.sparkSession, root, staged.family)
    valid, rejected = narrow_to_schema(
        staged.stacked(), with_page(staged.family.reading)
    )
    narrowed = StagedReadings.unstack(staged.family, valid)
    with (
        publishable(
            staged.loads(), rejected, narrowing_quarantine(area), strict
        ) as loads,
        area.ledger.writing(loads),
    ):
        run_concurrently(
            area.spark,
            lambda: area.replace_readings(narrowed.only(loads), loads),
            lambda: narrowing_quarantine(area).replace(
                rejected.where(in_loads(loads)), get_load_partitions(loads)
            ),
        )
    return area
