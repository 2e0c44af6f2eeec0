"""SQL table name templates for loads."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, month, year

from wattvault.model.loads import Load


@dataclass(frozen=True)
class TableName:
    """A printf-style table name template.

    Placeholders take a load's subsystem, year, month and day; trailing fields may be omitted.
    """

    pattern: str

    def of(self, load: Load) -> str:
        """Return the table name for a load."""
        day = load.load_day
        return (
            self.pattern % (load.sub_sys, day.year, day.month, day.day)[: self._parts]
        )

    def per_row(self) -> Column:
        """Build a table name column from each row's ``sub_sys`` and ``load_day``."""
        parts = col("sub_sys"), year("load_day"), month("load_day"), F.day("load_day")
        return format_string(self.pattern, *parts[: self._parts])

    @property
    def _parts(self) -> int:
        return self.pattern.count("%")


EVENT_TABLE = TableName("tmp_%d_%04d_%02d_%02d_event")
STATE_TABLE = TableName("tmp_%d_%04d_%02d_%02d_state")
PAGE_TABLE = TableName("tmp_%d_%04d_%02d_%02d_time")
MERGED_TABLE = TableName("data_%d_%04d_%02d_%02d")
EXTERNAL_TABLE = TableName("ext_data_%d")
ARCHIVE_TABLE = TableName("data_%d_%d")
