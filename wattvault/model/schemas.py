"""Schemas of all tables and definitions of the two signal families."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""An ordered mapping of column name to Spark SQL type."""

CODE = "kks_id_signal"
CODE_WIDTH = 25

LOAD: Columns = {"sub_sys": "int", "load_day": "date"}
PAGE: Columns = {"time_page": "int"}

CATALOG: Columns = {
    "signal_indx": "bigint",
    CODE: "string",
    "kks_id_param": "string",
    "sub_sys": "int",
    "dimension": "string",
    "signal_name": "string",
}

DELIVERED_LINE: Columns = {"line_id": "bigint", **LOAD, "csv_line": "string"}

RUN_LOG: Columns = {
    "run_id": "bigint",
    "sub_sys": "int",
    "task": "string",
    "interval_start": "timestamp_ntz",
    "try_number": "int",
    "outcome": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
}


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def with_page(reading_schema: Columns) -> Columns:
    """Return a state table schema: the snapshot time followed by the reading columns."""
    return {"time_page": reading_schema["time"], **reading_schema}


@dataclass(frozen=True, eq=False)
class Family:
    """Signals that share a schema: measured values (analog) or state codes (discrete).

    Attributes:
        name: The family's table name prefix.
        reading: The reading schema with archive types, in bulk-load column order.
        arrives_wide: Whether producers stage every integer as 64-bit, to be downcast later.
    """

    name: str
    reading: Columns
    arrives_wide: bool = False

    @property
    def raw_reading(self) -> Columns:
        """The reading schema as staged by producers."""
        if not self.arrives_wide:
            return self.reading
        return {name: "string" if name == CODE else "bigint" for name in self.reading}

    @property
    def archived(self) -> Columns:
        """The archive schema: load key and reading, with a wall-clock timestamp after ``time``."""
        return {**LOAD, "time": "int", "time_normal": "timestamp_ntz", **self.reading}


ANALOG = Family(
    "analog",
    {
        "time": "int",
        "mcs": "int",
        "num_sign": "bigint",
        "data": "float",
        "bzone": "smallint",
        "isevnt": "smallint",
        "bstate": "smallint",
        "bsrc": "smallint",
        CODE: "string",
    },
)

DISCRETE = Family(
    "discrete",
    {
        "time": "int",
        "mcs": "int",
        "num_sign": "bigint",
        "data": "smallint",
        "pr": "smallint",
        "bstate": "smallint",
        "bsrc": "smallint",
        CODE: "string",
    },
    arrives_wide=True,
)

FAMILIES = (ANALOG, DISCRETE)

_LAST_FIELDS = ("pr", "bstate", "bsrc", CODE)
COMBINED_ARCHIVE_COLUMNS: Columns = {
    **{
        name: sql_type
        for name, sql_type in ANALOG.archived.items()
        if name not in _LAST_FIELDS
    },
    **{name: DISCRETE.archived[name] for name in _LAST_FIELDS},
}
"""Archive schema for both families: ``data`` is a float, and the other family's flags are null."""
