"""Shared helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unused_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is unused in all of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression that returns the first matching value, or null."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def look_up(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    return first_match(
        (to_column(key) == map_key, value) for map_key, value in mapping.items()
    )
