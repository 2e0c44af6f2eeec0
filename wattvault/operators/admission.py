"""Validate rows against a target table and record the reason for each rejection."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from wattvault.functions.codes import is_overlong, trim_code
from wattvault.functions.columns import first_match
from wattvault.functions.numbers import overflows_type
from wattvault.functions.times import wall_clock
from wattvault.model.loads import TimeWindow
from wattvault.model.schemas import CODE, Columns, Family
from wattvault.operators.shaping import conform


class ValidationResult(NamedTuple):
    """The ``admitted`` rows in the target types and the ``rejected`` rows in their source types."""

    admitted: DataFrame
    rejected: DataFrame


def time_rejection_reason(window: TimeWindow | None) -> Column:
    """Return ``no_time``, ``too_early`` or ``too_late``, or null if the row fits a partition."""
    time = col("time")
    reason = when(time.isNull(), "no_time")
    if window is None:
        return reason
    return reason.when(time < window.start, "too_early").when(
        time >= window.end, "too_late"
    )


def first_overflow_column(target_schema: Columns) -> Column:
    """Return the name of the first column whose value overflows its target type, or null."""
    return first_match(
        (is_overlong() if name == CODE else overflows_type(name, sql_type), name)
        for name, sql_type in target_schema.items()
        if name == CODE or sql_type in ("smallint", "int")
    )


def narrow_to_schema(df: DataFrame, target_schema: Columns) -> ValidationResult:
    """Cast to ``target_schema``. Rows that overflow are rejected with their ``bad_column``."""
    checked_df = df.withColumn("bad_column", first_overflow_column(target_schema))
    valid_df = checked_df.where(col("bad_column").isNull()).withColumn(
        CODE, trim_code()
    )
    return ValidationResult(
        conform(valid_df, {**dict(df.dtypes), **target_schema}),
        checked_df.where(col("bad_column").isNotNull()),
    )


def to_archive_rows(readings: DataFrame, family: Family) -> DataFrame:
    """Add ``time_normal`` to valid readings and conform them to the archive schema."""
    return conform(
        readings.withColumn("time_normal", wall_clock("time")), family.archived
    )


def rejection_reason(family: Family, window: TimeWindow | None) -> Column:
    """Return the time rejection reason or ``<column>_overflow``, or null if the row is valid."""
    overflow = concat(first_overflow_column(family.reading), lit("_overflow"))
    return coalesce(time_rejection_reason(window), overflow)


def validate_readings(
    readings: DataFrame, family: Family, window: TimeWindow | None = None
) -> ValidationResult:
    """Split readings into archive rows and rejected rows with their ``reason``."""
    checked_df = readings.withColumn("reason", rejection_reason(family, window))
    return ValidationResult(
        to_archive_rows(checked_df.where(col("reason").isNull()), family),
        checked_df.where(col("reason").isNotNull()),
    )
