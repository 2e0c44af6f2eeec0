"""Conversions between Unix seconds, wall-clock timestamps and days.

Arithmetic is 64-bit and rounds toward negative infinity, because faulty clocks report times
before 1970 and at the limit of the 32-bit range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    trunc,
    unix_date,
)

from wattvault.functions.columns import ColumnOrName, to_column
from wattvault.model.loads import DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock(seconds: ColumnOrName, tz: str = "UTC") -> Column:
    """Convert Unix seconds to a TIMESTAMP_NTZ holding the local time in ``tz``."""
    utc = expr(_EPOCH) + to_column(seconds).cast("interval second")
    return utc if tz == "UTC" else convert_timezone(lit("UTC"), lit(tz), utc)


def epoch_seconds(timestamp: ColumnOrName, tz: str = "UTC") -> Column:
    """Convert a TIMESTAMP_NTZ holding the local time in ``tz`` to Unix seconds, rounding down."""
    utc = to_column(timestamp)
    if tz != "UTC":
        utc = convert_timezone(lit(tz), lit("UTC"), utc)
    return floor((utc - expr(_EPOCH)).cast("decimal(18,6)")).cast("bigint")


def floor_to(seconds: ColumnOrName, step: int | Column) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    seconds_bigint = to_column(seconds).cast("bigint")
    return seconds_bigint - pmod(seconds_bigint, lit(step))


def ceil_to(seconds: ColumnOrName, step: int) -> Column:
    """Round ``seconds`` up to a multiple of ``step``."""
    return floor_to(to_column(seconds).cast("bigint") + (step - 1), step)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` as a bigint, since subtracting 32-bit values can overflow."""
    return to_column(end).cast("bigint") - to_column(start)


def day_number(seconds: ColumnOrName) -> Column:
    """Return days since the Unix epoch. Unlike a date, this is defined for every 64-bit time."""
    return floor(to_column(seconds) / DAY)


def utc_day(seconds: ColumnOrName) -> Column:
    """Convert Unix seconds to a UTC date."""
    return date_from_unix_date(day_number(seconds).cast("int"))


def day_start(day: ColumnOrName) -> Column:
    """Return the Unix time of midnight UTC on the given date."""
    return unix_date(to_column(day)).cast("bigint") * DAY


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the first day of its month."""
    return trunc(to_column(timestamp).cast("date"), "month")


def days_late(
    seconds: ColumnOrName = "time", load_day: ColumnOrName = "load_day"
) -> Column:
    """Return the days from a reading's UTC date to its load day; negative if loaded earlier."""
    return unix_date(to_column(load_day)) - day_number(seconds)
