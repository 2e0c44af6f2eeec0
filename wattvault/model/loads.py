"""Loads (the unit in which data is staged, archived and replaced) and time windows."""

import calendar
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

MINUTE = 60
HOUR = 3600
DAY = 86400


class Load(NamedTuple):
    """Identifies the data delivered by one subsystem for one UTC day.

    The number of loads is subsystems times days, regardless of the number of readings, so jobs
    can safely keep lists of loads in memory.
    """

    sub_sys: int
    load_day: date

    def __str__(self) -> str:
        return f"{self.sub_sys}/{self.load_day}"


class TimeWindow(NamedTuple):
    """The half-open interval ``[start, end)`` in Unix seconds."""

    start: int
    end: int


class LoadsRefused(Exception):
    """Strict mode found rejected rows. The listed loads were not published; all others were."""

    def __init__(self, loads: list[Load]):
        super().__init__(
            f"rejected rows in loads {', '.join(map(str, loads))}; see the refusals"
        )
        self.loads = loads


# The first scheduled load day, and the declared time range of the plant's archive:
# 2025-10-01 00:00:00 up to 2025-12-31 23:59:59 UTC.
FIRST_LOAD_DAY = date(2025, 10, 26)
DECLARED_WINDOW = TimeWindow(1759276800, 1767225599)
PLANT_ZONE = "Europe/Moscow"


def load_day_of(interval_start: datetime) -> date:
    """Return a scheduled interval's load day: the UTC date of its start (naive means UTC)."""
    if interval_start.tzinfo is None:
        return interval_start.date()
    return interval_start.astimezone(UTC).date()


def unix_time(moment: date) -> int:
    """Convert a datetime (naive means UTC) or a date (at UTC midnight) to Unix seconds."""
    time_tuple = (
        moment.utctimetuple() if isinstance(moment, datetime) else moment.timetuple()
    )
    return calendar.timegm(time_tuple)


def days_through(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
