"""Test helpers for building DataFrames, inspecting output files and simulating job crashes."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import run_sql
from wattvault.model.loads import unix_time
from wattvault.model.schemas import (
    ANALOG,
    CATALOG,
    CODE,
    LOAD,
    Columns,
    Family,
    with_page,
)
from wattvault.operators.merge import StagedReadings
from wattvault.operators.readings import READING
from wattvault.plans.sql import with_shared_ctes
from wattvault.runtime import create_small_dataframe

DAY_1, DAY_2, DAY_3 = (date(2025, 10, day) for day in (26, 27, 28))
MIDNIGHT = unix_time(DAY_1)
NOVEMBER = unix_time(date(2025, 11, 1))


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stopped_at(owner: object, name: str, when: Callable[..., bool]) -> Iterator[None]:
    """Inject and expect a crash on the first ``owner.name`` call whose arguments satisfy ``when``."""
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, name, wrapper), pytest.raises(SimulatedCrash):
        yield


def utc_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def make_df(spark: SparkSession, columns: Columns, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from partial rows, filling missing fields with defaults."""
    defaults = {
        "sub_sys": 10,
        "load_day": DAY_1,
        "time": MIDNIGHT,
        "num_sign": 1,
        CODE: "00EN6",
    }
    defaults |= {"kks_id_param": "P", "dimension": None, "signal_name": None}
    records = [defaults | row for row in rows]
    if "time_normal" in columns:
        records = [{"time_normal": utc_datetime(row["time"])} | row for row in records]
    return create_small_dataframe(
        spark, columns, [[row.get(name, 0) for name in columns] for row in records]
    )


def catalog(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, CATALOG, rows)


def staged(
    spark: SparkSession,
    events: Iterable[dict],
    states: Iterable[dict] = (),
    family: Family = ANALOG,
) -> StagedReadings:
    events_df = make_df(spark, {**LOAD, **family.raw_reading}, events)
    states_df = make_df(spark, {**LOAD, **with_page(family.raw_reading)}, states)
    return StagedReadings(family, events_df, states_df)


def history(
    spark: SparkSession, readings: Iterable[tuple], family: Family = ANALOG
) -> DataFrame:
    """Build an archive DataFrame from (signal, time, mcs, data) tuples."""
    return make_df(
        spark, family.archived, (dict(zip(READING, reading)) for reading in readings)
    )


def run_log(spark: SparkSession, *attempts: tuple[str, int, date, str]) -> DataFrame:
    """Build a run log from (task, subsystem, day, outcome) tuples, assigning run IDs in order."""
    columns = {
        "run_id": "bigint",
        "task": "string",
        "sub_sys": "int",
        "outcome": "string",
    }
    rows = [
        (run_id, task, sub_sys, outcome, utc_datetime(unix_time(day) + 7200))
        for run_id, (task, sub_sys, day, outcome) in enumerate(attempts)
    ]
    return create_small_dataframe(
        spark, {**columns, "interval_start": "timestamp_ntz"}, rows
    )


def values(df: DataFrame, name: str) -> list:
    """Collect a column into a sorted list."""
    return [row[0] for row in df.select(name).orderBy(name).collect()]


def data_files(path: str, substring: str = "") -> set[Path]:
    return {file for file in Path(path).rglob("part-*") if substring in str(file)}


def group_sql_rows(
    sql: str, data_dir: str, n_keys: int = 1
) -> dict[tuple, list[tuple]]:
    """Run a query and group its sorted rows by the first ``n_keys`` columns."""
    groups = defaultdict(list)
    records = run_sql(with_shared_ctes(sql), data_dir).to_pylist()
    for row in sorted(tuple(record.values()) for record in records):
        groups[row[:n_keys]].append(row[n_keys:])
    return groups
