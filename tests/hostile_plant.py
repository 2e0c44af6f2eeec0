"""A small plant dataset covering edge cases. All data is synthetic and deliberately corrupted."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattvault.model.loads import DAY, HOUR, unix_time
from wattvault.model.schemas import (
    ANALOG,
    CATALOG,
    CODE,
    DELIVERED_LINE,
    DISCRETE,
    FAMILIES,
    LOAD,
    RUN_LOG,
    Columns,
    Family,
    with_page,
)

TABLES: dict[str, Columns] = {
    "link_signals": CATALOG,
    "analog_csv": DELIVERED_LINE,
    "load_runs": RUN_LOG,
    **{f"{f.name}_event": {**f.raw_reading, **LOAD} for f in FAMILIES},
    **{f"{f.name}_state": {**with_page(f.raw_reading), **LOAD} for f in FAMILIES},
    **{f"{f.name}_archive": f.archived for f in FAMILIES},
}

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EPOCH = datetime(1970, 1, 1)
_FIRST_DAY = date(2025, 10, 25)
_START = unix_time(_FIRST_DAY)
_END = unix_time(date(2025, 11, 4))
_STAGED_FROM = date(2025, 10, 30)
_ARCHIVED_THROUGH = date(2025, 11, 1)

_BUSY, _CONSTANT, _TWIN, _OTHER_TWIN = 1, 7, 8, 9
_ANALOG_SIGNALS = [_BUSY, 2, 3, 4, -5, 2**53 + 1, _CONSTANT, _TWIN, _OTHER_TWIN, 10, 11]
_SWITCHES = [21, 22, 23, 2**40, 2]
_CODES = [
    None,
    "",
    "  ",
    "00EN6A   ",
    " 00en6a",
    "00ЕN6A",
    'a,"b"',
    "a\r\nb",
    "𝔸" * 25,
    "x" * 26,
]
_EDGE_CASE_TIMES = [
    -(2**31),
    -151,
    -5,
    0,
    1759276799,
    1759276800,
    1767225598,
    1767225599,
    2**31 - 1,
]
_EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -9999.0, 0.0, 1e-45]
_BOUNDARY_INTEGERS = [
    None,
    2**15,
    -(2**15),
    -(2**15) - 1,
    2**31,
    -(2**31) - 1,
    2**63 - 1,
    -(2**63),
]

_EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        " 1",
        "1 ",
        "+7",
        "-0",
        "007",
        '"12"',
        "1.0",
        "1e2",
        "0x1",
        "١",
        "1f",
        "1d",
        ".",
    ],
    *[
        "32768",
        "-32768",
        "2147483648",
        "9223372036854775808",
        "0" * 40 + "1",
        "1_0",
        "null",
    ],
    *[
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "Inf",
        "1e39",
        "-3.4e38",
        ".5",
        "5.",
    ],
    *[
        '"1,5"',
        '"a""b"',
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        '"a\nb"',
        "a\nb",
        "1\n",
        "1\r",
        "\t",
    ],
    *["x" * 25 + "   ", "x" * 26, "𝔸" * 25, '"' + '""' * 9000 + '"', "," * 9000, "\\"],
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the named input table."""
    fields = [
        (column, _ARROW_TYPES[sql_type]) for column, sql_type in TABLES[name].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _discrete_readings(rng: random.Random) -> list[tuple]:
    readings = []
    for signal in _SWITCHES:
        time, state = _START + signal % 5 * 9 * HOUR, 0
        while (time := time + _random_gap(rng, time, signal == 21)) < _END:
            state = rng.choice([state, state, 0, 1, 2]) if signal != 23 else 1
            readings.append((signal, time, rng.choice([0, 0, 5, 999999]), state))
            time += 3 * DAY * (signal == 22 and rng.random() < 0.01)
    return readings


def _random_gap(rng: random.Random, time: int, high_frequency: bool) -> int:
    """Sample a gap in seconds, favouring query thresholds and clustering readings around midnight."""
    to_midnight = DAY - time % DAY
    if min(to_midnight, DAY - to_midnight) < 60 or (
        high_frequency and rng.random() < 0.9
    ):
        return rng.choice([0, 0, 1, 1, 5, 10, 29, 30, 31, 59])
    to_next_hour = HOUR - time % HOUR
    gap = rng.choice(
        [150, 599, 600, 1500, 2000, to_next_hour, HOUR, 2 * HOUR, 2 * HOUR + 1]
    )
    return min(gap, to_midnight - 45) if rng.random() < 0.7 else gap


def _as_row(
    rng: random.Random, family: Family, signal: int, time: int, mcs: int, data
) -> dict:
    default_sub_sys = {ANALOG: (80, 10), DISCRETE: (85, 16)}[family][signal % 2]
    load_lag_days = rng.choices([0, 1, -1, 2, -2], [200, 6, 2, 2, 1])[0]
    return dict.fromkeys(family.reading, 1) | {
        "num_sign": signal,
        "time": time,
        "mcs": mcs,
        "data": data,
        CODE: f"00EN{5 + signal % 2}{signal % 1000}",
        "sub_sys": (
            default_sub_sys if rng.random() < 0.998 else rng.choice([10, 16, -3])
        ),
        "load_day": _EPOCH.date() + timedelta(days=time // DAY + load_lag_days),
    }


def _inject_faults(
    rng: random.Random, rows: list[dict], faults: dict[str, list]
) -> list[dict]:
    """Add three corrupted row copies per fault value and some duplicates, then shuffle."""
    faults = {
        CODE: _CODES,
        "num_sign": [None, 99],
        "mcs": [None],
        "bsrc": [None, 0],
        **faults,
    }
    corrupted = [
        rng.choice(rows) | {name: v}
        for name in faults
        for v in faults[name]
        for _ in range(3)
    ]
    result = rows + corrupted + rng.sample(rows, 60) + rng.sample(corrupted, 20)
    return rng.sample(result, len(result))


def _make_archive_rows(
    rng: random.Random, family: Family, rows: list[dict]
) -> list[dict]:
    archived = [row for row in rows if row["load_day"] <= _ARCHIVED_THROUGH]
    archived = _inject_faults(
        rng, archived, {"data": _EDGE_CASE_VALUES if family is ANALOG else [None, -1]}
    )
    archived += [
        rows[0] | {"time": time, "num_sign": 4} for time in _EDGE_CASE_TIMES[1:4]
    ]
    archived += [
        rows[0] | {"time": time, "num_sign": 98}
        for time in (_EDGE_CASE_TIMES[-1] - 9, _EDGE_CASE_TIMES[-1])
    ]
    offsets = rng.choices(
        [0, 3 * HOUR, -0.5, 0.25, -40 * DAY], [300, 9, 1, 1, 1], k=len(archived)
    )
    return [
        row | {"time_normal": _EPOCH + timedelta(seconds=row["time"] + offset)}
        for row, offset in zip(archived, offsets)
    ]


def _make_staged_rows(
    rng: random.Random, family: Family, rows: list[dict]
) -> tuple[list[dict], list[dict]]:
    faults = {
        "time": [None, *_EDGE_CASE_TIMES],
        "data": _EDGE_CASE_VALUES,
        "load_day": [date(2026, 1, 1)],
    }
    pages = [None, 0, _START]
    if family is DISCRETE:
        faults |= {
            "time": [*_EDGE_CASE_TIMES, *_BOUNDARY_INTEGERS],
            "data": _BOUNDARY_INTEGERS,
            "mcs": _BOUNDARY_INTEGERS,
            "pr": _BOUNDARY_INTEGERS,
        }
        pages = pages * 30 + _BOUNDARY_INTEGERS
    first_day_rows = [row for row in rows if row["load_day"] == _STAGED_FROM]
    staged = first_day_rows + _inject_faults(
        rng, [row for row in rows if row["load_day"] > _STAGED_FROM], faults
    )
    events = [row for row in staged if row["sub_sys"] != 80 and rng.random() < 0.9]
    states = [
        row | {"time_page": rng.choice(pages)} for row in staged if rng.random() < 0.6
    ]
    return events, states


def _make_csv_lines() -> list[dict]:
    valid_fields = "1762300800,5,2,1.5,0,1,1,0,00EN6A".split(",")
    lines = []
    for sub_sys, fields in (
        (10, valid_fields),
        (80, ["1762300950", *valid_fields]),
        (12, valid_fields),
    ):
        texts = [
            None,
            "",
            " ",
            ",".join(fields),
            ",".join(fields),
            ";".join(fields),
            fields[0],
        ]
        texts += [
            ",".join([*fields, ""]),
            "," * (len(fields) - 1),
            ",".join(ANALOG.reading),
        ]
        if sub_sys != 12:
            for index in (
                0,
                len(fields) - 7,
                len(fields) - 6,
                len(fields) - 2,
                len(fields) - 1,
            ):
                texts += [
                    ",".join([*fields[:index], f, *fields[index + 1 :]])
                    for f in _EDGE_CASE_FIELDS
                ]
        lines += [{"sub_sys": sub_sys, "csv_line": text} for text in texts]
    return [
        line | {"line_id": 2**40 - i, "load_day": date(2025, 11, 5 + i % 2)}
        for i, line in enumerate(lines)
    ]


def _make_run_log(rng: random.Random) -> list[dict]:
    attempts = [
        {
            "sub_sys": sub_sys,
            "task": task,
            "interval_start": datetime(2025, 10, 26, rng.choice([0, 2, 23]))
            + timedelta(days=day),
            "try_number": 1,
            "outcome": rng.choices(
                ["success", "failed", "running", "Success"], weights
            )[0],
            "started_at": _EPOCH,
        }
        for sub_sys in (10, 16, 80, 85, 12)
        for task, weights in (("stage", [30, 1, 1, 1]), ("archive", [4, 1, 1, 1]))
        for day in range(11)
        for _ in range(rng.choices([0, 1, 3], [1, 20, 9])[0])
    ]
    run_ids = rng.sample(range(1000), len(attempts))
    return [attempt | {"run_id": run_id} for attempt, run_id in zip(attempts, run_ids)]
