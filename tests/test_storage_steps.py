"""Test the storage steps, whose write modes differ only in how they treat an existing table."""

import pytest

from tests.builders import DAY_1, DAY_2, DAY_3, MIDNIGHT, data_files
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.hostile_plant import write_tables
from wattvault.model.schemas import DISCRETE
from wattvault.plans import storage_steps


@pytest.mark.parametrize(
    ("query", "second_day"),
    [
        (storage_steps.table_replace, [2]),
        (storage_steps.table_append, [1, 2]),
        (storage_steps.ctas_if_absent, [1]),
    ],
)
def test_write_modes_handle_overlapping_input(
    spark, tmp_path_factory, root, query, second_day
):
    for version, days in enumerate([(DAY_1, DAY_2), (DAY_2, DAY_3)], start=1):
        rows = [
            {"sub_sys": 16, "load_day": day, "time": MIDNIGHT, "mcs": version}
            for day in days
        ]
        tables = {"analog_event": rows, "discrete_event": rows}
        result_df = query(
            spark, write_tables(tmp_path_factory.mktemp("plant"), tables), root
        )
    expected = [(DAY_1, 1), *((DAY_2, version) for version in second_day), (DAY_3, 2)]
    assert_same_rows(result_df.select("load_day", "mcs"), expected)


def test_hash_distribute_preserves_rows_and_partitions_by_time_hash(
    spark, small_plant, root
):
    partitioned_df = storage_steps.hash_distribute(spark, small_plant, root)
    sql = f"SELECT {', '.join(DISCRETE.archived)} FROM discrete_archive"
    assert_matches_sql(partitioned_df.drop("segment"), sql, small_plant)
    assert partitioned_df.where(
        "segment != pmod(xxhash64(CAST(time AS BIGINT)), 16)"
    ).isEmpty()
    assert {file.parent.name for file in data_files(root)} == {
        f"segment={n}" for n in range(16)
    }


def test_archive_tables_are_created_for_each_subsystem_and_year(spark, tmp_path, root):
    loads = [
        {"sub_sys": 16, "load_day": DAY_1.replace(year=year)}
        for year in (2025, 2025, 2026)
    ]
    plant = write_tables(tmp_path, {"discrete_state": loads})
    columns = {**DISCRETE.archived, "part_month": "date"}
    del columns["sub_sys"]
    assert_same_rows(
        storage_steps.archive_tables_create(spark, plant, root).drop("family"),
        [
            (f"data_16_{year}", *column)
            for year in (2025, 2026)
            for column in columns.items()
        ],
    )
