"""Test JDBC access against an embedded database, which runs in the Spark driver and opens no port."""

import math
import re
import time
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import catalog, staged, values
from tests.comparison import assert_same_rows
from wattvault.model.schemas import CODE
from wattvault.runtime import map_concurrently, create_small_dataframe
from wattvault.sources.database import Database, embedded_database, profile_or_embedded


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield embedded_db


def column_types(database: Database, table: str) -> list[str]:
    with database._connection() as connection:
        metadata = (
            connection.createStatement()
            .executeQuery(f"SELECT * FROM {table}")
            .getMetaData()
        )
        return [
            metadata.getColumnTypeName(i).replace(
                "VARCHAR", f"VARCHAR({metadata.getPrecision(i)})"
            )
            for i in range(1, metadata.getColumnCount() + 1)
        ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("append", [0, 0, 1]), ("if_absent", [0]), ("replace", [0, 1])],
)
def test_write_modes(spark, database, mode, expected):
    database.write(spark.range(1), "numbers", mode)
    database.write(spark.range(2), "numbers", mode)
    assert values(database.read("numbers", "id"), "id") == expected


def test_failed_write_leaves_table_unchanged(spark, database):
    database.write(spark.range(1), "numbers", "replace")
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        database.write(failing_df, "numbers", "append")
    assert values(database.read("numbers", "id"), "id") == [0]


def test_rows_duplicated_by_task_retry_are_not_published(spark, database):
    with (
        patch.object(Database, "_row_count", return_value=4),
        pytest.raises(RuntimeError, match="4 rows arrived for 3 sent"),
    ):
        database.write(spark.range(3), "numbers", "replace")
    assert not database.has_table("numbers")


def test_read_partitions_are_balanced_for_evenly_spaced_keys_with_outlier(
    spark, database
):
    grid_df = spark.range(0, 800 * 3600, 3600)
    outlier_df = spark.range(2**40, 2**40 + 1)
    database.write(grid_df.union(outlier_df), "grid", "append")
    partition_sizes = values(
        database.read("grid", "id").groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 801 and partition_sizes[-1] < 125


def test_parallel_read_preserves_nulls_and_edge_case_values(spark, database):
    rows = [
        (None, math.nan, None),
        (-7, math.inf, ""),
        (50, 0.1, "a "),
        (10**6, None, "Ж"),
    ]
    source_df = create_small_dataframe(
        spark, {"time": "int", "data": "double", CODE: "string"}, rows
    )
    database.write(source_df, "odd", "replace")
    assert_same_rows(database.read("odd", "time", columns=dict(source_df.dtypes)), rows)


def test_profiles_are_loaded_from_session_config(spark, database, configure):
    # The password is made up for the test.
    configure("spark.wattvault.jdbc.plant.url", database.options["url"])
    configure("spark.wattvault.jdbc.plant.password", "made-up")
    database.write(spark.range(1), "numbers", "replace")
    with profile_or_embedded(spark, "plant") as profile_db:
        assert profile_db.has_table("numbers") and "made-up" not in repr(profile_db)
    with pytest.raises(LookupError, match="spark.wattvault.jdbc.absent.url"):
        Database.from_profile(spark, "absent")


def test_concurrent_table_lookups_run_serially(spark, database):
    original_connection = Database._connection
    events = []

    @contextmanager
    def slow_connection(self):
        events.append("open")
        time.sleep(0.2)
        with original_connection(self) as connection:
            yield connection
        events.append("close")

    with patch.object(Database, "_connection", slow_connection):
        assert map_concurrently(spark, database.has_table, "abcd") == [False] * 4
    assert events == ["open", "close"] * 4
