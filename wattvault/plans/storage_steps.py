"""Partitioning and write strategies, exposed as separate queries for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wattvault.functions.names import ARCHIVE_TABLE
from wattvault.jobs.archiving import archive_staged
from wattvault.jobs.redistribution import redistribute
from wattvault.model.loads import DECLARED_WINDOW
from wattvault.model.schemas import ANALOG, DISCRETE, LOAD, Family
from wattvault.operators.admission import validate_readings
from wattvault.operators.loads import count_per_load, loads_to_dataframe, collect_loads
from wattvault.plans.common import (
    union_across_families,
    namespace_for,
    output_folder,
    create_scratch_archive,
)
from wattvault.runtime import create_small_dataframe
from wattvault.sources.archive import Archive, with_partition_columns
from wattvault.sources.intermediate import intermediate
from wattvault.sources.partitioned import get_load_partitions
from wattvault.sources.staging import StagingArea
from wattvault.sources.tables import PlantTables


def table_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the discrete events, overwriting their load partitions, and return the table."""
    events_df = PlantTables(spark, data_dir).events(DISCRETE)
    table = _raw_staging_area(spark, output, DISCRETE).events
    table.replace(events_df, get_load_partitions(collect_loads(events_df)))
    return table.read()


def table_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the analog events to a typed table, creating it if needed, and return the table."""
    table = _raw_staging_area(spark, output, ANALOG).events
    table.append(PlantTables(spark, data_dir).events(ANALOG))
    return table.read()


def empty_table_create(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage analog loads with empty typed tables for missing events or states; return row counts."""
    area = _raw_staging_area(spark, output, ANALOG)
    loads = area.publish(PlantTables(spark, data_dir).staged(ANALOG))
    area.create_missing_sides(loads)
    staged = area.read(loads)
    return count_per_load(
        loads_to_dataframe(spark, loads),
        event_rows=staged.events,
        state_rows=staged.states,
    )


def ctas_if_absent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge and write the discrete loads not yet in the merged table, and return the full table."""
    staged = PlantTables(spark, data_dir).staged(DISCRETE)
    merged_table = _raw_staging_area(spark, output, DISCRETE).table(
        "merged", DISCRETE.raw_reading
    )
    missing_loads = [
        load
        for load in staged.loads()
        if not merged_table.partitions(get_load_partitions([load]))
    ]
    merged_table.replace(
        staged.only(missing_loads).merged(), get_load_partitions(missing_loads)
    )
    return merged_table.read()


def intermediate_drop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the discrete loads via a temporary merged table and return row counts per load."""
    archive = Archive(spark, output_folder(spark, output), DISCRETE)
    with intermediate(
        PlantTables(spark, data_dir).staged(DISCRETE).merged(), "merged"
    ) as merged_df:
        archive.publish(
            *validate_readings(merged_df, DISCRETE, DECLARED_WINDOW),
            collect_loads(merged_df)
        )
    return _row_counts(archive.read(), *LOAD)


def archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append discrete loads to a scratch archive copy, even if present; count rows per load."""
    tables = PlantTables(spark, data_dir)
    archive = create_scratch_archive(tables, DISCRETE)
    archive_staged(tables.staged(DISCRETE), archive, DECLARED_WINDOW, mode="append")
    return _row_counts(archive.read(), *LOAD)


def columnar_zstd_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the discrete history in the archive's compressed columnar format and read it back."""
    return (
        create_scratch_archive(PlantTables(spark, data_dir), DISCRETE)
        .read()
        .select(*DISCRETE.archived)
    )


def archive_tables_create(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the SQL database and yearly tables for the staged loads and return their schemas."""
    tables = PlantTables(spark, data_dir)
    root = output_folder(spark, output)
    namespace = namespace or namespace_for(root)
    columns = {
        "archive_table": "string",
        "column_name": "string",
        "column_type": "string",
    }

    def create_family_tables(family: Family) -> DataFrame:
        archive = Archive(spark, root, family, namespace)
        rows = [
            (table_name.rpartition(".")[2], *column)
            for table_name in archive.declare_tables(tables.staged(family).loads())
            for column in spark.table(table_name).dtypes
        ]
        return create_small_dataframe(spark, columns, rows)

    return union_across_families(spark, create_family_tables)


def year_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged analog rows by target yearly table and reading year."""
    table_name = ARCHIVE_TABLE.per_row()
    year = F.year("time_normal")
    routed_df = _analog_rows_with_partitions(spark, data_dir).withColumns(
        {"archive_table": table_name, "reading_year": year}
    )
    return _row_counts(routed_df, "archive_table", "reading_year")


def month_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged analog rows by load and target month partition."""
    return _row_counts(
        _analog_rows_with_partitions(spark, data_dir), *LOAD, "part_month"
    )


def hash_distribute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the discrete history hash-partitioned by time and return the rows with their segment."""
    history_df = PlantTables(spark, data_dir).history(DISCRETE)
    table = redistribute(history_df, DISCRETE, output_folder(spark, output))
    return table.read().select("segment", *DISCRETE.archived)


def _raw_staging_area(
    spark: SparkSession, output: str | None, family: Family
) -> StagingArea:
    return StagingArea(spark, output_folder(spark, output), family, family.raw_reading)


def _analog_rows_with_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    merged_df = PlantTables(spark, data_dir).staged(ANALOG).merged()
    return with_partition_columns(validate_readings(merged_df, ANALOG).admitted)


def _row_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias("row_count"))
