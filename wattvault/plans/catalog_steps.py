"""Queries that expose each step from the catalog to a populated time grid for inspection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from wattvault.functions.codes import code_like
from wattvault.functions.columns import look_up
from wattvault.functions.units import unit_range
from wattvault.model.loads import FIRST_LOAD_DAY, Load
from wattvault.model.schemas import CODE, LOAD
from wattvault.model.subsystems import FAST_ANALOG, SUBSYSTEMS, Subsystem
from wattvault.operators.catalog import (
    has_parameter,
    in_subsystem,
    with_signal_key,
    validate_signals,
    select_signals,
)
from wattvault.operators.grid import (
    expand_over_grid,
    generation_tasks,
    stand_in_value,
    with_constants,
)
from wattvault.operators.loads import with_load
from wattvault.plans.common import SEED
from wattvault.runtime import map_concurrently, union_all
from wattvault.sources.tables import PlantTables


def filter_code_like(
    spark: SparkSession, data_dir: str, pattern: str = FAST_ANALOG.code_pattern
) -> DataFrame:
    """List the catalog links whose code matches a LIKE pattern, ignoring ASCII case."""
    return _read_catalog_links(spark, data_dir).where(code_like(pattern))


def filter_param_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog links that have a parameter."""
    return _read_catalog_links(spark, data_dir).where(has_parameter())


def filter_subsystem(
    spark: SparkSession, data_dir: str, sub_sys: int = FAST_ANALOG.id
) -> DataFrame:
    """List the catalog links of one subsystem."""
    return _read_catalog_links(spark, data_dir).where(in_subsystem(sub_sys))


def rename_signal_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog links with the join key used by readings."""
    return with_signal_key(_read_catalog_links(spark, data_dir))


def unit_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unit's value range to each catalog link, falling back to the default range."""
    return _read_catalog_links(spark, data_dir).withColumns(unit_range())


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each subsystem's constant columns to its staged signals. Undefined constants are null."""
    signal_dfs = (
        with_constants(_staged_signals(spark, data_dir, subsystem), subsystem)
        for subsystem in SUBSYSTEMS.values()
    )
    return union_all(signal_dfs, fill_missing=True).drop("dimension")


def grid_cross_signals(
    spark: SparkSession, data_dir: str, day: date = FIRST_LOAD_DAY
) -> DataFrame:
    """Expand each staged signal to one row per tick of its subsystem's daily grid."""

    def build_grid(subsystem: Subsystem) -> DataFrame:
        signals_df = with_load(
            _staged_signals(spark, data_dir, subsystem), Load(subsystem.id, day)
        )
        num_tasks = generation_tasks(spark, signals_df.count() * subsystem.ticks)
        return expand_over_grid(signals_df, subsystem, num_tasks)

    return union_all(map_concurrently(spark, build_grid, SUBSYSTEMS.values())).select(
        *LOAD, col("time_page").cast("int").alias("time"), "num_sign", CODE, "dimension"
    )


def ranged_value_fill(
    spark: SparkSession, data_dir: str, day: date = FIRST_LOAD_DAY, seed: int = SEED
) -> DataFrame:
    """Fill every grid with seeded synthetic values and include the bounds they are drawn from.

    Analog signals use their unit's range. Discrete signals use their subsystem's state code.
    """
    codes = {
        sub_sys: subsystem.constants.get("data")
        for sub_sys, subsystem in SUBSYSTEMS.items()
    }
    bounds = {
        name: coalesce(look_up("sub_sys", codes), bound)
        for name, bound in unit_range().items()
    }
    grid_df = grid_cross_signals(spark, data_dir, day).withColumns(bounds)
    return grid_df.withColumn("data", stand_in_value(seed))


def _read_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return PlantTables(spark, data_dir).catalog().drop("signal_name")


def _staged_signals(
    spark: SparkSession, data_dir: str, subsystem: Subsystem
) -> DataFrame:
    catalog_df = PlantTables(spark, data_dir).catalog()
    return validate_signals(
        select_signals(catalog_df, subsystem.id, subsystem.code_pattern)
    ).admitted
