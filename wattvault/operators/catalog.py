"""Query the catalog for signals, their units and their parameters."""

from collections.abc import Callable, Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wattvault.functions.codes import code_like, is_overlong, may_be_like, trim_code
from wattvault.functions.units import unit_range
from wattvault.model.schemas import ANALOG, CODE
from wattvault.model.subsystems import Subsystem, subsystem_ids
from wattvault.model.units import UNIT_SYMBOLS
from wattvault.operators.admission import ValidationResult

_SELECTED_COLUMNS = ("sub_sys", "num_sign", CODE, "dimension")


def in_subsystem(sub_sys: int) -> Column:
    """Return whether a row belongs to the subsystem."""
    return col("sub_sys") == sub_sys


def has_parameter() -> Column:
    """Return whether a catalog row has a non-null parameter. An empty string counts."""
    return col("kks_id_param").isNotNull()


def with_signal_key(catalog: DataFrame) -> DataFrame:
    """Rename ``signal_indx`` to ``num_sign``, the signal key used by readings."""
    return catalog.withColumnRenamed("signal_indx", "num_sign")


def select_signals(
    catalog: DataFrame, sub_sys: int, code_pattern: str, *, case_sensitive: bool = False
) -> DataFrame:
    """Return a subsystem's catalog rows with a parameter and a matching code, keeping duplicates.

    The arguments are passed as filter literals, never interpolated into SQL, so they are safe to
    use against a catalog in a database.
    """
    matches = may_be_like(code_pattern) & code_like(
        code_pattern, case_sensitive=case_sensitive
    )
    selected_df = catalog.where(in_subsystem(sub_sys) & has_parameter() & matches)
    return with_signal_key(selected_df).select(*_SELECTED_COLUMNS)


def select_for_subsystems(
    catalog: DataFrame, subsystems: Collection[Subsystem]
) -> DataFrame:
    """Apply the ``select_signals`` filter for several subsystems in a single catalog scan."""

    def matches_any(matcher: Callable[[str], Column]) -> Column:
        predicates = (
            in_subsystem(sub.id) & matcher(sub.code_pattern) for sub in subsystems
        )
        return reduce(or_, predicates, lit(False))

    selected_df = catalog.where(
        has_parameter() & matches_any(may_be_like) & matches_any(code_like)
    )
    return with_signal_key(selected_df).select(*_SELECTED_COLUMNS)


def validate_signals(signals: DataFrame) -> ValidationResult:
    """Reject signals with a null index or an overlong code, recording the ``reason``."""
    reason = when(col("num_sign").isNull(), "no_index").when(is_overlong(), "long_code")
    return ValidationResult(
        signals.where(reason.isNull()).withColumn(CODE, trim_code()),
        signals.withColumn("reason", reason).where(col("reason").isNotNull()),
    )


def with_value_range(signals: DataFrame) -> DataFrame:
    """Add ``low`` and ``high``, the range of an analog signal's unit; null for other signals."""
    is_analog = col("sub_sys").isin(subsystem_ids(ANALOG))
    return signals.withColumns(
        {name: when(is_analog, bound) for name, bound in unit_range().items()}
    )


def signal_units(catalog: DataFrame) -> DataFrame:
    """Return the ``dimension`` of each signal that has exactly one distinct non-null value."""
    return (
        with_signal_key(catalog)
        .dropna(subset=["num_sign", "dimension"])
        .groupBy("num_sign")
        .agg(F.min("dimension").alias("dimension"), F.max("dimension").alias("rival"))
        .where(col("dimension") == col("rival"))
        .drop("rival")
    )


def known_units(catalog: DataFrame) -> DataFrame:
    """Return ``signal_units`` filtered to the known electrical units."""
    return signal_units(catalog).where(col("dimension").isin(*UNIT_SYMBOLS))


def parameter_members(catalog: DataFrame) -> DataFrame:
    """Return the distinct (parameter, signal) pairs, excluding nulls and empty parameters."""
    pairs = with_signal_key(catalog).select("kks_id_param", "num_sign")
    return pairs.where(
        col("num_sign").isNotNull() & (col("kks_id_param") != "")
    ).distinct()
