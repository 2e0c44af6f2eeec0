"""Reports on catalog data quality and on mismatches between the catalog and the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from wattvault.functions.codes import ascii_upper, is_overlong, trim_code
from wattvault.model.schemas import ANALOG, CODE
from wattvault.model.subsystems import SUBSYSTEMS, subsystem_ids
from wattvault.model.units import UNIT_SYMBOLS
from wattvault.operators.catalog import has_parameter, with_signal_key
from wattvault.operators.crowding import salted_join
from wattvault.runtime import materialize


def audit(catalog_df: DataFrame) -> DataFrame:
    """Return one row per signal and issue that causes staging to skip, duplicate or misread it."""
    signal_index = col("signal_indx")
    unit = col("dimension")
    normalized_df = catalog_df.drop("signal_name").withColumn(
        "folded_code", ascii_upper(trim_code())
    )
    shared_codes_df = (
        normalized_df.where(col("folded_code") != "")
        .groupBy("folded_code")
        .agg((F.min(signal_index) < F.max(signal_index)).alias("is_shared"))
        .where("is_shared")
    )
    has_unknown_unit = unit.isNull() | ~unit.isin(*UNIT_SYMBOLS)
    checks = {
        "repeated": count("*") > 1,
        "no_code": bool_or(col(CODE).isNull() | (trim_code() == "")),
        "long_code": bool_or(is_overlong()),
        "shared_code": bool_or("is_shared"),
        "no_param": bool_or(~has_parameter()),
        "unit_conflict": F.min(unit) != F.max(unit),
        "default_unit": bool_or(
            col("sub_sys").isin(subsystem_ids(ANALOG)) & has_unknown_unit
        ),
    }
    failed_checks = array(*(when(check, issue) for issue, check in checks.items()))
    issues = when(signal_index.isNull(), lit(["no_index"])).otherwise(failed_checks)
    return (
        salted_join(normalized_df, shared_codes_df, ["folded_code"], "left")
        .groupBy(signal_index)
        .agg(issues.alias("issues"), count("*").alias("catalog_rows"))
        .select(
            signal_index,
            explode(array_compact("issues")).alias("issue"),
            "catalog_rows",
        )
    )


def coverage(catalog_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Classify signals per subsystem as ``reporting``, ``silent``, ``misfiled`` or ``unknown``."""
    signal_keys = ["sub_sys", "num_sign"]
    entries_df = with_signal_key(catalog_df).dropna(subset=["num_sign"])
    subsystem_signals_df = (
        entries_df.select(*signal_keys, lit(True).alias("listed")).dropna().distinct()
    )
    known_signals_df = entries_df.select(
        "num_sign", lit(True).alias("known")
    ).distinct()
    archive_stats_df = (
        history_df.dropna(subset=signal_keys)
        .groupBy(signal_keys)
        .agg(count("*").alias("row_count"), F.max("time").alias("last_time"))
    )
    has_readings = col("row_count").isNotNull()
    status = (
        when(~has_readings, "silent")
        .when(col("listed"), "reporting")
        .when(col("known"), "misfiled")
        .otherwise("unknown")
    )
    return (
        archive_stats_df.join(subsystem_signals_df, signal_keys, "full")
        .where(has_readings | col("sub_sys").isin(*SUBSYSTEMS))
        .join(known_signals_df, "num_sign", "left")
        .select(*signal_keys, status.alias("status"), "row_count", "last_time")
        .fillna(0, ["row_count"])
    )


def code_history(catalog_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each signal's archived codes, flagging the latest one and those in the catalog."""
    join_keys = ["num_sign", CODE]
    code_ranges_df = (
        history_df.dropna(subset=join_keys)
        .groupBy("num_sign", trim_code().alias(CODE))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("row_count"),
        )
    )
    codes_df = materialize(code_ranges_df, "codes")
    latest_code = F.max(struct("last_time", CODE))[CODE]
    latest_codes_df = codes_df.groupBy("num_sign").agg(latest_code.alias(CODE))
    catalog_codes_df = (
        with_signal_key(catalog_df)
        .select("num_sign", trim_code().alias(CODE))
        .distinct()
    )
    return (
        codes_df.join(
            latest_codes_df.withColumn("is_latest", lit(True)), join_keys, "left"
        )
        .join(catalog_codes_df.withColumn("in_catalog", lit(True)), join_keys, "left")
        .fillna(False, ["is_latest", "in_catalog"])
    )
