"""Enforce data retention by moving expired rows to a cold archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from wattvault.model.schemas import LOAD
from wattvault.operators.crowding import find_skewed_groups
from wattvault.operators.loads import collect_loads
from wattvault.operators.sizing import PartitionSizing
from wattvault.sources.archive import Archive
from wattvault.sources.intermediate import intermediate
from wattvault.sources.partitioned import get_load_partitions


def expire(archive: Archive, cold: Archive, cutoff: int) -> DataFrame:
    """Move rows with ``time`` before ``cutoff`` to ``cold`` unchanged, preserving duplicates.

    Rows are deleted only after they are verified in the cold archive. Only missing copies are
    appended, so restarts and re-archived loads do not introduce duplicates. Only loads with
    expired rows are rewritten, and partitions left empty are dropped.

    Returns every load in either archive with its row count in each and an ``action`` of
    ``untouched``, ``trimmed`` or ``expired``.
    """
    if archive.family is not cold.family or archive.location == cold.location:
        raise ValueError("the cold archive must be another archive of the same family")
    archive.recover()
    cold.recover()
    is_expired = col("time") < cutoff
    if loads := collect_loads(archive.read().where(is_expired)):
        affected_rows = archive.read(loads)
        expired = affected_rows.where(is_expired)
        if cold.readings.partitions(get_load_partitions(loads)):
            with intermediate(
                _except_stored(expired, cold.read(loads)), "unmoved"
            ) as new_rows:
                cold.append(new_rows)
        else:
            cold.append(expired)
        if not _except_stored(expired, cold.read(loads)).isEmpty():
            raise RuntimeError(
                f"{cold.path} lacks expired rows; {archive.path} is left as it was"
            )
        cold.declare_tables(loads)
        archive.rewrite(affected_rows.where(~is_expired), get_load_partitions(loads))
    return _summarise_retention(archive, cold)


def _except_stored(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``source EXCEPT ALL stored``.

    ``data`` is cast to string to distinguish -0.0 from 0.0.
    """
    data_str = col("data").cast("string")
    columns = source.columns
    reading_key = ["num_sign", "time", "mcs"]
    signed_counts = source.withColumns(
        {"data": data_str, "_copies": lit(1)}
    ).unionByName(stored.withColumns({"data": data_str, "_copies": lit(-1)}))

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(columns).agg(F.sum("_copies").alias("_copies"))

    # Pre-aggregating before the shuffle holds a whole input split in memory, so it is only
    # worthwhile for heavily duplicated rows.
    sizing = PartitionSizing.measure(signed_counts)
    if sizing.tasks and find_skewed_groups(signed_counts, reading_key) is not None:
        signed_counts = sum_counts(signed_counts)
    missing = sum_counts(sizing.spread(signed_counts, *columns)).where(
        col("_copies") > 0
    )
    return missing.withColumn("_copies", explode(sequence(lit(1), "_copies"))).select(
        columns
    )


def _summarise_retention(archive: Archive, cold: Archive) -> DataFrame:
    archive_aggs = count("*").alias("rows_kept"), F.min("time").alias("first_kept_time")
    cold_aggs = count("*").alias("rows_moved"), F.max("time").alias("last_moved_time")
    action = (
        when(col("rows_moved") == 0, "untouched")
        .when(col("rows_kept") == 0, "expired")
        .otherwise("trimmed")
    )
    metric_cols = ["rows_kept", "rows_moved", "first_kept_time", "last_moved_time"]
    return (
        archive.read()
        .groupBy(*LOAD)
        .agg(*archive_aggs)
        .join(cold.read().groupBy(*LOAD).agg(*cold_aggs), list(LOAD), "full")
        .fillna(0, metric_cols[:2])
        .select(*LOAD, action.alias("action"), *metric_cols)
    )
