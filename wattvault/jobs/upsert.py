"""Upsert late-arriving and corrected readings into the archive by signal and timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from wattvault.functions.times import day_number
from wattvault.model.loads import DAY, TimeWindow
from wattvault.model.schemas import Family
from wattvault.operators.admission import rejection_reason, to_archive_rows
from wattvault.operators.crowding import find_skewed_groups, salted_join
from wattvault.operators.loads import in_loads
from wattvault.operators.merge import StagedReadings, checksum
from wattvault.operators.sizing import PartitionSizing
from wattvault.runtime import materialize, run_concurrently
from wattvault.sources.archive import PARTITION_BY, Archive, with_partition_columns
from wattvault.sources.partitioned import build_partition_filter

UPSERT_KEY = ["num_sign", "time", "mcs", "sub_sys"]


def upsert(
    staged: StagedReadings, archive: Archive, window: TimeWindow | None = None
) -> DataFrame:
    """Upsert the top-ranked staged row for each key, replacing all archived rows with that key.

    Rows are ranked by latest load, then by highest value, flags and code. Only changed partitions
    are rewritten, and rejected rows are added to the existing quarantine. The merged rows are
    read back from the archive and verified by checksum. Returns the resulting archive with this
    run's ``action`` for each row: ``inserted``, ``updated`` or ``kept``.
    """
    family = archive.family
    null_key_reason = when(
        col("num_sign").isNull() | col("mcs").isNull(), "no_identity"
    )
    reason = coalesce(rejection_reason(family, window), null_key_reason)
    validated = staged.readings().withColumn("reason", reason)
    rejected = validated.where(col("reason").isNotNull())
    incoming = to_archive_rows(validated.where(col("reason").isNull()), family)
    archive.recover()
    in_merge = _day_pruning_filter(incoming)
    is_uncommitted = in_loads(archive.half_written())
    versions = incoming.withColumn("staged", lit(True)).unionByName(
        archive.read()
        .where(in_merge)
        .select(*family.archived, lit(False).alias("staged"))
    )
    classified, _ = run_concurrently(
        archive.spark,
        lambda: materialize(
            _assign_actions(versions, family), "judged", compression="zstd"
        ),
        lambda: archive.add_to_quarantine(rejected, staged.loads()),
    )

    action = col("action")
    with_partitions = with_partition_columns(classified)
    changed_partitions = (
        with_partitions.where(action != "kept").select(*PARTITION_BY).distinct()
    )
    partitions = [partition.asDict() for partition in changed_partitions.collect()]
    merged = with_partitions.where(action != "replaced")
    existing = archive.readings.read(partitions)
    uncommitted = existing.where(is_uncommitted).join(
        classified.where(action == "updated"), UPSERT_KEY, "left_anti"
    )
    unchanged = existing.where(~in_merge & ~is_uncommitted).unionByName(uncommitted)
    archive.rewrite(
        merged.where(build_partition_filter(partitions))
        .drop("action")
        .unionByName(unchanged),
        partitions,
    )

    result = archive.read()
    merged = merged.where(~is_uncommitted)
    if checksum(result.where(in_merge), family.archived) != checksum(
        merged, family.archived
    ):
        raise RuntimeError(
            f"{archive.path} does not hold the rows that were merged into it"
        )
    unaffected = result.where(~in_merge).withColumn("action", lit("kept"))
    return merged.unionByName(unaffected).select("action", *family.archived)


def _assign_actions(versions: DataFrame, family: Family) -> DataFrame:
    """Assign an ``action`` to each archived row and to the top-ranked staged row for each key.

    Superseded archive rows are marked ``replaced``.
    """
    order_cols = [
        "load_day",
        *(name for name in family.reading if name not in UPSERT_KEY),
    ]
    columns = ["action", *family.archived]
    sizing = PartitionSizing.measure(versions)
    skewed_keys = find_skewed_groups(versions, UPSERT_KEY)
    if skewed_keys is None:
        return _assign_actions_sorted(versions, order_cols, sizing).select(columns)
    join_condition = [
        col(f"own.{name}").eqNullSafe(col(f"crowded.{name}")) for name in UPSERT_KEY
    ]
    non_skewed, skewed = (
        versions.alias("own").join(skewed_keys.alias("crowded"), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    classified = _assign_actions_sorted(non_skewed, order_cols, sizing).select(columns)
    return classified.union(_assign_actions_skewed(skewed, order_cols).select(columns))


def _assign_actions_sorted(
    versions: DataFrame, order_cols: list[str], sizing: PartitionSizing
) -> DataFrame:
    """Assign actions in a single shuffle, clustering rows by signal for better compression."""
    rank_window = Window.partitionBy(UPSERT_KEY).orderBy(
        *map(desc, ["staged", *order_cols])
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "place": row_number().over(rank_window),
        "contested": F.min("staged").over(full_window)
        != F.max("staged").over(full_window),
    }
    return (
        sizing.spread_in_ranges(versions, *UPSERT_KEY)
        .withColumns(window_cols)
        .where(~col("staged") | (col("place") == 1))
        .withColumn("action", _upsert_action())
    )


def _assign_actions_skewed(versions: DataFrame, order_cols: list[str]) -> DataFrame:
    """Assign actions for skewed keys without shuffling all of a key's rows to a single task."""
    is_staged = col("staged")
    key_summary = versions.groupBy(UPSERT_KEY).agg(
        F.max(struct("staged", *order_cols, "time_normal")).alias("best"),
        (F.min(is_staged) != F.max(is_staged)).alias("contested"),
    )
    upserts = materialize(
        key_summary.select(*UPSERT_KEY, "best.*", "contested").where(is_staged), "best"
    )
    match_flags = upserts.select(*UPSERT_KEY, "contested")
    archived = salted_join(versions.where(~is_staged), match_flags, UPSERT_KEY, "left")
    return upserts.unionByName(archived).withColumn("action", _upsert_action())


def _upsert_action() -> Column:
    """Build the ``action`` column. ``contested`` marks keys with both staged and archived rows."""
    is_matched = col("contested")
    staged_action = when(is_matched, "updated").otherwise("inserted")
    return (
        when(col("staged"), staged_action)
        .when(is_matched, "replaced")
        .otherwise("kept")
    )


def _day_pruning_filter(df: DataFrame) -> Column:
    """Build a filter that limits the merge to the days in ``df`` and prunes most other reads."""
    days = [day for (day,) in df.select(day_number("time")).distinct().collect()]
    if not days:
        return lit(False)
    in_range = col("time").between(min(days) * DAY, (max(days) + 1) * DAY - 1)
    return isnotnull("time") & in_range & day_number("time").isin(days)
