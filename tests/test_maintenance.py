from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    MIDNIGHT,
    NOVEMBER,
    data_files,
    make_df,
    history,
    staged,
    stopped_at,
    utc_datetime,
    values,
)
from tests.comparison import assert_same_rows
from wattvault.jobs import redistribution
from wattvault.jobs.cleanup import clean_up_staging, unarchived_quarantine
from wattvault.jobs.compaction import compact
from wattvault.jobs.repairs import deduplicate, repair_wall_clock
from wattvault.jobs.retention import expire
from wattvault.jobs.upsert import upsert
from wattvault.model.loads import HOUR, Load
from wattvault.model.schemas import ANALOG, CODE
from wattvault.plans.maintenance import archive_redistribute
from wattvault.sources import rewriting
from wattvault.sources.archive import Archive
from wattvault.sources.partitioned import PartitionedTable
from wattvault.sources.staging import StagingCopy


def make_archive(spark, root, rows):
    """Archive ``rows`` plus a valid row in another load; return the archive and that load's files."""
    archive = Archive(spark, root, ANALOG)
    archive.append(
        make_df(spark, ANALOG.archived, [*rows, {"load_day": DAY_3, "num_sign": 9}])
    )
    return archive, data_files(root, f"load_day={DAY_3}")


def crash_mid_overwrite():
    """Simulate a worst-case overwrite failure: old files are deleted, new ones not yet written."""

    def clear_readings_partitions(table, _df, scope):
        if table.path.endswith("readings"):
            table.clear(scope)
        return table.path.endswith("readings")

    return stopped_at(PartitionedTable, "replace", clear_readings_partitions)


def test_deduplicate_keeps_earliest_timestamp_and_skips_clean_loads(spark, root):
    rows = [
        {},
        {CODE: "00EN6  "},
        {"time_normal": utc_datetime(MIDNIGHT + HOUR)},
        {"mcs": 1},
    ]
    archive, untouched_files = make_archive(spark, root, rows)

    assert_same_rows(deduplicate(archive), [(10, DAY_1, 4, 2, 3), (10, DAY_3, 1, 1, 1)])
    assert values(archive.read(), "time_normal") == [utc_datetime(MIDNIGHT)] * 3
    assert values(deduplicate(archive), "max_copies") == [1, 1]
    assert untouched_files <= data_files(root)
    assert not list(Path(f"{archive.readings.path}_rewrites").iterdir())


def test_interrupted_rewrite_causes_no_data_loss(spark, root):
    archive, _ = make_archive(spark, root, [{}, {}, {"mcs": 1}])
    with crash_mid_overwrite():
        deduplicate(archive)
    assert archive.loads() == {Load(10, DAY_1), Load(10, DAY_3)}
    assert values(archive.read(), "mcs") == [0, 0, 1]
    deduplicate(archive)
    assert values(archive.read(), "mcs") == [0, 0, 1]


def test_repair_moves_rows_to_correct_month_partition(spark, root):
    shifted_row = {
        "time": NOVEMBER - 1,
        "time_normal": utc_datetime(NOVEMBER - 1 + 3 * HOUR),
    }
    archive, untouched_files = make_archive(spark, root, [shifted_row, shifted_row, {}])
    report_df = repair_wall_clock(archive)

    assert_same_rows(
        report_df.select("offset_seconds", "month_changes"), [(3 * HOUR, True)] * 2
    )
    assert (
        values(archive.read(), "time_normal")
        == [utc_datetime(MIDNIGHT)] * 2 + [utc_datetime(NOVEMBER - 1)] * 2
    )
    assert not data_files(
        root, "part_month=2025-11-01"
    ) and untouched_files <= data_files(root)
    assert repair_wall_clock(archive).isEmpty()


def test_upsert_moves_corrected_reading_to_new_load(spark, root):
    archive, untouched_files = make_archive(spark, root, [{}, {"data": 5.0}])
    updates = [{"load_day": DAY_2, "data": 1.0}, {"data": 9.0}]
    corrections = staged(
        spark, [*updates, {"load_day": DAY_2, "mcs": 7}, {"mcs": None}]
    )
    result_df = upsert(corrections, archive).select("action", "load_day", "data")

    expected = [("updated", DAY_2, 1.0), ("inserted", DAY_2, 0.0), ("kept", DAY_3, 0.0)]
    assert_same_rows(result_df, expected)
    assert values(archive.quarantine.read(), "reason") == ["no_identity"]
    assert untouched_files <= data_files(root)

    rows_before = archive.read().collect()
    with crash_mid_overwrite():
        upsert(corrections, archive)
    upsert(corrections, archive)
    assert_same_rows(archive.read(), rows_before)


def make_fragmented_archive(spark, root):
    archive, untouched_files = make_archive(spark, root, [{}])
    for row in ({}, {"data": None}, {"time": MIDNIGHT + 9 * HOUR, CODE: "padded  "}):
        archive.append(make_df(spark, ANALOG.archived, [row]))
    return archive, untouched_files


def test_compaction_is_idempotent_and_preserves_rows(spark, root, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    archive, untouched_files = make_fragmented_archive(spark, root)
    rows_before = archive.read().collect()
    file_counts_df = compact(archive).select("load_day", "files_before", "files_after")

    assert_same_rows(file_counts_df, [(DAY_1, 4, 1), (DAY_3, 1, 1)])
    assert_same_rows(archive.read(), rows_before)
    files = data_files(root)
    compact(archive, [Load(10, DAY_1), Load(80, DAY_1)])
    assert data_files(root) == files and len(files - untouched_files) == 1


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, root):
    archive, _ = make_fragmented_archive(spark, root)
    rows_before = archive.read().collect()
    with crash_mid_overwrite():
        compact(archive)
    assert_same_rows(archive.read(), rows_before)
    assert values(compact(archive), "files_after") == [1, 1]
    assert_same_rows(archive.read(), rows_before)


def test_compaction_keeps_original_files_when_verification_fails(spark, root):
    archive, _ = make_fragmented_archive(spark, root)
    files = data_files(archive.readings.path)
    with (
        patch.object(rewriting, "conform", lambda df, _: df.distinct()),
        pytest.raises(RuntimeError, match="not saved intact"),
    ):
        compact(archive)
    archive.recover()
    assert data_files(archive.readings.path) == files


def test_expire_moves_old_rows_exactly_once_despite_failures(spark, root):
    expired_rows = [{"time": MIDNIGHT - 9, "data": -0.0}] * 2 + [
        {"time": MIDNIGHT - 1, "load_day": DAY_2}
    ]
    archive, untouched_files = make_archive(
        spark, root, [*expired_rows, {"time": MIDNIGHT - 1, "data": -0.0}, {}]
    )
    cold_archive = Archive(spark, f"{root}_cold", ANALOG)
    rows_before = archive.read().collect()
    expire(archive, cold_archive, MIDNIGHT - 5)
    with stopped_at(Archive, "rewrite", lambda *_: True):
        expire(archive, cold_archive, MIDNIGHT)
    with crash_mid_overwrite():
        expire(archive, cold_archive, MIDNIGHT)

    assert_same_rows(
        expire(archive, cold_archive, MIDNIGHT).drop("sub_sys"),
        [
            (DAY_1, "trimmed", 1, 3, MIDNIGHT, MIDNIGHT - 1),
            (DAY_2, "expired", 0, 1, None, MIDNIGHT - 1),
            (DAY_3, "untouched", 1, 0, MIDNIGHT, None),
        ],
    )
    assert_same_rows(archive.read().union(cold_archive.read()), rows_before)
    assert cold_archive.read().where("CAST(data AS STRING) = '-0.0'").count() == 3
    assert untouched_files <= data_files(root) and not list(
        Path(root).rglob(f"load_day={DAY_2}")
    )
    with pytest.raises(ValueError, match="another archive"):
        expire(archive, Archive(spark, f"file://{root}", ANALOG), MIDNIGHT)


def test_redistribution_avoids_skew_with_evenly_spaced_timestamps(spark, root):
    df = history(spark, [(1, MIDNIGHT + 150 * tick, 0, 1.0) for tick in range(1000)])
    sizes = Counter(
        values(redistribution.redistribute(df, ANALOG, root).read(), "segment")
    )
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) <= 1000 / 8


def test_redistribution_raises_on_missing_row(spark, root):
    source_df = history(spark, [(1, MIDNIGHT, 0, 1.0)] * 2)
    with_segment = redistribution.with_segment
    with (
        patch.object(
            redistribution, "with_segment", lambda df, n: with_segment(df, n).distinct()
        ),
        pytest.raises(RuntimeError, match="differs from its source"),
    ):
        redistribution.redistribute(source_df, ANALOG, root)


def test_cleanup_drops_verified_loads_and_quarantines_rejected_rows(spark):
    rows = [{}, {"time": None}, {"load_day": DAY_2}, {"load_day": DAY_3, "time": None}]
    area = StagingCopy(staged(spark, rows, rows))
    untouched_files = data_files(area.path, f"load_day={DAY_2}") | data_files(
        area.path, f"load_day={DAY_3}"
    )
    archived_df = make_df(
        spark, ANALOG.archived, [{}, {}, {"load_day": DAY_2, "mcs": 1}]
    )

    assert_same_rows(
        clean_up_staging(area, archived_df),
        [(10, DAY_1, 1, 0, True), (10, DAY_2, 1, 1, False), (10, DAY_3, 0, 0, False)],
    )
    area.withdraw([Load(10, DAY_1)])
    assert values(clean_up_staging(area, archived_df), "load_day") == [DAY_2, DAY_3]
    assert (
        data_files(area.events.path) | data_files(area.states.path) == untouched_files
    )
    assert values(unarchived_quarantine(area).read(), "reason") == ["no_time"]
