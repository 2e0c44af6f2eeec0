from pathlib import Path
from unittest.mock import Mock

import pytest

from wattvault.runtime import materialize, run_concurrently, scratch_root
from wattvault.sources.intermediate import intermediate


def session_without_scratch(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_materialize_truncates_lineage_using_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(session_without_scratch("yarn"))


def test_intermediate_table_is_deleted_on_context_exit(spark):
    scratch_dir = Path(scratch_root(spark))
    paths_before = set(scratch_dir.iterdir())
    with intermediate(spark.range(3), "numbers") as df:
        assert df.count() == 3 and len(set(scratch_dir.iterdir()) - paths_before) == 1
    assert set(scratch_dir.iterdir()) == paths_before


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
