import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    run_log,
    staged,
    stopped_at,
    values,
)
from wattvault.model.loads import Load
from wattvault.model.schemas import ANALOG
from wattvault.sources.archive import Archive
from wattvault.sources.files import Folder
from wattvault.sources.ledger import LoadLedger, LoadState


@pytest.fixture
def archive(spark, root):
    return Archive(spark, root, ANALOG)


def crash_before_completion():
    return stopped_at(LoadLedger, "mark", lambda *args: LoadState.COMPLETE in args)


def test_ledger_keeps_latest_state_when_clock_moves_backwards(spark, root):
    ledger = LoadLedger(spark, root)
    loads = {Load(10, DAY_1)}
    for state in [LoadState.WRITING, LoadState.COMPLETE] * 5:
        ledger.mark(loads, state)
    with patch("time.time_ns", return_value=0), patch("time.time", return_value=0):
        ledger.mark(loads, LoadState.WRITING)
    assert (ledger.loads(LoadState.WRITING), ledger.loads(LoadState.COMPLETE)) == (
        loads,
        set(),
    )


def test_ledger_lists_files_only_for_requested_loads(spark, root):
    ledger = LoadLedger(spark, root)
    old_load = Load(10, DAY_1)
    new_load = Load(-3, DAY_2)
    ledger.mark([old_load, new_load, new_load], LoadState.WRITING)
    with patch.object(
        Folder, "matches", autospec=True, side_effect=Folder.matches
    ) as matches_spy:
        ledger.mark([new_load], LoadState.COMPLETE)
        assert ledger.loads(
            LoadState.COMPLETE, LoadState.WRITING, among=[new_load, Load(80, DAY_2)]
        ) == {new_load}
        assert ledger.loads(LoadState.COMPLETE, among=[]) == set()
    assert matches_spy.called and all(
        str(DAY_2) in call.args[1] for call in matches_spy.call_args_list
    )
    assert (ledger.loads(LoadState.WRITING), ledger.loads(LoadState.COMPLETE)) == (
        {old_load},
        {new_load},
    )
