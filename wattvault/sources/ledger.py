"""State markers that distinguish completed loads from partial writes left by interrupted jobs."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from enum import StrEnum, auto
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from wattvault.model.loads import Load
from wattvault.sources.files import Folder


class LoadState(StrEnum):
    """The lifecycle state of a load."""

    WRITING = auto()
    """A job has started writing the load and has not finished."""
    COMPLETE = auto()
    """All of the load's tables have been written."""
    WITHDRAWN = auto()
    """The load was completed and consumed, and should not be processed again."""


class _StateMarker(NamedTuple):
    load: Load
    number: int
    state: LoadState

    @classmethod
    def parse(cls, marker_path: str) -> Self:
        sub_sys, day, marker_name = marker_path.split("/")
        sequence_number, state = marker_name.split("_")
        return cls(
            Load(int(sub_sys), date.fromisoformat(day)),
            int(sequence_number),
            LoadState(state),
        )

    def __str__(self) -> str:
        return f"{self.load}/{self.number}_{self.state}"


class LoadLedger:
    """An append-only log of state markers. A load's latest marker determines its state.

    A marker is an empty directory such as ``10/2025-10-17/2_complete``, so reading or writing one
    needs no Spark job, and the cost of looking up specific loads does not grow with the total
    number of loads. Markers are ordered by a per-load sequence number rather than by clock time.
    Jobs may write different loads concurrently, but each load must have one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @contextmanager
    def writing(self, loads: Collection[Load]) -> Iterator[None]:
        """Mark ``loads`` as ``WRITING`` on entry and as ``COMPLETE`` only if the block succeeds."""
        self.mark(loads, LoadState.WRITING)
        yield
        self.mark(loads, LoadState.COMPLETE)

    def mark(self, loads: Collection[Load], state: LoadState) -> None:
        """Record ``state`` for each of ``loads``."""
        sequence_numbers = {
            marker.load: marker.number for marker in self._latest(loads)
        }
        for load in loads:
            self._folder.create(
                str(_StateMarker(load, sequence_numbers.get(load, 0) + 1, state))
            )

    def loads(
        self, *states: LoadState, among: Collection[Load] | None = None
    ) -> set[Load]:
        """Return the loads in any of ``states``. If ``among`` is given, check only those loads."""
        return {marker.load for marker in self._latest(among) if marker.state in states}

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self._spark, self._path)

    def _latest(self, loads: Collection[Load] | None) -> Collection[_StateMarker]:
        folders = ["*/*"] if loads is None else map(str, loads)
        marker_paths = (
            path for folder in folders for path in self._folder.matches(f"{folder}/*")
        )
        return {
            marker.load: marker
            for marker in sorted(map(_StateMarker.parse, marker_paths))
        }.values()
