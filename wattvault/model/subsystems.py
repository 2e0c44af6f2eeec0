"""Configuration for the plant's archived subsystems, which all share the same staging job."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto

from wattvault.model.loads import DAY, HOUR
from wattvault.model.schemas import ANALOG, DISCRETE, Family

PAGE_SECONDS = 5
STATE_STRIDE = 5


class RecordingMode(Enum):
    """Which table a subsystem records, and how its other tables are derived from it."""

    EVENTS = auto()
    """Record events; those on a page boundary are also written as state rows."""
    STRIDED_EVENTS = auto()
    """Record events; every fifth by position is also written as a state row."""
    SNAPSHOTS = auto()
    """Record state only; the event table stays empty and another subsystem supplies the pages."""
    POLLS = auto()
    """Poll state some time after each page starts; every poll is also written as an event."""


@dataclass(frozen=True, eq=False)
class Subsystem:
    """Signal selection and sampling settings for one subsystem.

    Attributes:
        id: The ``sub_sys`` of its catalog rows and loads.
        family: The schema family of its tables.
        code_pattern: A LIKE pattern that selects the signal codes to stage.
        step: The sampling interval in seconds.
        recording: Which table it records.
        constants: The constant field values of its synthetic readings.
        page_index_of: The subsystems whose page index its staging job writes.
    """

    id: int
    family: Family
    code_pattern: str
    step: int
    recording: RecordingMode
    constants: Mapping[str, int]
    page_index_of: tuple[int, ...]

    @property
    def ticks(self) -> int:
        """The number of sampling ticks in a day."""
        return len(range(0, DAY, self.step))


FAST_ANALOG = Subsystem(
    id=10,
    family=ANALOG,
    code_pattern="%EN6%",
    step=5,
    recording=RecordingMode.EVENTS,
    constants={"mcs": 476000, "bzone": 0, "isevnt": 1, "bstate": 1, "bsrc": 0},
    page_index_of=(10, 80),
)
SLOW_ANALOG = Subsystem(
    id=80,
    family=ANALOG,
    code_pattern="%",
    step=150,
    recording=RecordingMode.SNAPSHOTS,
    constants={"mcs": 325000, "bzone": 0, "isevnt": 1, "bstate": 2, "bsrc": 0},
    page_index_of=(),
)
SELECTED_DISCRETE = Subsystem(
    id=16,
    family=DISCRETE,
    code_pattern="%EN6%",
    step=HOUR,
    recording=RecordingMode.POLLS,
    constants={"mcs": 476000, "data": 2, "pr": 2, "bstate": 1, "bsrc": 0},
    page_index_of=(16,),
)
GENERAL_DISCRETE = Subsystem(
    id=85,
    family=DISCRETE,
    code_pattern="%",
    step=HOUR,
    recording=RecordingMode.POLLS,
    constants={"mcs": 0, "data": 1, "pr": 0, "bstate": 1, "bsrc": 2},
    page_index_of=(85,),
)

SUBSYSTEMS = {
    subsystem.id: subsystem
    for subsystem in (FAST_ANALOG, SELECTED_DISCRETE, SLOW_ANALOG, GENERAL_DISCRETE)
}

ONE_HERTZ_ANALOG = replace(
    FAST_ANALOG,
    step=1,
    recording=RecordingMode.STRIDED_EVENTS,
    page_index_of=(FAST_ANALOG.id,),
)
"""The fast analog subsystem at 1 Hz; an alternative configuration, not a fifth subsystem."""


def subsystem_ids(family: Family) -> list[int]:
    """Return the ids of the archived subsystems in ``family``."""
    return [
        subsystem.id for subsystem in SUBSYSTEMS.values() if subsystem.family is family
    ]
