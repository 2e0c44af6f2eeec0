"""Mine sequential patterns from the events of related switches and detect deviations from them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    max_by,
    size,
    struct,
    when,
)

from wattvault.functions.times import floor_to, seconds_between
from wattvault.model.loads import HOUR
from wattvault.operators.as_of import join_as_of
from wattvault.operators.catalog import parameter_members
from wattvault.operators.crowding import salted_join
from wattvault.operators.peers import PARAMETER
from wattvault.operators.readings import READING
from wattvault.operators.sequences import state_changes, with_neighbours
from wattvault.operators.slices import slice_timeline, sliced_readings
from wattvault.runtime import materialize, union_all
from wattvault.sources.intermediate import MaterializeFn, workspace

_FIRST_STEP_KEY = [PARAMETER, "num_sign", "new_state"]
_OCCURRENCE_KEY = [*_FIRST_STEP_KEY, "time", "mcs"]
_SORT_COLUMNS = ["time", "mcs", "num_sign", "data"]
_MAX_MCS = 2**63 - 1


class PatternMiningResult(NamedTuple):
    """Result of ``find_patterns``.

    Attributes:
        patterns: One row per ``pattern`` of two or more ``<signal>=<state>`` steps. Includes the
            number of first-step occurrences that completed it (``support``), the fraction that did
            (``confidence``), their mean duration (``mean_seconds``) and whether it meets the
            confidence threshold (``is_habit``).
        checked: Each event that starts a pattern, compared with its longest high-confidence
            pattern or, failing that, its most frequent successor. ``observed`` is the matched
            prefix and ``instead`` is the event that followed an incomplete match. ``verdict`` is
            ``follows`` for a full match, ``departs`` for a deviation from a high-confidence
            pattern, and ``varies`` otherwise.
    """

    patterns: DataFrame
    checked: DataFrame


def find_patterns(
    history: DataFrame,
    catalog: DataFrame,
    *,
    max_pause: int = HOUR,
    min_support: int = 3,
    min_confidence: float = 0.5,
) -> PatternMiningResult:
    """Grow a pattern from each distinct first step, one step at a time, while it has support.

    Each iteration picks the high-confidence extension with the shortest mean duration, falling
    back to the most frequent one. Pattern length is unbounded, but steps cannot repeat, and
    consecutive steps must come from different signals to exclude chatter.

    Args:
        max_pause: Maximum gap in seconds between two steps, regardless of intervening events.
        min_support: Minimum number of occurrences of a pattern.
        min_confidence: Threshold for a pattern to count as high-confidence (``is_habit``).
    """
    with workspace(history.sparkSession, "patterns") as persist:
        successors = persist(_find_successors(history, catalog, max_pause, persist))
        frontier = successors.select(
            PARAMETER,
            "at.num_sign",
            col("at.data").alias("new_state"),
            "at.time",
            "at.mcs",
            array(_format_step(col("at"))).alias("pattern"),
            "at",
        )
        start_counts = persist(
            frontier.groupBy(_FIRST_STEP_KEY).agg(count("*").alias("openings"))
        )
        level_patterns, level_matches = [], []
        while not level_patterns or not level_patterns[-1].isEmpty():
            matches = persist(salted_join(frontier, successors, [PARAMETER, "at"]))
            candidates = _extend_patterns(matches)
            best = persist(
                _select_best_steps(
                    candidates, start_counts, min_support, min_confidence
                )
            )
            selected = salted_join(
                candidates, best, [*_FIRST_STEP_KEY, "pattern"], "left_semi"
            )
            frontier = _tile_endpoints(selected, max_pause)
            level_patterns.append(best)
            level_matches.append(matches)
        patterns = materialize(union_all(level_patterns), "patterns")
        return PatternMiningResult(
            patterns,
            materialize(
                _check_occurrences(union_all(level_matches), patterns), "checked"
            ),
        )


def _find_successors(
    history: DataFrame, catalog: DataFrame, max_pause: int, persist: MaterializeFn
) -> DataFrame:
    """Return the candidate successors of each event (``at``), for each of its parameters.

    ``then`` is the immediately following step, if it occurs within ``max_pause``.
    """
    changes = persist(state_changes(sliced_readings(history)).select(*READING))
    events = salted_join(changes, parameter_members(catalog), ["num_sign"])
    event = struct(*_SORT_COLUMNS)
    with_next = with_neighbours(
        slice_timeline(events, PARAMETER),
        event,
        {"next": 1},
        key=PARAMETER,
        order=_SORT_COLUMNS,
    )
    next_step = when(
        seconds_between("time", "next.time") <= max_pause, _format_step(col("next"))
    )
    with_next = persist(
        with_next.select(PARAMETER, event.alias("at"), next_step.alias("then"))
    )
    successors = (
        _clip_spans_to_window(
            persist(_join_reachable_spans(with_next.drop("then"), max_pause)),
            changes,
            max_pause,
        )
        .groupBy(PARAMETER, "at")
        .agg(flatten(collect_list(array_distinct("ends"))).alias("sequels"))
    )
    return with_next.join(successors, [PARAMETER, "at"], "left")


def _tile_start(max_pause: int) -> Column:
    """Return the start of the time bucket (tile) that contains ``at``.

    Events in a tile are at most ``max_pause`` apart, so any successor of a step's occurrence in it
    is also a successor of the first or last occurrence. Keeping those two is therefore enough,
    however much the signal chatters.
    """
    return floor_to("at.time", max_pause + 1)


def _join_reachable_spans(events: DataFrame, max_pause: int) -> DataFrame:
    """Join each event to the ``first`` and ``last`` occurrence per tile of other signals' steps."""
    tile = _tile_start(max_pause)
    spans = (
        events.groupBy(PARAMETER, tile.alias("tile"), "at.num_sign", "at.data")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .drop("num_sign", "data")
    )
    tiled_events = events.withColumn("tile", explode(array(tile, tile + max_pause + 1)))
    return (
        salted_join(tiled_events, spans, [PARAMETER, "tile"])
        .where(
            (col("first.num_sign") != col("at.num_sign")) & (col("last") > col("at"))
        )
        .where(seconds_between("at.time", "first.time") <= max_pause)
        .drop("tile")
    )


def _clip_spans_to_window(
    spans: DataFrame, changes: DataFrame, max_pause: int
) -> DataFrame:
    """Clip each span to the ``max_pause`` window after ``at``, with its endpoints in ``ends``."""
    event = col("at")
    first = col("first")
    last = col("last")
    starts_early = first < event
    ends_late = seconds_between(event.time, last.time) > max_pause
    # Break timestamp ties by signal number: the higher number sorts later.
    cutoff_mcs = event.mcs.cast("long") - (first.num_sign > event.num_sign).cast("long")
    probes = spans.where(starts_early | ends_late).withColumns(
        {
            "num_sign": _format_step(first),
            "time": event.time.cast("long")
            + when(starts_early, 0).otherwise(max_pause),
            "mcs": when(starts_early, cutoff_mcs).otherwise(_MAX_MCS),
        }
    )
    changes_by_step = changes.withColumn("num_sign", _format_step(struct(*READING)))

    def to_event(reading: Column) -> Column:
        event_struct = struct(reading.time, reading.mcs, first.num_sign, first.data)
        return event_struct.cast(spans.schema["at"].dataType)

    endpoints = when(starts_early, array(to_event(col("after")), last)).otherwise(
        array(first, to_event(col("before")))
    )
    clipped = join_as_of(probes, changes_by_step).select(
        PARAMETER, "at", endpoints.alias("ends")
    )
    unclipped = spans.where(~starts_early & ~ends_late)
    return clipped.union(unclipped.select(PARAMETER, "at", array(first, last)))


def _tile_endpoints(matches: DataFrame, max_pause: int) -> DataFrame:
    """Keep the first and last possible end event per pattern occurrence and tile."""
    return (
        matches.groupBy(*_OCCURRENCE_KEY, "pattern", _tile_start(max_pause))
        .agg(array_distinct(array(F.min("at"), F.max("at"))).alias("ends"))
        .select(*_OCCURRENCE_KEY, "pattern", explode("ends").alias("at"))
    )


def _extend_patterns(matches: DataFrame) -> DataFrame:
    """Generate all one-step extensions of each pattern occurrence."""
    successor = col("sequel")
    return (
        matches.withColumn("sequel", explode("sequels"))
        .where(~array_contains("pattern", _format_step(successor)))
        .withColumns(
            {
                "pattern": array_append("pattern", _format_step(successor)),
                "at": successor,
            }
        )
        .drop("sequel", "sequels", "then")
    )


def _select_best_steps(
    candidates: DataFrame,
    start_counts: DataFrame,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    output_cols = ["support", "pattern", "confidence", "mean_seconds", "is_habit"]
    score = struct(
        when(col("is_habit"), -col("mean_seconds")).alias("haste"), *output_cols
    )
    return (
        candidates.groupBy(*_OCCURRENCE_KEY, "pattern")
        .agg(F.min(seconds_between("time", "at.time")).alias("seconds"))
        .groupBy(*_FIRST_STEP_KEY, "pattern")
        .agg(count("*").alias("support"), avg("seconds").alias("mean_seconds"))
        .where(col("support") >= min_support)
        .join(start_counts, _FIRST_STEP_KEY)
        .withColumn("confidence", col("support") / col("openings"))
        .withColumn("is_habit", col("confidence") >= min_confidence)
        .groupBy(_FIRST_STEP_KEY)
        .agg(F.max(score).alias("best"))
        .select(*_FIRST_STEP_KEY, *(f"best.{name}" for name in output_cols))
    )


def _check_occurrences(matches: DataFrame, patterns: DataFrame) -> DataFrame:
    num_steps = size("pattern")
    metric_cols = ["support", "confidence", "mean_seconds"]
    score = when(col("is_habit"), num_steps).otherwise(-num_steps)
    expected = patterns.groupBy(_FIRST_STEP_KEY).agg(
        max_by(struct("pattern", "is_habit", *metric_cols), score).alias("best")
    )
    tiebreaker = struct(seconds_between("at.time", "time"), -col("at.mcs").cast("long"))
    match_score = struct(num_steps.alias("steps"), tiebreaker, "then")
    longest_matches = matches.groupBy(_OCCURRENCE_KEY).agg(
        F.max(match_score).alias("reach")
    )
    is_match = col("reach.steps") >= num_steps
    verdict = (
        when(is_match, "follows").when(col("is_habit"), "departs").otherwise("varies")
    )
    return salted_join(
        longest_matches, expected.select(*_FIRST_STEP_KEY, "best.*"), _FIRST_STEP_KEY
    ).select(
        PARAMETER,
        "num_sign",
        "time",
        "mcs",
        "new_state",
        array_join("pattern", " > ").alias("pattern"),
        *metric_cols,
        array_join(F.slice("pattern", 1, col("reach.steps")), " > ").alias("observed"),
        when(~is_match, col("reach.then")).alias("instead"),
        verdict.alias("verdict"),
    )


def _format_step(event: Column) -> Column:
    return concat_ws("=", event.num_sign, event.data)
